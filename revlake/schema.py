"""Entity schemas of the order, customer and product tables."""

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
LINE_MONEY = T.DecimalType(38, 6)

ORDER_HEADER = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("sales_person_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("online_order", T.BooleanType()),
    T.StructField("subtotal", MONEY),
    T.StructField("tax_amt", MONEY),
    T.StructField("freight", MONEY),
    T.StructField("total_due", MONEY),
    T.StructField("comment", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
])

ORDER_HEADER_CHANGES = T.StructType(
    [T.StructField("change_id", T.LongType())] + list(ORDER_HEADER.fields)
)

ORDER_LINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("unit_price_discount", MONEY),
    T.StructField("line_total", LINE_MONEY),
    T.StructField("modified_at", T.TimestampNTZType()),
])

CUSTOMER_DIM = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("territory_id", T.IntegerType()),
    T.StructField("account_number", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
])

PRODUCT = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_number", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("standard_cost", MONEY),
    T.StructField("list_price", MONEY),
    T.StructField("subcategory_id", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
])

SUBCATEGORY = T.StructType([
    T.StructField("subcategory_id", T.LongType()),
    T.StructField("subcategory_name", T.StringType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
])

CATEGORY = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
])

EXPORT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "order_header": ORDER_HEADER,
    "order_header_changes": ORDER_HEADER_CHANGES,
    "order_line": ORDER_LINE,
    "customer_dim": CUSTOMER_DIM,
    "product": PRODUCT,
    "subcategory": SUBCATEGORY,
    "category": CATEGORY,
    "export_lines": EXPORT_LINES,
}

# The six tables the batch ETL extracts from the order database.
SOURCE_TABLES = ("order_header", "order_line", "customer_dim", "product", "subcategory", "category")


def conform(df, schema: T.StructType):
    """Select and cast ``df`` onto ``schema`` (by column name)."""
    from pyspark.sql import functions as F

    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
