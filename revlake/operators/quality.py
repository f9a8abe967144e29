"""Data-quality checks returned as findings rows.

Row counts, NULL counts and negative totals come from one plain scan per
table. Surplus copies are found in two steps: rows are counted by a hash,
then whole rows are compared only where a hash repeats. Findings have the
columns (table_name, check_name, column_name, observed, status); a check set
to ``fail`` that finds a problem gets status ``fail``.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.session import DEFAULT_BROADCAST_ROWS, ensure_checkpoint_dir, sized_broadcast

CHECKS = ("row_count", "duplicates", "nulls", "negative")
FINDING_COLUMNS = ["table_name", "check_name", "column_name", "observed", "status"]


class QualityCheckFailed(RuntimeError):
    """A check configured to fail found a problem."""


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _scan_counts(df: DataFrame, checks: Collection[str], negative_column: str) -> DataFrame | None:
    """(check_name, column_name, observed) of the checks that one scan can answer."""
    measures = []
    if "row_count" in checks:
        measures.append(("row_count", None, F.count(F.lit(1))))
    if "nulls" in checks:
        measures += [("nulls", c, F.count_if(F.col(_ident(c)).isNull())) for c in df.columns]
    if "negative" in checks and negative_column in df.columns:
        measures.append(("negative", negative_column, F.count_if(F.col(_ident(negative_column)) < 0)))
    if not measures:
        return None
    one = df.agg(*[m.alias(f"_m{i}") for i, (_, _, m) in enumerate(measures)])
    rows = F.array(*[F.struct(F.lit(check).alias("check_name"), F.lit(column).cast("string").alias("column_name"),
                              F.col(f"_m{i}").alias("observed")) for i, (check, column, _) in enumerate(measures)])
    return one.select(F.inline(rows))


def surplus_copies(df: DataFrame, max_hashes: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows beyond the first of each set of equal rows, as one row with the column ``observed``.

    Only 8-byte hashes are shuffled to find candidates. Whole rows are then
    grouped where a hash repeats, so a chance collision counts nothing. With
    more than ``max_hashes`` repeated hashes most rows are candidates anyway,
    and all rows are grouped; copies combine before the shuffle either way.
    """
    ensure_checkpoint_dir(df.sparkSession)
    hashed = F.xxhash64(*[F.col(_ident(c)) for c in df.columns])
    repeated = (df.select(hashed.alias("_hash")).groupBy("_hash").count()
                .where(F.col("count") > 1).select("_hash").checkpoint())
    candidates = df
    if repeated.limit(max_hashes + 1).count() <= max_hashes:
        candidates = df.withColumn("_hash", hashed).join(F.broadcast(repeated), "_hash", "left_semi")
    copies = candidates.groupBy(*[F.col(_ident(c)) for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("observed"))


def table_findings(name: str, df: DataFrame, severities: dict[str, str] | None = None,
                   negative_column: str = "total_due", checks: Collection[str] = CHECKS) -> DataFrame | None:
    """Findings of ``checks`` for one table, or None when no check applies to it."""
    parts = [_scan_counts(df, checks, negative_column)]
    if "duplicates" in checks:
        parts.append(surplus_copies(df).select(F.lit("duplicates").alias("check_name"),
                                               F.lit(None).cast("string").alias("column_name"), "observed"))
    parts = [p for p in parts if p is not None]
    if not parts:
        return None
    found = reduce(DataFrame.unionByName, parts)
    found = found.where((F.col("check_name") != "nulls") | (F.col("observed") > 0))
    problem = (F.when(F.col("check_name") == "row_count", F.col("observed") == 0)
               .otherwise(F.col("observed") > 0))
    severity = {c: "warn" for c in CHECKS} | (severities or {})
    on_problem = F.create_map(*[F.lit(x) for c in CHECKS for x in (c, severity[c])])[F.col("check_name")]
    return found.select(F.lit(name).alias("table_name"), "check_name", "column_name",
                        F.col("observed").cast("bigint").alias("observed"),
                        F.when(problem, on_problem).otherwise(F.lit("ok")).alias("status"))


def validate_tables(tables: dict[str, DataFrame], severities: dict[str, str] | None = None,
                    checks: Collection[str] = CHECKS) -> DataFrame:
    """Findings of ``checks`` for every table they apply to, unioned; all columns are checked."""
    frames = [table_findings(n, df, severities, checks=checks) for n, df in tables.items()]
    return reduce(DataFrame.unionByName, [f for f in frames if f is not None])


def raise_on_failures(findings: DataFrame) -> None:
    """Stop the job when any finding has status ``fail`` (call after the findings are stored)."""
    failed = findings.where(F.col("status") == "fail").limit(20).collect()
    if failed:
        raise QualityCheckFailed("; ".join(f"{r.table_name}.{r.check_name}({r.column_name})={r.observed}"
                                           for r in failed))


# (relationship name, child table, child column, parent table, parent key)
RELATIONSHIPS = [
    ("order_line.order_id->order_header", "order_line", "order_id", "order_header", "order_id"),
    ("order_line.product_id->product", "order_line", "product_id", "product", "product_id"),
    ("order_header.customer_id->customer_dim", "order_header", "customer_id", "customer_dim", "customer_id"),
    ("product.subcategory_id->subcategory", "product", "subcategory_id", "subcategory", "subcategory_id"),
    ("subcategory.category_id->category", "subcategory", "category_id", "category", "category_id"),
    ("order_header_changes.order_id->order_header", "order_header_changes", "order_id", "order_header",
     "order_id"),
]


def broken_references(name: str, child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows, NULL references and references matching no parent key, for one relationship.

    Child rows are counted per reference before they meet the parent keys, so
    a reference that many rows share is one row in the join.
    """
    keys = parent.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull()).distinct() \
        .withColumn("_hit", F.lit(True))
    refs = child.groupBy(F.col(column).alias("_ref")).agg(F.count(F.lit(1)).alias("_rows"))
    joined = refs.join(sized_broadcast(keys, bound_by=parent), F.col("_ref") == F.col("_key"), "left")

    def rows_where(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0))

    return joined.agg(
        F.lit(name).alias("relationship"),
        rows_where(F.lit(True)).alias("child_rows"),
        rows_where(F.col("_ref").isNull()).alias("null_refs"),
        rows_where(F.col("_ref").isNotNull() & F.col("_hit").isNull()).alias("broken_refs"))


def referential_integrity(tables: dict[str, DataFrame], relationships=RELATIONSHIPS) -> DataFrame:
    frames = [broken_references(n, tables[c], cc, tables[p], pk) for n, c, cc, p, pk in relationships]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


REFERENTIAL_INTEGRITY_SQL = " UNION ALL ".join(
    f"""SELECT '{n}' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE c.{cc} IS NULL) AS null_refs,
       count(*) FILTER (WHERE c.{cc} IS NOT NULL AND c.{cc} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL))
         AS broken_refs
FROM {c} c"""
    for n, c, cc, p, pk in RELATIONSHIPS)


def _findings_sql(tables: dict[str, list[str]]) -> str:
    """DuckDB statement of the default findings for tables given as {name: columns}."""
    parts = []
    for t, cols in tables.items():
        parts.append(f"SELECT '{t}' AS table_name, 'row_count' AS check_name, CAST(NULL AS VARCHAR) AS column_name, "
                     f"count(*) AS observed, CASE WHEN count(*) = 0 THEN 'warn' ELSE 'ok' END AS status FROM {t}")
        parts.append(f"SELECT '{t}', 'duplicates', NULL, d, CASE WHEN d > 0 THEN 'warn' ELSE 'ok' END FROM "
                     f"(SELECT (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS d)")
        for c in cols:
            parts.append(f"SELECT '{t}', 'nulls', '{c}', n, 'warn' FROM "
                         f"(SELECT count(*) FILTER (WHERE {c} IS NULL) AS n FROM {t}) WHERE n > 0")
        if "total_due" in cols:
            parts.append(f"SELECT '{t}', 'negative', 'total_due', n, CASE WHEN n > 0 THEN 'warn' ELSE 'ok' END "
                         f"FROM (SELECT count(*) FILTER (WHERE total_due < 0) AS n FROM {t})")
    return "\nUNION ALL\n".join(parts)


def _source_columns() -> dict[str, list[str]]:
    from revlake.schema import SCHEMAS, SOURCE_TABLES

    return {t: SCHEMAS[t].fieldNames() for t in SOURCE_TABLES}


VALIDATE_TABLES_SQL = _findings_sql(_source_columns())
CHECK_ROW_COUNT_SQL = f"SELECT * FROM ({VALIDATE_TABLES_SQL}) WHERE check_name = 'row_count'"
CHECK_NULLS_SQL = f"SELECT * FROM ({VALIDATE_TABLES_SQL}) WHERE check_name = 'nulls'"
CHECK_DUPLICATES_SQL = f"SELECT * FROM ({VALIDATE_TABLES_SQL}) WHERE check_name = 'duplicates'"
CHECK_RANGE_SQL = f"SELECT * FROM ({VALIDATE_TABLES_SQL}) WHERE check_name = 'negative'"
