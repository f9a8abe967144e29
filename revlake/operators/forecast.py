"""Monthly revenue forecasts per category: last year's month, scaled by the yearly growth."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.session import ensure_checkpoint_dir

# A category needs this many months of history to be forecast.
MIN_MONTHS = 24


def _forecast_after(history: DataFrame, last: int) -> DataFrame:
    """(category_name, at, forecast) for the 12 months after month ``last``, from months up to it."""
    usable = history.where(F.col("at") <= last)
    before = usable.select("category_name", (F.col("at") + 12).alias("at"), F.col("amount").alias("year_before"))
    # Growth compares the last 12 months with the same months a year earlier.
    growth = (usable.where(F.col("at") > last - 12).join(before, ["category_name", "at"])
              .groupBy("category_name")
              .agg(F.when((F.sum("amount") > 0) & (F.sum("year_before") > 0),
                          F.sum("amount") / F.sum("year_before")).alias("growth")))
    level = usable.groupBy("category_name").agg(F.count(F.lit(1)).alias("months"), F.avg("amount").alias("mean"))
    season = (usable.groupBy("category_name", (F.col("at") % 12).alias("season"))
              .agg(F.max_by("amount", "at").alias("latest"), F.max("at").alias("latest_at")))
    targets = (history.select("category_name").distinct()
               .select("category_name", F.explode(F.sequence(F.lit(last + 1), F.lit(last + 12))).alias("at"))
               .withColumn("season", F.col("at") % 12))
    years = (F.col("at") - F.col("latest_at")) / 12
    value = F.coalesce(F.col("latest") * F.pow(F.coalesce("growth", F.lit(1.0)), years), F.col("mean"))
    return (targets.join(level, "category_name", "left").join(growth, "category_name", "left")
            .join(season, ["category_name", "season"], "left")
            .select("category_name", "at", F.when(F.col("months") >= MIN_MONTHS, value).alias("forecast")))


def sales_forecast(category_months: DataFrame) -> DataFrame:
    """Each category's coming 12 months, and the past 12 forecast blind beside their actual revenue.

    ``category_months`` is the category mart by month. A forecast is the latest
    revenue of the same calendar month times the yearly growth; a calendar
    month never seen takes the category's mean. Months without a row are
    unknown, not 0. Fewer than 24 months of history give no forecast.
    """
    ensure_checkpoint_dir(category_months.sparkSession)
    known = (category_months.where(F.col("year").isNotNull())
             .select("category_name", (F.col("year") * 12 + F.col("month") - 1).alias("at"),
                     F.col("total_revenue").alias("actual"), F.col("total_revenue").cast("double").alias("amount"))
             .checkpoint())
    last = known.agg(F.max("at")).first()[0] or 0
    forecasts = reduce(DataFrame.unionByName, [_forecast_after(known, end) for end in (last - 12, last)])
    actual = known.select("category_name", "at", "actual")
    year_ago = known.select("category_name", (F.col("at") + 12).alias("at"), F.col("actual").alias("last_year"))
    return (forecasts.join(actual, ["category_name", "at"], "left").join(year_ago, ["category_name", "at"], "left")
            .select("category_name", F.floor(F.col("at") / 12).cast("int").alias("year"),
                    (F.col("at") % 12 + 1).cast("int").alias("month"), "actual", "last_year", "forecast")
            .orderBy("category_name", "year", "month"))
