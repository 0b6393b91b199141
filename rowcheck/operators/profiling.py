"""Profiles of raw Bronze: missing values, repeats, unknown products and
approximate distributions.

Each profile is one aggregate (or two stacked aggregates) with partial
aggregation before the shuffle. Approximate statistics use Spark's mergeable
sketches (quantile summaries, HyperLogLog++), so a hot group is summarised on
the map side instead of being gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowcheck import retail
from rowcheck.functions.text import is_blank, strip_unicode_blanks
from rowcheck.functions.timeparse import utc_date

# Relative accuracy of approximate percentiles (1 / accuracy) and of distinct counts.
PERCENTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def column_null_profile(bronze: DataFrame, columns=None) -> DataFrame:
    """Per arrival date and event column: rows, NULLs, blank texts and NaN prices."""
    columns = columns or retail.EVENT_FIELDS
    types = dict((f.name, f.dataType) for f in bronze.schema.fields)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"{c}__nulls"))
        if isinstance(types[c], T.StringType):
            aggs.append(F.count_if(is_blank(col)).alias(f"{c}__blanks"))
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(col)).alias(f"{c}__nan"))
    per_day = bronze.groupBy(utc_date(F.col("ingest_ts")).alias("arrival_date")).agg(*aggs)
    zero = F.lit(0).cast("bigint")
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("rows").alias("rows"),
            F.col(f"{c}__nulls").alias("nulls"),
            (F.col(f"{c}__blanks") if isinstance(types[c], T.StringType) else zero).alias("blanks"),
            (F.col(f"{c}__nan") if isinstance(types[c], (T.DoubleType, T.FloatType)) else zero).alias("nan_values"),
        )
        for c in columns
    ]
    return per_day.select("arrival_date", F.inline(F.array(*structs)))


def repeated_rows(bronze: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Per batch with repeats: its rows, rows beyond the first copy of each distinct row,
    and the number of distinct rows that occur more than once.

    Rows are grouped on all their columns (NULLs equal, NaN equal), which
    spreads even a very large batch over many shuffle keys.
    """
    copies = bronze.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_batch = copies.groupBy(batch_col).agg(
        F.sum("copies").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count_if(F.col("copies") > 1).alias("groups"),
    )
    return per_batch.filter(F.col("repeated_rows") > 0)


def unlisted_skus(bronze: DataFrame, catalog: DataFrame) -> DataFrame:
    """SKU values that match no catalog SKU exactly, with how they would match after cleaning.

    Events are first reduced to one row per (sku, store); only those distinct
    values meet the catalog, so the joins work on small inputs.
    """
    per_store = (
        bronze.filter(F.col("sku").isNotNull())
        .groupBy("sku", "store_id")
        .agg(F.count(F.lit(1)).alias("events"), F.min("ingest_ts").alias("first_ingest_ts"))
    )
    per_sku = per_store.groupBy("sku").agg(
        F.sum("events").alias("events"),
        F.count("store_id").alias("stores"),
        F.min("first_ingest_ts").alias("first_ingest_ts"),
    )
    listed = catalog.select(F.col("sku").alias("listed_sku"))
    unlisted = per_sku.join(listed, F.col("sku") == F.col("listed_sku"), "left_anti")
    cleaned = unlisted.withColumn("cleaned_sku", F.upper(strip_unicode_blanks(F.col("sku"))))
    return cleaned.join(listed, F.col("cleaned_sku") == F.col("listed_sku"), "left").select(
        "sku",
        "events",
        "stores",
        "first_ingest_ts",
        F.col("listed_sku").isNotNull().alias("listed_after_trim_upper"),
    )


def price_quantiles_by_sku(bronze: DataFrame) -> DataFrame:
    """Per SKU: exact row count, approximate 1st/50th/99th price percentiles, exact min and max."""
    priced = bronze.filter(F.col("price").isNotNull() & ~F.isnan(F.col("price")))
    q = F.percentile_approx("price", [0.01, 0.5, 0.99], PERCENTILE_ACCURACY)
    return priced.groupBy("sku").agg(
        F.count(F.lit(1)).alias("rows"),
        q.alias("q"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ).select("sku", "rows", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p99"),
             "min_price", "max_price")


def ingest_lag_quantiles(parsed: DataFrame) -> DataFrame:
    """Per arrival date: rows with a time, approximate 50th/90th/99th lag percentiles and the exact maximum."""
    lag = (F.unix_micros(F.col("ingest_ts")) - F.unix_micros(F.col("event_ts"))).cast("double") / F.lit(1e6)
    # Rows without a time have a NULL lag, which every aggregate below skips; dates with no
    # timed row are dropped afterwards.
    timed = parsed.select(utc_date(F.col("ingest_ts")).alias("arrival_date"), lag.alias("lag_seconds"))
    q = F.percentile_approx("lag_seconds", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return timed.groupBy("arrival_date").agg(
        F.count("lag_seconds").alias("rows"), q.alias("q"), F.max("lag_seconds").alias("max_lag_seconds")
    ).filter(F.col("rows") > 0).select("arrival_date", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
             F.col("q")[2].alias("p99"), "max_lag_seconds")


def distinct_txn_per_store_day(parsed: DataFrame) -> DataFrame:
    """Per store and event date: exact events and approximate distinct transaction ids."""
    return parsed.groupBy("store_id", utc_date(F.col("event_ts")).alias("business_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("txn_id", DISTINCT_RSD).alias("distinct_txn"),
    )
