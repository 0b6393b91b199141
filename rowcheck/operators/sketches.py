"""Distinct transactions that are kept current without counting them anew.

A sketch summarises the transaction ids of one store and business date in a few
kilobytes at most. Sketches are stored by date and merged with those of newly
landed rows, so a refresh reads no old events. Merging the same rows twice
changes nothing, so a refresh that failed or ran twice can simply be repeated.
Merged over stores or dates, the same sketches count any longer period or group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcheck.functions.timeparse import utc_date
from rowcheck.sources.tables import materialize

#: A sketch has 2 ** SKETCH_BITS registers: a standard error of 0.8 %.
SKETCH_BITS = 14
GRAIN = ("store_id", "business_date")
SCHEMA = "store_id int, txns binary, business_date date"


def txn_sketches(parsed: DataFrame) -> DataFrame:
    """One sketch, ``txns``, of the transaction ids per store and business date of events with an ``event_ts``.

    Missing ids are not counted, an empty one counts as an id. Rows without a
    store or a time have groups of their own.
    """
    # Sketches skip empty texts, so they are given hashes.
    txn = F.when(F.col("txn_id").isNotNull(), F.xxhash64("txn_id"))
    dated = parsed.select("store_id", utc_date(F.col("event_ts")).alias("business_date"), txn.alias("txn"))
    return dated.groupBy(*GRAIN).agg(F.hll_sketch_agg("txn", SKETCH_BITS).alias("txns"))


def _write(sketches: DataFrame, path: str, overwrite: str) -> None:
    writer = sketches.repartition("business_date").write.mode("overwrite").option("partitionOverwriteMode", overwrite)
    writer.partitionBy("business_date").parquet(path)


def store_txn_sketches(parsed: DataFrame, path: str) -> None:
    """Store the sketches of ``parsed`` events, replacing earlier contents."""
    _write(txn_sketches(parsed), path, "static")


def refresh_txn_sketches(parsed: DataFrame, path: str) -> None:
    """Merge newly landed events into the stored sketches, rewriting only the dates that they touch."""
    new = materialize(txn_sketches(parsed), "new-sketches")
    touched = new.select(F.col("business_date").alias("touched")).distinct()
    stored = parsed.sparkSession.read.schema(SCHEMA).parquet(path)
    stored = stored.join(touched, F.col("business_date").eqNullSafe(F.col("touched")), "left_semi")
    merged = stored.unionByName(new).groupBy(*GRAIN).agg(F.hll_union_agg("txns").alias("txns"))
    # Stored first, because the write replaces files that it would still be reading.
    _write(materialize(merged, "merged-sketches"), path, "dynamic")


def distinct_txns(spark: SparkSession, path: str, *by: str) -> DataFrame:
    """Distinct transactions, ``distinct_txn``, from stored sketches: per store and date, or per group of ``by``."""
    stored = spark.read.schema(SCHEMA).parquet(path)
    merged = stored.groupBy(*(by or GRAIN)).agg(F.hll_union_agg("txns").alias("txns"))
    return merged.withColumn("distinct_txn", F.hll_sketch_estimate("txns")).drop("txns")
