"""Stores that stopped sending events, watched on the stream.

What is kept per store are its spells of activity: signs of life with no longer pause than the
allowed one between them. A silence is what lies between two spells, or after the last one while the
store is still silent. Spells only ever grow together, so a late event that falls into a silence
corrects it whenever it arrives, and a micro-batch that is replayed after a failure changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowcheck.operators.bursts import joined_runs
from rowcheck.sources.tables import materialize
from rowcheck.streaming.bronze import apply_trigger

ALLOWED_HOURS = 6
SPELLS_SCHEMA = "first timestamp, last timestamp, store_id int"  # the row without a store spans all arrivals


def _stored_spells(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(SPELLS_SCHEMA).parquet(table_dir).select("store_id", "first", "last")


def start_silence_stream(
    events: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    hours: int = ALLOWED_HOURS,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the stores' spells of activity current from ``events`` (``store_id``, ``event_ts``, ``ingest_ts``).

    An event is a sign of life at its own time, but no later than it arrived. Signs
    from before the first arrival of the first micro-batch do not count. Each
    micro-batch reads and rewrites only the stores that it has events of.
    """
    spark, seconds = events.sparkSession, hours * 3600
    spark.createDataFrame([], SPELLS_SCHEMA).write.mode("append").partitionBy("store_id").parquet(table_dir)

    def update(batch: DataFrame, batch_id: int) -> None:
        stored = _stored_spells(batch.sparkSession, table_dir)
        arrived = batch.agg(F.min("ingest_ts").alias("first"), F.max("ingest_ts").alias("last"))
        arrivals = stored.filter("store_id IS NULL").select("first", "last").union(arrived)
        since, latest = arrivals.agg(F.min("first"), F.max("last")).first()
        if since is None:
            return
        # Signs less than the allowed pause apart need no order, so a busy store is summed up before the shuffle.
        sign = F.least("event_ts", "ingest_ts")
        signs = batch.filter("store_id IS NOT NULL").select("store_id", sign.alias("sign")).filter(F.col("sign") >= F.lit(since))
        stretch = F.floor(F.unix_seconds("sign") / F.lit(seconds)).alias("stretch")
        spells = signs.groupBy("store_id", stretch).agg(F.min("sign").alias("first"), F.max("sign").alias("last")).drop("stretch")
        spells = materialize(spells, "new-spells")
        touched = spells.select("store_id").distinct()
        known = stored.join(touched, "store_id", "left_semi")
        joined = joined_runs(known.union(spells), ["store_id"], seconds)
        clock = batch.sparkSession.createDataFrame([(None, since, latest)], "store_id int, first timestamp, last timestamp")
        current = materialize(joined.union(clock), "spells")
        writer = current.repartition("store_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("store_id").parquet(table_dir)

    writer = events.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir)
    return apply_trigger(writer, available_now, interval).start()


def read_silences(spark: SparkSession, table_dir: str, hours: int = ALLOWED_HOURS) -> DataFrame:
    """All silences so far: ``store_id``, ``silent_from`` and ``silent_until``, null while the store is still silent."""
    spells = _stored_spells(spark, table_dir)
    latest = spells.filter("store_id IS NULL").agg(F.max("last")).first()[0]
    quiet_since = None if latest is None else latest - dt.timedelta(hours=hours)
    until = F.lead("first").over(Window.partitionBy("store_id").orderBy("first"))
    silences = spells.filter("store_id IS NOT NULL").select("store_id", F.col("last").alias("silent_from"), until.alias("silent_until"))
    return silences.filter(F.col("silent_until").isNotNull() | (F.col("silent_from") < F.lit(quiet_since)))
