"""Landing jobs: Bronze batches, NDJSON export, and feed-file monitoring."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rowcheck.retail import EVENT_FIELDS
from rowcheck.sources import feed, landing
from rowcheck.sources.tables import new_work_dir, read_table, use_utc

FEED_TABLE = "feed_lines"


def bronze_batch_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every ``pos_events`` batch into a fresh Bronze and read it back."""
    use_utc(spark)
    bronze_path = os.path.join(new_work_dir(spark, "bronze-landing"), "bronze_events")
    landing.land_batches(read_table(spark, data_dir, "pos_events"), bronze_path)
    return landing.read_bronze(spark, bronze_path)


def ndjson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all Bronze events as NDJSON and read the files back under the event schema."""
    use_utc(spark)
    path = os.path.join(new_work_dir(spark, "ndjson-export"), "events")
    landing.export_ndjson(read_table(spark, data_dir, "pos_events").select(*EVENT_FIELDS), path)
    return landing.read_ndjson(spark, path)


def feed_corrupt_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that cannot be landed as an event, with their raw text and origin."""
    use_utc(spark)
    return feed.corrupt_lines(read_table(spark, data_dir, FEED_TABLE))


def feed_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: lines, blank lines, corrupt lines, parsed events and events without a store."""
    use_utc(spark)
    return feed.file_inventory(read_table(spark, data_dir, FEED_TABLE))


def redelivered_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed files that were delivered again with the same lines, whose events Bronze holds more than once."""
    use_utc(spark)
    return feed.redelivered_files(read_table(spark, data_dir, FEED_TABLE))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and value types that the tills send, since when, and how many values the Bronze schema loses."""
    use_utc(spark)
    return feed.field_drift(read_table(spark, data_dir, FEED_TABLE))
