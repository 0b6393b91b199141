"""Shared inputs of the jobs: the Bronze table and its evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcheck.operators.rules import AsOf, evaluate_events
from rowcheck.sources.tables import read_table, use_utc

BRONZE_TABLE = "pos_events"


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, BRONZE_TABLE)


def evaluated_bronze(spark: SparkSession, data_dir: str, as_of: AsOf = None, **settings) -> DataFrame:
    """Bronze evaluated with the retail rules; lateness is judged on arrival (``ingest_ts``) by default."""
    return evaluate_events(bronze(spark, data_dir), F.col("ingest_ts") if as_of is None else as_of, **settings)
