"""Jobs that look for the causes and effects of bad data, to mend it at its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcheck.operators import bursts, catalog, history, hotspots, metrics, shifts
from rowcheck.operators.rules import with_event_ts
from rowcheck.plans.common import bronze, evaluated_bronze
from rowcheck.sources.tables import read_table


def invalid_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combinations of store, SKU, channel and hour where invalid events pile up most."""
    evaluated = evaluated_bronze(spark, data_dir).withColumn("event_hour", hotspots.hour_of_day(F.col("event_ts")))
    return hotspots.invalid_hotspots(evaluated, ["store_id", "sku", "channel", "event_hour"])


def double_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of the same product at the same price within seconds, which may have been scanned twice."""
    return bursts.double_scans(bronze(spark, data_dir))


def silver_price_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events whose price does not fit the product list."""
    return catalog.misfit_prices(evaluated_bronze(spark, data_dir), read_table(spark, data_dir, "sku_catalog"))


def sku_repair_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listed SKUs that each unlisted SKU value may stand for, with the prices as evidence."""
    return catalog.sku_repairs(bronze(spark, data_dir), read_table(spark, data_dir, "sku_catalog"))


def store_quality_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each store's invalid rate moved to a lasting new level."""
    return shifts.quality_shifts(evaluated_bronze(spark, data_dir))


def business_date_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete each business date is, judged by how late events usually arrive."""
    return history.date_completeness(with_event_ts(bronze(spark, data_dir)))


def gold_publication_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the daily summary showed at each of its publications."""
    return history.publication_history(evaluated_bronze(spark, data_dir), read_table(spark, data_dir, "gold_publish_log"))


def daily_revenue_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far rejected events would distort each day's sales."""
    return metrics.revenue_distortion(evaluated_bronze(spark, data_dir))
