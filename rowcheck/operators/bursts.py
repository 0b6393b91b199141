"""Runs of events that follow each other within a given time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowcheck.functions.timeparse import utc_hour
from rowcheck.operators.rules import with_event_ts
from rowcheck.retail import EVENT_FIELDS

SCAN_SECONDS = 3


def joined_runs(runs: DataFrame, keys: Sequence[str], seconds: int, sums: Sequence[str] = ()) -> DataFrame:
    """Join runs of equal ``keys`` that start at most ``seconds`` after an earlier one ends.

    ``runs`` holds the instants ``first`` and ``last`` of each run; a single event has
    both equal. The columns in ``sums`` are added up. Joining joined runs again changes nothing, so
    runs may be joined in parts.
    """
    order = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.unix_micros("first") - F.unix_micros(reached) > F.lit(seconds * 1_000_000)
    numbered = runs.withColumn("starts", F.coalesce(starts, F.lit(True)).cast("long")).withColumn(
        "run", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*keys, "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), *[F.sum(c).alias(c) for c in sums]
    ).drop("run")


def double_scans(bronze: DataFrame, seconds: int = SCAN_SECONDS) -> DataFrame:
    """Bursts of sales of the same product at the same price in a store, each within ``seconds`` of the last.

    An event that was sent again, with all fields equal, counts once. Events without a store, product, time,
    price or quantity and returns are no scans.

    Bursts are found hour by hour, so a product that a store sells all day is spread over
    many tasks; only bursts near the end of an hour are then compared with their neighbours.
    """
    keys = ["store_id", "sku", "price"]
    known = "store_id IS NOT NULL AND sku IS NOT NULL AND event_ts IS NOT NULL AND quantity > 0 AND price IS NOT NULL"
    sales = with_event_ts(bronze.select(*EVENT_FIELDS)).filter(known).filter(~F.isnan("price"))
    # Hardly any event is sent again: aggregating would hold nearly all that a task reads in memory, sorting does not.
    again = F.lag(F.lit(True), 1, False).over(Window.partitionBy(*EVENT_FIELDS).orderBy("event_ts"))
    scans = sales.withColumn("again", again).filter("NOT again").select(
        *keys,
        F.col("event_ts").alias("first"),
        F.col("event_ts").alias("last"),
        F.lit(1).alias("events"),
        (F.col("price") * F.col("quantity")).alias("amount"),
        utc_hour(F.col("event_ts")).alias("hour"),
    )
    hourly = joined_runs(scans, [*keys, "hour"], seconds, ["events", "amount"])
    reach = F.make_dt_interval(secs=F.lit(seconds))
    at_edge = (utc_hour(F.col("first") - reach) < F.col("hour")) | (utc_hour(F.col("last") + reach) > F.col("hour"))
    hourly = hourly.withColumn("at_edge", at_edge)
    across = joined_runs(hourly.filter("at_edge"), keys, seconds, ["events", "amount"])
    bursts = hourly.filter("NOT at_edge").select(across.columns).union(across).filter("events > 1")
    return bursts.select(*keys, F.col("first").alias("first_event_ts"), F.col("last").alias("last_event_ts"), "events", "amount")
