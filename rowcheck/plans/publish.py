"""Publishing Gold: the four Gold tables from one validation pass, incremental
refresh of the daily summary, and the CSV export that feeds incident digests."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowcheck.operators import metrics, sketches
from rowcheck.operators.metrics import rate, with_business_date
from rowcheck.operators.rules import evaluate_events, with_event_ts
from rowcheck.plans.common import evaluated_bronze
from rowcheck.retail import EVENT_FIELDS
from rowcheck.sources.tables import materialize, new_work_dir, point_table, read_table, run_concurrently, use_utc

DAILY_TABLES = ("gold_dq_daily_summary", "gold_dq_daily_by_rule")
# What each Gold table counts.
EVENTS_COLUMN = {
    "gold_dq_daily_summary": "total_events",
    "gold_dq_daily_by_rule": "violation_count",
    "gold_dq_worst_stores": "invalid_events",
    "gold_dq_worst_skus": "invalid_events",
}

DAILY_SUMMARY_COLUMNS = [
    "business_date", "total_events", "valid_events", "invalid_events", "undecided_events", "invalid_rate"
]


def gold_rollup(evaluated: DataFrame) -> DataFrame:
    """All four Gold grains in one aggregate.

    ``GROUPING SETS`` expands each row once per grain before the partial
    aggregate, so Bronze is scanned once and only per-group partial counts are
    shuffled, whatever the skew of stores, SKUs or dates.
    """
    dated = with_business_date(evaluated)
    return dated.groupingSets(
        [["business_date"], ["business_date", "violation_reasons"], ["store_id"], ["sku"]],
        "business_date",
        "violation_reasons",
        "store_id",
        "sku",
    ).agg(
        F.grouping_id().alias("grain"),
        *metrics.status_counts(),
    )


# grouping_id bit patterns (business_date, violation_reasons, store_id, sku; 1 = not grouped).
_GRAIN_DAILY, _GRAIN_BY_RULE, _GRAIN_STORE, _GRAIN_SKU = 0b0111, 0b0011, 0b1101, 0b1110


def split_rollup(rollup: DataFrame) -> dict[str, DataFrame]:
    grain = lambda g: F.col("grain") == F.lit(g)
    invalid = F.col("invalid_events") > 0
    return {
        "gold_dq_daily_summary": rollup.filter(grain(_GRAIN_DAILY)).select(
            "business_date", "total_events", "valid_events", "invalid_events", "undecided_events",
            rate("invalid_events", "total_events").alias("invalid_rate"),
        ),
        "gold_dq_daily_by_rule": rollup.filter(grain(_GRAIN_BY_RULE) & invalid).select(
            "business_date", "violation_reasons", F.col("invalid_events").alias("violation_count")
        ),
        "gold_dq_worst_stores": rollup.filter(grain(_GRAIN_STORE) & invalid).select("store_id", "invalid_events"),
        "gold_dq_worst_skus": rollup.filter(grain(_GRAIN_SKU) & invalid).select("sku", "invalid_events"),
    }


def publish_gold(evaluated: DataFrame, gold_dir: str, as_tables: bool = False) -> dict[str, DataFrame]:
    """Write the four Gold tables under ``gold_dir``, replacing earlier contents, and return them as stored.

    The rollup is stored once under the session's checkpoint folder (shared
    storage on a cluster), so the four writes read the small aggregate rather
    than recomputing it from Bronze. The two daily tables are stored by
    ``business_date``, so a question about some dates reads only theirs. With
    ``as_tables`` the catalog tables of the same names show the new files. Without
    events the tables are empty.
    """
    spark = evaluated.sparkSession
    grains = split_rollup(materialize(gold_rollup(evaluated), "gold-rollup"))
    paths = {name: os.path.join(gold_dir, name) for name in grains}

    def write(name: str, rows: DataFrame) -> None:
        daily = ["business_date"] if name in DAILY_TABLES else []
        writer = (rows.repartition(*daily) if daily else rows).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "static").partitionBy(*daily).parquet(paths[name])

    run_concurrently([lambda n=n, d=d: write(n, d) for n, d in grains.items()])
    if as_tables:
        for name, df in grains.items():
            point_table(spark, name, paths[name], df.schema)
    return {name: spark.read.schema(df.schema).parquet(paths[name]).select(df.columns) for name, df in grains.items()}


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the four Gold tables from one pass over Bronze; report rows and events per table."""
    stored = publish_gold(evaluated_bronze(spark, data_dir), os.path.join(new_work_dir(spark, "gold"), "gold"))
    reports = [
        table.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum(EVENTS_COLUMN[name]), F.lit(0)).alias("event_count"),
        )
        for name, table in stored.items()
    ]
    return reduce(DataFrame.unionByName, reports)


SUMMARY_STORED_SCHEMA = (
    "total_events bigint, valid_events bigint, invalid_events bigint, undecided_events bigint, "
    "loads array<string>, business_date date"
)


def _load_counts(evaluated: DataFrame) -> DataFrame:
    """Status counts per business date and load, stored, in the shape of the stored summary.

    A load is what arrives of a landing batch at a time. It is known by the batch and by the number and contents of its rows.
    """
    content = F.sum(F.xxhash64(*EVENT_FIELDS, "ingest_ts").cast("decimal(20,0)"))
    load = F.concat_ws(":", "batch_id", F.count(F.lit(1)), content)
    counts = with_business_date(evaluated).groupBy("business_date", "batch_id").agg(*metrics.status_counts(), load.alias("load"))
    return materialize(counts.drop("batch_id").withColumn("loads", F.array("load")), "load-counts")


def _write_dates(counts: DataFrame, path: str, overwrite: str) -> None:
    """Add up ``counts`` per business date and store them, one file per date."""
    sums = [F.sum(c).alias(c) for c in DAILY_SUMMARY_COLUMNS[1:5]]
    loads = F.array_sort(F.array_distinct(F.flatten(F.collect_list("loads")))).alias("loads")
    daily = materialize(counts.groupBy("business_date").agg(*sums, loads), "daily-summary")
    writer = daily.repartition("business_date").write.mode("overwrite").option("partitionOverwriteMode", overwrite)
    writer.partitionBy("business_date").parquet(path)


def store_daily_summary(evaluated: DataFrame, path: str) -> None:
    """Store the daily summary of ``evaluated`` rows, replacing earlier contents."""
    _write_dates(_load_counts(evaluated).drop("load"), path, "static")


def read_daily_summary(spark: SparkSession, path: str) -> DataFrame:
    stored = spark.read.schema(SUMMARY_STORED_SCHEMA).parquet(path)
    return stored.withColumn("invalid_rate", rate("invalid_events", "total_events")).select(*DAILY_SUMMARY_COLUMNS)


def refresh_daily_summary(spark: SparkSession, summary_path: str, new_evaluated: DataFrame) -> None:
    """Fold newly landed, evaluated rows into a stored daily summary, rewriting only touched dates.

    Counts are additive because a row's verdict depends on that row alone
    (lateness is judged against its own arrival). Every stored date names the
    loads that it includes, and a load that a date includes is not added to it
    again, so a refresh that failed or ran twice can simply be repeated. A batch may
    arrive in several loads, as long as none repeats rows of another. The new
    rows are read once; dates that they do not touch keep their files.
    """
    new = _load_counts(new_evaluated)
    touched = new.select(F.col("business_date").alias("touched")).distinct()
    stored = spark.read.schema(SUMMARY_STORED_SCHEMA).parquet(summary_path)
    stored = stored.join(touched, F.col("business_date").eqNullSafe(F.col("touched")), "left_semi")
    included = stored.select(F.col("business_date").alias("in_date"), F.explode("loads").alias("in_load"))
    known = F.col("business_date").eqNullSafe(F.col("in_date")) & (F.col("load") == F.col("in_load"))
    fresh = new.join(included, known, "left_anti").drop("load")
    _write_dates(stored.unionByName(fresh), summary_path, "dynamic")


REFRESH_CUTOFF = dt.datetime(2025, 4, 15, tzinfo=dt.timezone.utc)


def _before_and_after_cutoff(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Bronze as landed before the cutoff, and what landed later or at no known time."""
    use_utc(spark)
    bronze = read_table(spark, data_dir, "pos_events")
    early = F.coalesce(F.col("ingest_ts") < F.lit(REFRESH_CUTOFF.isoformat()).cast("timestamp"), F.lit(False))
    return bronze.filter(early), bronze.filter(~early)


def gold_refresh_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary from the batches landed before the cutoff, then fold in the later ones."""
    first, later = (evaluate_events(part, F.col("ingest_ts")) for part in _before_and_after_cutoff(spark, data_dir))
    path = os.path.join(new_work_dir(spark, "gold-refresh"), "gold_dq_daily_summary")
    store_daily_summary(first, path)
    refresh_daily_summary(spark, path, later)
    return read_daily_summary(spark, path)


def distinct_txn_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transactions per store and business date, from stored sketches that a refresh merged with later batches."""
    first, later = map(with_event_ts, _before_and_after_cutoff(spark, data_dir))
    path = os.path.join(new_work_dir(spark, "txn-sketches"), "txn_sketches")
    sketches.store_txn_sketches(first, path)
    sketches.refresh_txn_sketches(later, path)
    return sketches.distinct_txns(spark, path)


EXPORT_SCHEMA = (
    "business_date date, violation_reasons string, violation_count bigint, total_events bigint, "
    "invalid_events bigint, invalid_rate double"
)


def export_summary_csv(evaluated: DataFrame, path: str) -> None:
    """Write per-day reason counts with the day's KPIs as CSV files with a header, replacing earlier output.

    Both come from one aggregate per (date, reasons): reason counts are its
    invalid rows, the day's KPIs its sums over the day, so Bronze is read
    once. All rows of a date go
    to the same file, largest count first, so a file never splits a day.
    Reasons holding a comma are quoted by the CSV writer.
    """
    per_reason = (
        with_business_date(evaluated)
        .groupBy("business_date", "violation_reasons")
        .agg(*metrics.status_counts())
        .filter(F.col("business_date").isNotNull())
    )
    day = Window.partitionBy("business_date")
    rows = (
        per_reason.withColumn("violation_count", F.col("invalid_events"))
        .withColumn("total_events", F.sum("total_events").over(day))
        .withColumn("invalid_events", F.sum("violation_count").over(day))
        .withColumn("invalid_rate", rate("invalid_events", "total_events"))
        .filter(F.col("violation_count") > 0)
    )
    (
        rows.repartition("business_date")
        .sortWithinPartitions(F.desc("business_date"), F.desc("violation_count"), "violation_reasons")
        .select(
            F.date_format("business_date", "yyyy-MM-dd").alias("business_date"),
            "violation_reasons", "violation_count", "total_events", "invalid_events", "invalid_rate",
        )
        .write.mode("overwrite")
        .option("header", True)
        .csv(path)
    )


def summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily reason counts with KPIs as CSV and read the files back."""
    evaluated = evaluated_bronze(spark, data_dir)
    path = os.path.join(new_work_dir(spark, "summary-export"), "exports")
    export_summary_csv(evaluated, path)
    return spark.read.option("header", True).schema(EXPORT_SCHEMA).csv(path)
