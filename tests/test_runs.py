"""Whole runs: one validation pass publishes three outputs that partition Bronze; Gold reconciles;
approximate profiles stay within their error bounds."""

import os

import pytest
from pyspark.sql import functions as F

from rowcheck.operators.rules import evaluate_events
from rowcheck.plans import gold, publish
from rowcheck.plans.common import evaluated_bronze


def test_gold_publish_reconciles(spark, sf_small):
    report = {r["table_name"]: r for r in publish.gold_publish(spark, sf_small).collect()}
    assert set(report) == {"gold_dq_daily_summary", "gold_dq_daily_by_rule", "gold_dq_worst_stores", "gold_dq_worst_skus"}
    summary = gold.gold_daily_summary(spark, sf_small).agg(F.sum("total_events"), F.sum("invalid_events")).first()
    assert report.pop("gold_dq_daily_summary")["event_count"] == summary[0]
    assert {r["event_count"] for r in report.values()} == {summary[1]}


def test_daily_gold_tables_are_stored_by_date(spark, sf_small, tmp_path):
    evaluated = evaluated_bronze(spark, sf_small)
    for _ in range(2):  # the second time replaces the first
        stored = publish.publish_gold(evaluated, str(tmp_path / "gold"), as_tables=True)
    days = stored["gold_dq_daily_summary"].count()
    assert len(list((tmp_path / "gold" / "gold_dq_daily_summary").glob("business_date=*"))) == days
    for name, table in stored.items():
        assert sorted(map(str, spark.table(name).select(table.columns).collect())) == sorted(map(str, table.collect()))
    for name in stored:
        spark.sql(f"DROP TABLE {name}")


def test_refresh_equals_full_build(spark, odd_dir):
    refreshed = publish.gold_refresh_incremental(spark, odd_dir)
    full = gold.gold_daily_summary(spark, odd_dir)
    assert refreshed.exceptAll(full).count() == 0 and full.exceptAll(refreshed).count() == 0


def _rank_ok(values, q, got, slack):
    values = sorted(values)
    n = len(values)
    target = q * n
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return positions and min(abs(p - target) for p in positions) <= max(slack * n, 1)


def test_refresh_rewrites_only_touched_dates(spark, sf_small, tmp_path):
    from rowcheck.operators import metrics
    from rowcheck.operators.rules import evaluate_events

    bronze = spark.read.parquet(os.path.join(sf_small, "pos_events.parquet"))
    cutoff = F.lit("2025-04-15T00:00:00+00:00").cast("timestamp")
    path = str(tmp_path / "daily")
    first = evaluate_events(bronze.filter(F.col("ingest_ts") < cutoff), F.col("ingest_ts"))
    publish.store_daily_summary(first, path)
    before = {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("business_date=")}
    later = evaluate_events(bronze.filter(F.col("ingest_ts") >= cutoff), F.col("ingest_ts"))
    touched = {
        "business_date=" + (str(r[0]) if r[0] is not None else "__HIVE_DEFAULT_PARTITION__")
        for r in metrics.with_business_date(later).select("business_date").distinct().collect()
    }
    publish.refresh_daily_summary(spark, path, later)
    after = {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("business_date=")}
    untouched = set(before) - touched
    assert untouched and all(before[d] == after[d] for d in untouched)
    assert any(before.get(d) != after[d] for d in touched)
    once = publish.read_daily_summary(spark, path).orderBy("business_date").collect()
    publish.refresh_daily_summary(spark, path, later)
    assert publish.read_daily_summary(spark, path).orderBy("business_date").collect() == once


def test_a_batch_in_several_loads_is_counted_whole(spark, sf_small, tmp_path):
    bronze, path = spark.read.parquet(os.path.join(sf_small, "pos_events.parquet")).withColumn("batch_id", F.lit("one")), str(tmp_path / "daily")
    loads = [evaluate_events(bronze.filter(F.col("quantity").eqNullSafe(2) == part), F.col("ingest_ts")) for part in (True, False)]
    publish.store_daily_summary(loads[0], path)
    for load in (loads[1], loads[1], loads[0]):
        publish.refresh_daily_summary(spark, path, load)
        total = publish.read_daily_summary(spark, path).agg(F.sum("total_events")).first()[0]
        assert total == bronze.count()


def test_gold_tables_by_name_hold_the_last_publication_only(spark, sf_small, tmp_path):
    from rowcheck.operators.rules import evaluate_events

    bronze = spark.read.parquet(os.path.join(sf_small, "pos_events.parquet"))
    evaluated = evaluate_events(bronze, F.col("ingest_ts"))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        publish.publish_gold(evaluated, str(tmp_path), as_tables=True)
        assert spark.table("gold_dq_worst_stores").count() > 0
        valid = evaluated.filter("dq_status = 'valid' AND event_ts < TIMESTAMP'2025-03-20 00:00:00'")
        publish.publish_gold(valid, str(tmp_path), as_tables=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    assert spark.sql("SELECT sum(total_events) FROM gold_dq_daily_summary").first()[0] == valid.count()
    for name in ("gold_dq_daily_by_rule", "gold_dq_worst_stores", "gold_dq_worst_skus"):
        assert spark.table(name).count() == 0


def test_parameters_that_name_no_instant_or_cell_are_refused(spark, sf_small):
    from rowcheck.operators.rules import as_of_column
    from rowcheck.plans import gold

    for text in ("2025-05-01", "yesterday", "2025-13-01T00:00:00"):
        with pytest.raises(ValueError):
            as_of_column(text)
    with pytest.raises(ValueError):
        gold.violations_for_date_reason(spark, sf_small, business_date="2025-03-10")
