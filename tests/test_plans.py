"""Plan shapes that keep the jobs scalable: pruned scans, no Python in the hot path, partial
aggregation before every shuffle, and one Bronze scan where several results share it."""

import os

import pytest
from pyspark.sql import functions as F

from rowcheck.operators import metrics
from rowcheck.operators.rules import evaluate_events
from rowcheck.plans import gold, publish


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def evaluated(spark, sf_small):
    return evaluate_events(spark.read.parquet(os.path.join(sf_small, "pos_events.parquet")), F.col("ingest_ts"))


def test_evaluation_stays_in_the_jvm(evaluated):
    plan = physical(evaluated)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan


def test_scan_reads_only_needed_columns(evaluated):
    plan = physical(metrics.worst_stores(evaluated))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ("channel", "payment_type", "txn_id", "batch_id", "injected_issue"):
        assert unused not in read_schema


@pytest.mark.parametrize(
    "build",
    [metrics.daily_summary, metrics.daily_by_rule, metrics.worst_stores, metrics.worst_skus, metrics.store_daily_quality],
)
def test_partial_aggregate_before_shuffle(evaluated, build):
    plan = physical(build(evaluated))
    assert "partial_count" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_gold_rollup_scans_bronze_once(evaluated):
    plan = physical(publish.gold_rollup(evaluated))
    assert plan.count("FileScan parquet") == 1
    assert "Expand" in plan


def test_trends_scan_once(spark, sf_small):
    for job in (gold.digest_seven_day_trend, gold.week_over_week_quality, gold.store_anomaly_thresholds):
        df = job(spark, sf_small)
        df.collect()
        final = physical(df).split("Initial Plan")[0]
        assert final.count("FileScan parquet") == 1, job.__name__


def test_top_k_is_taken_per_task(spark, sf_small):
    plan = physical(gold.top_skus(spark, sf_small))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job", [ gold.violations_for_date_reason])
def test_each_time_is_parsed_once(spark, sf_small, job):
    assert physical(job(spark, sf_small)).count("RLIKE") == 1
