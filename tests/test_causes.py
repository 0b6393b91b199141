"""The jobs that look for causes, against plain SQL and plain Python."""

import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowcheck.operators import bursts, catalog, shifts
from rowcheck.plans import causes, sql_causes
from rowcheck.plans.common import evaluated_bronze
from tests.helpers import duck, same_multiset

CASES = {
    "invalid_hotspots": sql_causes.INVALID_HOTSPOTS_SQL,
    "double_scans": sql_causes.DOUBLE_SCANS_SQL,
    "silver_price_review": sql_causes.SILVER_PRICE_REVIEW_SQL,
    "sku_repair_suggestions": sql_causes.SKU_REPAIR_SUGGESTIONS_SQL,
    "business_date_completeness": sql_causes.BUSINESS_DATE_COMPLETENESS_SQL,
    "gold_publication_history": sql_causes.GOLD_PUBLICATION_HISTORY_SQL,
    "daily_revenue_distortion": sql_causes.DAILY_REVENUE_DISTORTION_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    found = getattr(causes, name)(spark, path)
    cur = duck(path).execute(CASES[name])
    assert found.columns == [d[0] for d in cur.description]
    assert same_multiset(found.collect(), cur.fetchall())


def test_bursts_across_hours_are_whole(spark):
    """Made-up sales every two seconds over three hours, with one pause."""
    seconds = [s for s in range(0, 3 * 3600, 2) if not 5000 < s < 5010]
    sales = spark.createDataFrame([(s,) for s in seconds], "s int").selectExpr(
        "CAST(timestamp_seconds(1741000000 + s) AS STRING) AS event_time", "1 AS store_id", "'A' AS sku", "2.5D AS price", "1 AS quantity",
        "'x' AS channel", "'y' AS payment_type", "'t' AS txn_id", "CAST(NULL AS STRING) AS injected_issue",
    )
    found = bursts.double_scans(sales.union(sales)).orderBy("first_event_ts").collect()
    early = sum(s <= 5000 for s in seconds)
    assert [(r.events, r.amount) for r in found] == [(early, 2.5 * early), (len(seconds) - early, 2.5 * (len(seconds) - early))]


def test_repairs_equal_comparing_every_sku(spark):
    draw = random.Random(8)
    listed = ["".join(draw.choices("AB1", k=draw.randint(1, 6))) for _ in range(30)]
    values = ["".join(draw.choices("ab1A ", k=draw.randint(0, 8))) for _ in range(60)] + ["a" * 500]
    rows = spark.createDataFrame([(v, 1.0) for v in values], "sku string, price double")
    products = spark.createDataFrame([(v, 1.1) for v in set(listed)], "sku string, base_price double")
    found = {(r.sku, r.suggested_sku, r.distance) for r in catalog.sku_repairs(rows, products).collect()}
    clean = F.upper(F.trim("sku"))
    every = rows.select("sku", clean.alias("clean")).crossJoin(products.select(F.col("sku").alias("suggested")))
    near = every.filter(F.levenshtein("clean", "suggested") <= 2).withColumn("d", F.levenshtein("clean", "suggested")).collect()
    assert found == {(r.sku, r.suggested, r.d) for r in near if r.sku not in listed}


def plain_periods(values):
    """The cheapest division, by trying all."""
    n = len(values)
    price = math.log(n) * float(np.mean(np.diff(values) ** 2)) if n > 1 else 0.0
    best = None
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
        bounds = [0, *cuts, n]
        cost = sum(float(np.sum((values[a:b] - values[a:b].mean()) ** 2)) + price for a, b in zip(bounds, bounds[1:]))
        if best is None or cost < best[0] - 1e-9:
            best = cost, [0, *cuts]
    return best[1]


def test_levels_equal_trying_all_cuts():
    draw = np.random.default_rng(5)
    series = [np.round(draw.normal(size=9) + np.repeat(draw.integers(0, 4, 3) * 5.0, 3), 1) for _ in range(25)]
    for values in [*series, np.zeros(6), np.array([3.0]), np.array([0.0, 8.0, 0.0, 8.0]), np.array([1.0, 1, 1, 9, 9, 9])]:
        assert shifts.level_periods(values) == plain_periods(values)


def test_store_periods_cover_all_events(spark, sf_small):
    periods = causes.store_quality_shifts(spark, sf_small)
    assert periods.columns == ["store_id", "from_date", "to_date", "total_events", "invalid_events", "mean_rate", "previous_mean_rate"]
    events = evaluated_bronze(spark, sf_small).filter("store_id IS NOT NULL").groupBy("store_id").count().collect()
    assert {(r[0], r[1]) for r in events} == {(r[0], r[1]) for r in periods.groupBy("store_id").agg(F.sum("total_events")).collect()}
    assert periods.filter("previous_mean_rate IS NULL").count() == len(events)


def test_scans_are_shuffled_before_copies_are_sought(spark, sf_small):
    """Nearly all events differ, so aggregating them where they are read would hold them all in memory."""
    plan = causes.double_scans(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("Aggregate(")
