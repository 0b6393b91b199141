"""A skewed Bronze: one store holds a third of the rows and one row is repeated hundreds of times.
Results stay whole and equal a plain-Python count."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from rowcheck.operators import metrics, profiling
from rowcheck.operators.rules import evaluate_events
from rowcheck.retail import BRONZE_SCHEMA

ARRIVAL = dt.datetime(2025, 3, 10, 12, 0, 0)


def skewed_rows():
    """Made-up events for the test: 600 rows of a hot store (400 of them identical), 1200 others."""
    rows = []
    hot = ("2025-03-10 11:00:00", 113, "DAI-5177", -1.0, 1, "in_store", "card", "TXN-1000000", None, "b1", ARRIVAL)
    rows += [hot] * 400
    rows += [("2025-03-10 11:00:00", 113, "DAI-5177", 2.0, i % 300, "online", "cash", f"TXN-{2000000 + i}", None, "b1", ARRIVAL)
             for i in range(200)]
    rows += [(f"2025-03-0{1 + i % 9} 10:00:00", 100 + i % 20, f"SKU-{i % 7}", 1.0 + i % 3, 1 + i % 5, "online", "card",
              f"TXN-{3000000 + i}", None, "b2" if i % 2 else "b1", ARRIVAL) for i in range(1200)]
    return rows


def test_hot_store_counts_are_whole(spark):
    rows = skewed_rows()
    ev = evaluate_events(spark.createDataFrame(rows, BRONZE_SCHEMA).repartition(6), F.col("ingest_ts"))
    got = {r["store_id"]: r["invalid_events"] for r in metrics.worst_stores(ev).collect()}
    expected = Counter()
    for r in rows:
        day = dt.datetime.strptime(r[0], "%Y-%m-%d %H:%M:%S")
        if r[3] < 0 or r[4] >= 250 or day < ARRIVAL - dt.timedelta(days=2):
            expected[r[1]] += 1
    assert got == dict(expected)
    summary = metrics.daily_summary(ev).agg(F.sum("total_events")).first()[0]
    assert summary == len(rows)


def test_hot_duplicate_group_is_counted(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, BRONZE_SCHEMA).withColumn("id", F.lit(None).cast("bigint")).repartition(6)
    got = {r["batch_id"]: (r["rows"], r["repeated_rows"], r["groups"]) for r in profiling.repeated_rows(df).collect()}
    per_batch = Counter(r[9] for r in rows)
    copies = Counter(rows)
    expected = {}
    for batch in per_batch:
        groups = [c for row, c in copies.items() if row[9] == batch]
        repeated = per_batch[batch] - len(groups)
        if repeated:
            expected[batch] = (per_batch[batch], repeated, sum(1 for c in groups if c > 1))
    assert got == expected
