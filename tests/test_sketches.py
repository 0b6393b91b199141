import datetime as dt
import os
from collections import defaultdict

from rowcheck.functions.timeparse import utc_date
from rowcheck.operators import sketches
from rowcheck.operators.rules import with_event_ts
from rowcheck.plans import publish


def near(estimate, exact):
    return abs(estimate - exact) <= 0.05 * exact


def test_refreshed_sketches_equal_a_full_count(spark, data_root):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_root, folder)
        exact = defaultdict(set)
        events = with_event_ts(spark.read.parquet(os.path.join(path, "pos_events.parquet")))
        for r in events.select("store_id", utc_date(events.event_ts).alias("day"), "txn_id").collect():
            exact[r.store_id, r.day].update({r.txn_id} - {None})
        got = {(r.store_id, r.business_date): r.distinct_txn for r in publish.distinct_txn_current(spark, path).collect()}
        assert got.keys() == exact.keys()
        assert all(near(got[key], len(txns)) for key, txns in exact.items())


def test_refresh_merges_late_events_and_can_be_repeated(spark, tmp_path):
    days, path = [dt.datetime(2025, 4, d, 12) for d in (1, 2, 3)], str(tmp_path / "sketches")
    schema = "store_id int, event_ts timestamp, txn_id string"
    first = [(1, days[0], f"t{k}") for k in range(20_000)] + [(1, days[1], ""), (None, None, "t1"), (2, days[0], None)]
    later = [(1, days[0], f"t{k}") for k in range(15_000, 30_000)] + [(1, days[2], "t1"), (None, None, "t2"), (None, None, "t1")]
    sketches.store_txn_sketches(spark.createDataFrame(first, schema), path)
    files = lambda: set(os.listdir(os.path.join(path, "business_date=2025-04-02")))
    untouched = files()
    for _ in range(2):
        sketches.refresh_txn_sketches(spark.createDataFrame(later, schema), path)
        got = {(r.store_id, r.business_date): r.distinct_txn for r in sketches.distinct_txns(spark, path).collect()}
        assert near(got.pop((1, days[0].date())), 30_000)
        assert got == {(1, days[1].date()): 1, (1, days[2].date()): 1, (None, None): 2, (2, days[0].date()): 0}
    assert files() == untouched
    by_store = {r.store_id: r.distinct_txn for r in sketches.distinct_txns(spark, path, "store_id").collect()}
    assert near(by_store[1], 30_001) and by_store[2] == 0
    sketches.refresh_txn_sketches(spark.createDataFrame([], schema), path)
    assert sketches.distinct_txns(spark, path).count() == 5
