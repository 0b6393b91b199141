"""Rule evaluation on hand-built edge rows: boundaries, NULL logic and several failures at once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowcheck import retail
from rowcheck.functions.timeparse import parse_instant
from rowcheck.operators.rules import (
    RunContext,
    evaluate_events,
    silver_rows,
    undecided_rows,
    violation_rows,
)

AS_OF = dt.datetime(2024, 1, 10, 12, 0, 0, tzinfo=dt.timezone.utc)
NAN = float("nan")

# Made-up events for the test, one per boundary or NULL case:
# case, event_time, store_id, sku, price, quantity, expected flags (missing, negative, spike, late), status
EDGE_ROWS = [
    ("clean", "2024-01-10T11:00:00+00:00", 100, "A", 3.5, 1, (False, False, False, False), "valid"),
    ("inside every boundary", "2024-01-08 12:00:00", 100, "A", 0.0, 249, (False, False, False, False), "valid"),
    ("just late", "2024-01-08 11:59:59.999999", 100, "A", 3.5, 1, (False, False, False, True), "invalid"),
    ("just negative", "2024-01-10 11:00:00", 100, "A", -0.01, 1, (False, True, False, False), "invalid"),
    ("at the threshold", "2024-01-10 11:00:00", 100, "A", 3.5, 250, (False, False, True, False), "invalid"),
    ("no store", "2024-01-10 11:00:00", None, "A", 3.5, 1, (True, False, False, False), "invalid"),
    ("no sku", "2024-01-10 11:00:00", 100, None, 3.5, 1, (True, False, False, False), "invalid"),
    ("unparsable time", "junk", 100, "A", 3.5, 1, (True, False, False, None), "invalid"),
    ("all four fail", "2024-01-01 00:00:00", None, "A", -1.0, 900, (True, True, True, True), "invalid"),
    ("null price", "2024-01-10 11:00:00", 100, "A", None, 1, (False, None, False, False), "undecided"),
    ("null quantity", "2024-01-10 11:00:00", 100, "A", 3.5, None, (False, False, None, False), "undecided"),
    ("null beside a failure", "2024-01-10 11:00:00", 100, "A", None, 300, (False, None, True, False), "invalid"),
    ("odd but passing", "2030-01-01 00:00:00", -1, "", NAN, -5, (False, False, False, False), "valid"),
    ("late only by its offset", "2024-01-08T13:00:00+02:00", 100, "A", 3.5, 1, (False, False, False, True), "invalid"),
    ("broken json line", None, None, None, None, None, (True, None, None, None), "invalid"),
]

SCHEMA = "case string, event_time string, store_id int, sku string, price double, quantity int"


@pytest.fixture(scope="module")
def evaluated(spark):
    df = spark.createDataFrame([r[:6] for r in EDGE_ROWS], SCHEMA)
    return {r["case"]: r for r in evaluate_events(df, AS_OF).collect()}


@pytest.mark.parametrize("row", EDGE_ROWS, ids=[r[0] for r in EDGE_ROWS])
def test_edge_row(evaluated, row):
    got = evaluated[row[0]]
    assert tuple(got[f] for f in retail.FLAG_COLUMNS) == row[6]
    assert got["dq_status"] == row[7]
    expected_reasons = ", ".join(code for code, flag in zip(retail.REASON_CODES, row[6]) if flag)
    assert got["violation_reasons"] == expected_reasons
    assert got["rule_missing_required"] is not None
    assert got["is_valid"] == {"valid": True, "invalid": False, "undecided": None}[row[7]]


def test_raw_values_unchanged(evaluated):
    for case, event_time, store, sku, price, qty, *_ in EDGE_ROWS:
        got = evaluated[case]
        assert (got["event_time"], got["store_id"], got["sku"], got["quantity"]) == (event_time, store, sku, qty)


def test_outputs_partition_rows(spark):
    df = spark.createDataFrame([r[:6] for r in EDGE_ROWS], SCHEMA)
    ev = RunContext.new().stamp(evaluate_events(df, AS_OF))
    s, v, u = silver_rows(ev), violation_rows(ev), undecided_rows(ev)
    assert s.count() + v.count() + u.count() == len(EDGE_ROWS)
    assert "rule_late_event" not in s.columns and "dq_run_id" in s.columns
    assert v.filter(F.col("violation_reasons") == "").count() == 0
    assert u.filter(F.col("violation_reasons") != "").count() == 0
    assert ev.select("dq_run_id", "dq_created_at").distinct().count() == 1


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-03-04T12:00:00+02:00", dt.datetime(2025, 3, 4, 10, 0, 0)),
        ("2025-03-04 10:15:22.123456", dt.datetime(2025, 3, 4, 10, 15, 22, 123456)),
        ("2025-03-04T10:15:22Z", dt.datetime(2025, 3, 4, 10, 15, 22)),
        ("2025-03-04 10:15:22", dt.datetime(2025, 3, 4, 10, 15, 22)),
        ("2025-03-04T10:15:22-05:00", dt.datetime(2025, 3, 4, 15, 15, 22)),
        ("2025-03-04T10:15:22.1234567", None),
        ("2025-02-30 10:00:00", None),
        ("2025-03-04T25:61:00+00:00", None),
        ("31/03/2025 14:02", None),
        ("1741083322", None),
        ("2025-03-04", None),
        (" 2025-03-04 10:15:22", None),
        ("", None),
        ("   ", None),
        ("not-a-time", None),
    ],
)
def test_parse_instant(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_instant(F.col("t")).alias("ts")).first()["ts"]
    assert got == expected


def test_parse_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.createDataFrame([("2025-03-04 10:15:22",)], "t string").select(
            F.unix_micros(parse_instant(F.col("t"))).alias("us")
        ).first()["us"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == int(dt.datetime(2025, 3, 4, 10, 15, 22, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
