"""Publishing all layers together, and the dashboard that reads them by name."""

import pytest

from rowcheck.plans import dashboard, gold
from rowcheck.plans.common import bronze
from rowcheck.sources.publications import read_group

REPORTS = [gold.report_daily_summary, gold.report_daily_by_rule, gold.top_stores, gold.top_skus, gold.injected_vs_detected]


def drop_tables(spark, names):
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_statements_equal_the_reports(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = dashboard.bronze_to_dashboard(spark, data_dir)
    assert found.columns == list(dashboard.DASHBOARD_COLUMNS)
    rows = found.orderBy("statement", "position").collect()
    for number, report in enumerate(REPORTS, 1):
        own = [r for r in rows if r.statement == number]
        expected = report(spark, data_dir).withColumnRenamed("cnt", "violation_count")
        assert [r.position for r in own] == list(range(1, len(own) + 1))
        assert [tuple(r[c] for c in expected.columns) for r in own] == [tuple(r) for r in expected.collect()]
        absent = set(found.columns) - set(expected.columns) - {"statement", "position"}
        assert not any(r[c] is not None for r in own for c in absent)
    assert spark.table("bronze_events").exceptAll(bronze(spark, data_dir)).count() == 0


def test_nothing_invalid_gives_empty_tables(spark, sf_small, tmp_path):
    valid = bronze(spark, sf_small).limit(5).selectExpr(
        "'2025-03-04 10:00:00' AS event_time", "1 AS store_id", "'A' AS sku", "1.0D AS price", "1 AS quantity", "channel",
        "payment_type", "txn_id", "injected_issue", "id", "batch_id", "TIMESTAMP '2025-03-04 12:00:00Z' AS ingest_ts",
    )
    for events, statements in ((valid, [1]), (valid.limit(0), [])):
        dashboard.publish_layers(events, str(tmp_path / "layers"))
        assert [r.statement for r in dashboard.dashboard(spark).collect()] == statements
        assert spark.table("gold_dq_worst_skus").count() == 0
    drop_tables(spark, read_group(spark, str(tmp_path / "layers")))
