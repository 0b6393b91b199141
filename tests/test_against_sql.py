"""Each job against an independent DuckDB statement of its result, on the small and the odd tables."""

import pytest

from rowcheck.plans import gold, sql_checks
from tests.helpers import duck, rows

ORDERED = {
    "injected_vs_detected": (gold.injected_vs_detected, sql_checks.INJECTED_VS_DETECTED_SQL),
    "reason_totals": (gold.reason_totals, sql_checks.REASON_TOTALS_SQL),
    "report_daily_summary": (gold.report_daily_summary, sql_checks.REPORT_DAILY_SUMMARY_SQL),
    "report_daily_by_rule": (gold.report_daily_by_rule, sql_checks.REPORT_DAILY_BY_RULE_SQL),
    "top_stores": (gold.top_stores, sql_checks.TOP_STORES_SQL),
    "top_skus": (gold.top_skus, sql_checks.TOP_SKUS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    import os

    path = os.path.join(data_root, request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_matches_sql_in_order(spark, dataset, name):
    path, con = dataset
    job, sql = ORDERED[name]
    df = job(spark, path)
    cur = con.execute(sql)
    assert df.columns == [d[0] for d in cur.description]
    assert rows(df.collect()) == rows(cur.fetchall())
