"""Dashboard views: ordered Gold tables and top-k rankings.

Ties are broken on the group key, ascending with NULL last, so that rankings
are reproducible. A top-k is planned as ``TakeOrderedAndProject``: each task
keeps its own k best rows and only those reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcheck.functions.timeparse import utc_date

TOP_K = 20


def report_daily_summary(summary: DataFrame) -> DataFrame:
    """Daily summary, newest event date first, the NULL-date row last."""
    return summary.orderBy(F.desc_nulls_last("business_date"))


def report_daily_by_rule(by_rule: DataFrame) -> DataFrame:
    """Reason counts per day: newest date first, then largest count, then reason text."""
    return by_rule.orderBy(
        F.desc_nulls_last("business_date"), F.desc("violation_count"), F.asc("violation_reasons")
    )


def top_by_invalid(worst: DataFrame, key: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` groups with most invalid events; ties by key ascending, NULL last."""
    return worst.orderBy(F.desc("invalid_events"), F.asc_nulls_last(key)).limit(k)


def top_stores(worst_stores: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_by_invalid(worst_stores, "store_id", k)


def top_skus(worst_skus: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_by_invalid(worst_skus, "sku", k)


def violations_for(violations: DataFrame, business_date, violation_reasons: str) -> DataFrame:
    """Drill down to the violating rows of one business date (None for rows without a time)
    and one exact reason combination."""
    target = F.lit(business_date).cast("date") if business_date is not None else F.lit(None).cast("date")
    return violations.filter(
        utc_date(F.col("event_ts")).eqNullSafe(target) & (F.col("violation_reasons") == F.lit(violation_reasons))
    )
