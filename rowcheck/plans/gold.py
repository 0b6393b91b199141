"""Gold jobs: daily health KPIs, rankings, dashboard views and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcheck import retail
from rowcheck.operators import metrics, reports, trends
from rowcheck.operators.rules import violation_rows, with_event_ts
from rowcheck.sources.tables import read_table
from rowcheck.plans.common import bronze, evaluated_bronze


def gold_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, valid, invalid and undecided events and the invalid percentage per event date."""
    return metrics.daily_summary(evaluated_bronze(spark, data_dir))


def gold_daily_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid events per event date and exact reason combination."""
    return metrics.daily_by_rule(evaluated_bronze(spark, data_dir))


def gold_worst_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid events per store over all dates, NULL store included."""
    return metrics.worst_stores(evaluated_bronze(spark, data_dir))


def gold_worst_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid events per SKU text over all dates, NULL and blank SKUs included."""
    return metrics.worst_skus(evaluated_bronze(spark, data_dir))


def injected_vs_detected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injected fault labels against detected reasons over the invalid rows, largest first."""
    return metrics.injected_vs_detected(evaluated_bronze(spark, data_dir))


def reason_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid rows per reason combination over all dates, largest first."""
    return metrics.reason_totals(evaluated_bronze(spark, data_dir))


def report_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary, newest event date first and the NULL date last."""
    return reports.report_daily_summary(gold_daily_summary(spark, data_dir))


def report_daily_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reason counts per day, newest date first, then largest count."""
    return reports.report_daily_by_rule(gold_daily_by_rule(spark, data_dir))


def top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 stores with most invalid events."""
    return reports.top_stores(gold_worst_stores(spark, data_dir))


def top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 SKUs with most invalid events."""
    return reports.top_skus(gold_worst_skus(spark, data_dir))


def daily_reason_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date and single rule, invalid rows failing that rule."""
    return metrics.daily_reason_code_counts(evaluated_bronze(spark, data_dir))


def store_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, invalid and undecided events and invalid percentage per store and event date."""
    return metrics.store_daily_quality(evaluated_bronze(spark, data_dir))


def sku_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, invalid and undecided events and invalid percentage per SKU and event date."""
    return metrics.sku_daily_quality(evaluated_bronze(spark, data_dir))


def channel_payment_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid share per sales channel and payment type."""
    return metrics.channel_payment_quality(evaluated_bronze(spark, data_dir))


def batch_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing batch: time, size, status counts, labelled faults and origin."""
    return metrics.batch_quality_audit(evaluated_bronze(spark, data_dir))


def ingest_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of what landed in each UTC hour of arrival."""
    return metrics.ingest_hourly_quality(evaluated_bronze(spark, data_dir))


def late_events_by_arrival_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival date: rows, rows late on arrival, unparsable times and the dates late rows fell on."""
    return metrics.late_events_by_arrival_day(evaluated_bronze(spark, data_dir))


def batch_touched_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business dates each landing batch touches and how long before arrival they lie."""
    return metrics.batch_touched_dates(with_event_ts(bronze(spark, data_dir)))


def violations_for_date_reason(
    spark: SparkSession,
    data_dir: str,
    business_date: str | None = None,
    violation_reasons: str | None = None,
) -> DataFrame:
    """The violating rows behind one dashboard cell.

    Without parameters the cell is the largest one of the daily reason counts
    (newest date first on ties), found with a one-row top-k.
    """
    evaluated = evaluated_bronze(spark, data_dir)
    if business_date is not None and violation_reasons is None:
        raise ValueError("a cell needs violation_reasons as well as its business date")
    if violation_reasons is None:
        cell = (
            metrics.daily_by_rule(evaluated)
            .orderBy(F.desc("violation_count"), F.desc_nulls_last("business_date"), F.asc("violation_reasons"))
            .limit(1)
            .collect()
        )
        if not cell:
            business_date, violation_reasons = None, ""
        else:
            business_date, violation_reasons = cell[0]["business_date"], cell[0]["violation_reasons"]
    cols = [*retail.EVENT_FIELDS, "id", "batch_id", "ingest_ts", "event_ts", "violation_reasons"]
    return reports.violations_for(violation_rows(evaluated), business_date, violation_reasons).select(*cols)


def digest_seven_day_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing totals, invalid counts and rate per event date."""
    return trends.seven_day_trend(gold_daily_summary(spark, data_dir))


def threshold_breaches(spark: SparkSession, data_dir: str, threshold_pct: float = 5.0) -> DataFrame:
    """Event dates whose invalid percentage exceeds an alert threshold."""
    return trends.threshold_breaches(gold_daily_summary(spark, data_dir), threshold_pct)


def week_over_week_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid percentage per week of event time with the previous week's and the change."""
    return trends.week_over_week(evaluated_bronze(spark, data_dir))


def month_over_month_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid percentage per month of event time with the previous month's and the change."""
    return trends.month_over_month(evaluated_bronze(spark, data_dir))


def store_anomaly_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-days whose invalid percentage is far above the store's recent level."""
    return trends.store_anomalies(store_daily_quality(spark, data_dir))


def late_arrival_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that published daily summaries lack, per business date, to size restatements."""
    return metrics.late_arrival_backlog(evaluated_bronze(spark, data_dir), read_table(spark, data_dir, "gold_publish_log"))
