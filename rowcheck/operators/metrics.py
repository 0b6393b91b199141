"""Gold metrics: conditional aggregates over evaluated rows.

Every metric is one ``groupBy`` over the evaluated projection, so Spark runs a
partial (map-side) aggregate before its single shuffle; a hot key such as a
store holding a large share of rows, or the NULL group of rows without a time,
is combined on the map side and never lands whole in one task. NULL groups are
kept so that totals reconcile with the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcheck import retail
from rowcheck.functions.timeparse import utc_date, utc_hour


def is_status(status: str) -> Column:
    return F.col("dq_status") == F.lit(status)


def rate(numerator: str, denominator: str) -> Column:
    """``numerator * 100 / denominator`` as an unrounded double percentage."""
    return F.col(numerator).cast("double") * F.lit(100.0) / F.col(denominator).cast("double")


def with_business_date(evaluated: DataFrame) -> DataFrame:
    """Add ``business_date``, the UTC calendar date of ``event_ts`` (NULL without a time)."""
    return evaluated.withColumn("business_date", utc_date(F.col("event_ts")))


def status_counts(total_name: str = "total_events") -> list[Column]:
    return [
        F.count(F.lit(1)).alias(total_name),
        F.count_if(is_status(retail.VALID)).alias("valid_events"),
        F.count_if(is_status(retail.INVALID)).alias("invalid_events"),
        F.count_if(is_status(retail.UNDECIDED)).alias("undecided_events"),
    ]


def daily_summary(evaluated: DataFrame) -> DataFrame:
    """Total, valid, invalid and undecided events and the invalid percentage per event date."""
    return (
        with_business_date(evaluated)
        .groupBy("business_date")
        .agg(*status_counts())
        .withColumn("invalid_rate", rate("invalid_events", "total_events"))
    )


def invalid_counts(evaluated: DataFrame, keys: list, name: str) -> DataFrame:
    """Invalid rows per key combination, for combinations that have any.

    Counted as a conditional aggregate and filtered afterwards, rather than
    filtering rows first: a row filter on the status would be pushed below
    the evaluation and re-evaluate the time parsing inside the predicate,
    while this way each row is evaluated once in the projection that feeds
    the partial aggregate.
    """
    return (
        evaluated.groupBy(*keys)
        .agg(F.count_if(is_status(retail.INVALID)).alias(name))
        .filter(F.col(name) > 0)
    )


def daily_by_rule(evaluated: DataFrame) -> DataFrame:
    """Invalid events per event date and exact reason combination."""
    return invalid_counts(with_business_date(evaluated), ["business_date", "violation_reasons"], "violation_count")


def invalid_by(evaluated: DataFrame, key: str) -> DataFrame:
    """Invalid events per value of ``key`` over all dates, NULL kept as a group."""
    return invalid_counts(evaluated, [key], "invalid_events")


def worst_stores(evaluated: DataFrame) -> DataFrame:
    return invalid_by(evaluated, "store_id")


def worst_skus(evaluated: DataFrame) -> DataFrame:
    return invalid_by(evaluated, "sku")


def injected_vs_detected(evaluated: DataFrame) -> DataFrame:
    """Injected fault label against detected reasons, over the invalid rows, largest first."""
    return invalid_counts(evaluated, ["injected_issue", "violation_reasons"], "cnt").orderBy(
        F.desc("cnt"), F.asc_nulls_last("injected_issue"), F.asc("violation_reasons")
    )


def reason_totals(evaluated: DataFrame) -> DataFrame:
    """Invalid rows per reason combination over all dates, largest first."""
    return invalid_counts(evaluated, ["violation_reasons"], "total").orderBy(
        F.desc("total"), F.asc("violation_reasons")
    )


def run_counts(evaluated: DataFrame) -> DataFrame:
    """All rows and the rows of each output, in one aggregate."""
    return evaluated.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(is_status(retail.VALID)).alias("silver_count"),
        F.count_if(is_status(retail.INVALID)).alias("violation_count"),
        F.count_if(is_status(retail.UNDECIDED)).alias("undecided_count"),
    )


def _stack(df: DataFrame, key_name: str, keyed: Sequence[tuple[str, Sequence[Column]]], names: Sequence[str]) -> DataFrame:
    """Turn one wide row of per-key values into one row per key (an unpivot)."""
    structs = [
        F.struct(F.lit(key).alias(key_name), *[c.alias(n) for c, n in zip(cols, names)]) for key, cols in keyed
    ]
    return df.select(F.inline(F.array(*structs)))


def rule_flag_counts(evaluated: DataFrame, codes: Sequence[str] = retail.REASON_CODES) -> DataFrame:
    """Per rule code: rows whose flag is true, false and NULL."""
    aggs = []
    for code in codes:
        flag = F.col(retail.FLAG_OF_CODE[code])
        aggs += [
            F.count_if(flag).alias(f"{code}_failed"),
            F.count_if(~flag).alias(f"{code}_passed"),
            F.count_if(flag.isNull()).alias(f"{code}_unknown"),
        ]
    wide = evaluated.agg(*aggs)
    keyed = [(c, [F.col(f"{c}_failed"), F.col(f"{c}_passed"), F.col(f"{c}_unknown")]) for c in codes]
    return _stack(wide, "rule_code", keyed, ["failed", "passed", "unknown"])


def daily_reason_code_counts(evaluated: DataFrame) -> DataFrame:
    """Per event date and single rule code, invalid rows whose flag for that rule is true."""
    invalid = is_status(retail.INVALID)
    per_day = (
        with_business_date(evaluated)
        .groupBy("business_date")
        .agg(*[F.count_if(invalid & F.col(retail.FLAG_OF_CODE[c])).alias(c) for c in retail.REASON_CODES])
    )
    structs = [
        F.struct(F.lit(c).alias("rule_code"), F.col(c).alias("failed_events")) for c in retail.REASON_CODES
    ]
    return (
        per_day.select("business_date", F.inline(F.array(*structs)))
        .filter(F.col("failed_events") > 0)
    )


def quality_by(evaluated: DataFrame, *keys: str) -> DataFrame:
    """Total, invalid and undecided events and the invalid percentage per key combination."""
    return (
        evaluated.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_if(is_status(retail.INVALID)).alias("invalid_events"),
            F.count_if(is_status(retail.UNDECIDED)).alias("undecided_events"),
        )
        .withColumn("invalid_rate", rate("invalid_events", "total_events"))
    )


def store_daily_quality(evaluated: DataFrame) -> DataFrame:
    return quality_by(with_business_date(evaluated), "store_id", "business_date")


def sku_daily_quality(evaluated: DataFrame) -> DataFrame:
    return quality_by(with_business_date(evaluated), "sku", "business_date")


def channel_payment_quality(evaluated: DataFrame) -> DataFrame:
    return quality_by(evaluated, "channel", "payment_type")


def batch_quality_audit(evaluated: DataFrame) -> DataFrame:
    """Per landing batch: its time, status counts, labelled faults and whether it came from the file feed."""
    return evaluated.groupBy("batch_id").agg(
        F.min("ingest_ts").alias("ingest_ts"),
        *status_counts(),
        F.count_if(F.col("injected_issue").isNotNull()).alias("labelled_faults"),
        F.bool_and(F.col("id").isNull()).alias("from_feed"),
    )


def ingest_hourly_quality(evaluated: DataFrame) -> DataFrame:
    """Quality of what landed each UTC hour of arrival."""
    return (
        evaluated.groupBy(utc_hour(F.col("ingest_ts")).alias("arrival_hour"))
        .agg(
            F.count(F.lit(1)).alias("landed"),
            F.count_if(is_status(retail.INVALID)).alias("invalid_events"),
            F.count_if(is_status(retail.UNDECIDED)).alias("undecided_events"),
            F.count_if(F.col("rule_late_event")).alias("late_events"),
            F.count_if(F.col("rule_missing_required")).alias("missing_required"),
        )
        .withColumn("invalid_rate", rate("invalid_events", "landed"))
    )


def late_events_by_arrival_day(evaluated: DataFrame) -> DataFrame:
    """Per arrival date: rows, rows already late on arrival, unparsable times and the dates late rows fell on."""
    late_date = F.when(F.col("rule_late_event"), utc_date(F.col("event_ts")))
    return evaluated.groupBy(utc_date(F.col("ingest_ts")).alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("arrived"),
        F.count_if(F.col("rule_late_event")).alias("late"),
        F.count_if(F.col("event_ts").isNull()).alias("unparsable"),
        F.min(late_date).alias("earliest_business_date"),
        F.count_distinct(late_date).alias("late_dates"),
    )


def batch_touched_dates(parsed: DataFrame) -> DataFrame:
    """Which business dates each landing batch touches, and how far before arrival they lie."""
    per_date = (
        with_business_date(parsed)
        .groupBy("batch_id", "business_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("ingest_ts").alias("batch_ingest_ts"))
    )
    return per_date.select(
        "batch_id",
        "business_date",
        "rows",
        F.datediff(utc_date(F.col("batch_ingest_ts")), F.col("business_date")).alias("days_before_arrival"),
    )


def late_arrival_backlog(evaluated: DataFrame, publications: DataFrame) -> DataFrame:
    """Per business date, the events that arrived after its summary was first and last published.

    ``publications`` holds ``business_date`` and ``published_at``, one row per
    publication. Events are counted per date and arrival first, so only those few
    counts meet the publications.
    """
    published = publications.groupBy(F.col("business_date").alias("published_date")).agg(
        F.min("published_at").alias("first_published_at"), F.max("published_at").alias("last_published_at")
    )
    arrivals = with_business_date(evaluated).groupBy("business_date", "ingest_ts").agg(*status_counts())
    missed = lambda since, events: F.coalesce(F.sum(F.when(F.col("ingest_ts") > F.col(since), F.col(events))), F.lit(0))
    return (
        arrivals.join(published, F.col("business_date").eqNullSafe(F.col("published_date")), "left")
        .groupBy("business_date", "first_published_at", "last_published_at")
        .agg(
            F.sum("total_events").alias("total_events"),
            missed("first_published_at", "total_events").alias("backlog_events"),
            missed("first_published_at", "invalid_events").alias("backlog_invalid_events"),
            missed("last_published_at", "total_events").alias("open_events"),
        )
    )


def revenue_distortion(evaluated: DataFrame) -> DataFrame:
    """Per business date, the sales of all events, of valid ones and of rejected ones, and events without an amount.

    An amount is price times quantity; returns count as they are. An event has none
    if either is missing or the price is not finite.
    """
    price = F.col("price")
    finite = ~F.isnan(price) & (F.abs(price) < F.lit(float("inf")))
    amount = F.when(finite, price * F.col("quantity"))
    total = lambda value, name: F.coalesce(F.sum(value), F.lit(0.0)).alias(name)
    return with_business_date(evaluated).withColumn("amount", amount).groupBy("business_date").agg(
        total(F.col("amount"), "bronze_revenue"),
        total(F.when(is_status(retail.VALID), F.col("amount")), "silver_revenue"),
        total(F.when(is_status(retail.INVALID), F.col("amount")), "rejected_revenue"),
        F.count_if(F.col("amount").isNull()).alias("no_amount_events"),
    )
