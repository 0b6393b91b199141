"""How figures come about over time: replayed validation runs, past publications, and dates that are still filling up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowcheck import retail
from rowcheck.functions.timeparse import MICROS_PER_DAY, utc_date
from rowcheck.operators.metrics import rate, status_counts, with_business_date
from rowcheck.operators.rules import evaluate, retail_rules, with_event_ts
from rowcheck.sources.tables import materialize


def midnight(day: Column) -> Column:
    """The instant at which a UTC date starts."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY))


def validation_runs(
    bronze: DataFrame,
    late_days: int = retail.DEFAULT_LATE_DAYS,
    spike_threshold: int = retail.DEFAULT_SPIKE_THRESHOLD,
) -> DataFrame:
    """The counts of a nightly validation run after each date on which rows landed.

    Each run reads everything landed so far and judges lateness by its own clock.
    A row's verdict changes once at most: at the run in which it becomes late. So
    rows are not read per run; they are counted once by the dates at which they enter and
    become late, and running totals over these few counts give every run.
    """
    lasting = [r for r in retail_rules(F.col("ingest_ts"), late_days, spike_threshold) if r.code != retail.LATE_EVENT_TIME]
    counts = (
        evaluate(with_event_ts(bronze), lasting)
        .groupBy(
            F.date_add(utc_date(F.col("ingest_ts")), 1).alias("enters"),
            F.date_add(utc_date(F.col("event_ts")), late_days + 1).alias("late_from"),
            "dq_status",
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )

    n, none = F.col("n"), F.lit(0)
    late_at_once = F.coalesce(F.col("late_from") <= F.col("enters"), F.lit(False))
    of = lambda status: F.when(F.col("dq_status") == F.lit(status), n).otherwise(none)
    valid, undecided = of(retail.VALID), of(retail.UNDECIDED)

    def change(day: Column, landed: Column, valid: Column, undecided: Column, left: Column) -> Column:
        return F.struct(
            day.alias("day"), landed.alias("landed"), valid.alias("valid"), undecided.alias("undecided"), left.alias("left")
        )

    entry = change(F.col("enters"), n, F.when(late_at_once, none).otherwise(valid), F.when(late_at_once, none).otherwise(undecided), none)
    turns_late = ~late_at_once & F.col("late_from").isNotNull()
    ageing = F.when(turns_late, change(F.col("late_from"), none, -valid, -undecided, valid))
    days = (
        counts.select(F.inline(F.array_compact(F.array(entry, ageing))))
        .filter("day IS NOT NULL")
        .groupBy("day")
        .agg(*[F.sum(c).alias(c) for c in ("landed", "valid", "undecided", "left")])
    )
    # One row per calendar date, however large Bronze is.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = days.select("day", (F.col("landed") > 0).alias("is_run"), *[F.sum(c).over(so_far).alias(c) for c in days.columns[1:]])
    return totals.filter("is_run").select(
        midnight(F.col("day")).alias("run_at"),
        F.col("landed").alias("bronze_count"),
        F.col("valid").alias("silver_count"),
        (F.col("landed") - F.col("valid") - F.col("undecided")).alias("violation_count"),
        F.col("undecided").alias("undecided_count"),
        (F.col("left") - F.lag("left", 1, 0).over(Window.orderBy("day"))).alias("left_silver"),
    )


def publication_history(evaluated: DataFrame, publications: DataFrame) -> DataFrame:
    """What the daily summary showed of its date at each publication, and how that changed from the one before.

    ``publications`` holds ``business_date`` and ``published_at``; repeated rows and failed publications (without a
    time) change nothing. Events are counted per date and arrival first. Each arrival is then
    given to the first publication that could show it, so running totals give all publications.
    """
    published = publications.filter("published_at IS NOT NULL").select("business_date", "published_at").distinct()
    arrivals = with_business_date(evaluated).groupBy("business_date", "ingest_ts").agg(*status_counts())
    nothing = F.lit(0).cast("long")
    marks = arrivals.select(
        "business_date", F.col("ingest_ts").alias("at"), F.lit(False).alias("is_publication"), "total_events", "invalid_events"
    )
    marks = marks.union(published.select("business_date", "published_at", F.lit(True), nothing, nothing))
    of_date = Window.partitionBy("business_date").orderBy("at", "is_publication")
    so_far = of_date.rowsBetween(Window.unboundedPreceding, 0)
    shown = marks.select(
        "business_date", "at", "is_publication", *[F.sum(c).over(so_far).alias(c) for c in ("total_events", "invalid_events")]
    ).filter("is_publication")
    invalid_rate = F.when(F.col("total_events") > 0, rate("invalid_events", "total_events"))
    since = lambda c: (F.col(c) - F.lag(c).over(of_date)).alias("added_events" if c == "total_events" else "rate_change")
    return shown.withColumn("invalid_rate", invalid_rate).select(
        "business_date", F.col("at").alias("published_at"), "total_events", "invalid_events", "invalid_rate",
        since("total_events"), since("invalid_rate"),
    )


def date_completeness(parsed: DataFrame) -> DataFrame:
    """How complete each business date is, judged by how late the events of earlier dates arrived.

    For each delay of k days, the dates old enough to know it tell by what factor a date still grows
    from the day before. A date's completeness is one over the product of the factors that lie ahead of
    it. Events are counted per date and delay first; all further rows are dates and days.
    """
    arrival = utc_date(F.col("ingest_ts"))
    counts = with_business_date(parsed).groupBy("business_date", arrival.alias("arrival")).agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts, "date-arrivals")
    first, last = counts.agg(F.min("arrival"), F.max("arrival")).first()
    inside = F.col("business_date").between(F.lit(first), F.lit(last))
    lag = F.greatest(F.datediff("arrival", "business_date"), F.lit(0))
    age = F.datediff(F.lit(last).cast("date"), "business_date")
    counts = counts.filter(inside).select("business_date", age.alias("age_days"), lag.alias("lag"), "n")

    # An event with some lag is in the count of every longer delay that its date is old enough to know.
    longest = counts.agg(F.max("lag")).first()[0] or 0
    known_delays = F.expr(f"filter(sequence(0, {int(longest)}), k -> k >= greatest(lag, 1) AND k <= age_days)")
    delayed = counts.select("lag", "n", F.explode(known_delays).alias("k"))
    grown, before = F.sum("n"), F.sum(F.when(F.col("lag") < F.col("k"), F.col("n")))
    factors = delayed.groupBy("k").agg(F.coalesce(grown / before, F.lit(1.0)).alias("factor"))
    ahead = Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, 0)  # one row per day of delay
    growth = factors.select((F.col("k") - 1).alias("age_days"), F.product("factor").over(ahead).alias("growth"))

    dates = counts.groupBy("business_date", "age_days").agg(F.sum("n").alias("arrived_events"))
    complete = F.lit(1.0) / F.coalesce("growth", F.lit(1.0))
    return dates.join(growth, "age_days", "left").select(
        "business_date",
        "age_days",
        "arrived_events",
        complete.alias("completeness"),
        (F.col("arrived_events") / complete).alias("expected_events"),
    )
