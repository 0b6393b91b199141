"""Declarative row rules and their evaluation in a single projection.

A rule is a value: the name of its flag column, the reason code it reports and
a boolean condition that is true when the row *fails*. Conditions follow SQL's
three-valued logic, so a rule whose input is NULL yields a NULL flag; a row
that no rule fails but that has an undecidable flag is neither valid nor
invalid, and is reported with status ``undecided`` instead of being lost.

Evaluation adds all flags, ``is_valid``, the joined reason string and the
status in one stateless projection: no shuffle, no Python, and the same code
serves batch tables and streams.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcheck import retail
from rowcheck.functions.timeparse import EVENT_TIME_PATTERN, parse_instant


@dataclass(frozen=True)
class Rule:
    """One row rule: ``condition`` is true when a row fails it."""

    flag: str
    code: str
    condition: Column


AsOf = Column | dt.datetime | str | None


def as_of_column(as_of: AsOf) -> Column:
    """The instant lateness is measured against.

    A Column (such as ``ingest_ts`` for "late on arrival") is used as is; a
    datetime or text is a fixed literal; None captures the current instant once,
    on the driver, so that every action of a run sees the same clock.
    """
    if isinstance(as_of, Column):
        return as_of
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc)
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=dt.timezone.utc)
        return F.lit(as_of.isoformat()).cast("timestamp")
    if not re.match(EVENT_TIME_PATTERN, as_of):
        raise ValueError(f"not an instant: {as_of!r}; give a date and a time, such as 2025-05-01T00:00:00Z")
    instant = dt.datetime.fromisoformat(as_of)
    return as_of_column(instant)


def missing_required(*columns: str) -> Column:
    """True when any of the columns is NULL; never NULL itself."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def below(column: str, minimum: float) -> Column:
    return F.col(column) < F.lit(minimum)


def at_or_above(column: str, limit: float) -> Column:
    return F.col(column) >= F.lit(limit)


def older_than(ts_column: str, as_of: AsOf, days: int) -> Column:
    """True when ``ts_column`` is strictly before ``as_of`` minus ``days`` days."""
    return F.col(ts_column) < as_of_column(as_of) - F.make_dt_interval(days=F.lit(int(days)))


def retail_rules(
    as_of: AsOf = None,
    late_days: int = retail.DEFAULT_LATE_DAYS,
    spike_threshold: int = retail.DEFAULT_SPIKE_THRESHOLD,
) -> list[Rule]:
    """The four retail rules, reading ``event_ts`` (see :func:`with_event_ts`)."""
    return [
        Rule("rule_missing_required", retail.MISSING_REQUIRED_FIELDS, missing_required("store_id", "sku", "event_ts")),
        Rule("rule_negative_price", retail.NEGATIVE_PRICE, below("price", 0)),
        Rule("rule_quantity_spike", retail.QUANTITY_SPIKE, at_or_above("quantity", spike_threshold)),
        Rule("rule_late_event", retail.LATE_EVENT_TIME, older_than("event_ts", as_of, late_days)),
    ]


def with_event_ts(df: DataFrame, source: str = "event_time") -> DataFrame:
    """Add ``event_ts``, the parsed instant of the raw text, keeping the text.

    The instant is exploded from an array of one, because Spark repeats a plain expression in every
    filter and flag that uses it, and parsing is the dearest part of the evaluation.
    """
    return df.drop("event_ts").select("*", F.explode(F.array(parse_instant(F.col(source)))).alias("event_ts"))


def evaluate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each rule's flag, ``is_valid``, ``violation_reasons`` and ``dq_status``.

    All other columns pass through unchanged.
    """
    flagged = df.withColumns({r.flag: r.condition for r in rules})
    any_failed = reduce(lambda a, b: a | b, [F.col(r.flag) for r in rules])
    reasons = F.concat_ws(", ", *[F.when(F.col(r.flag), F.lit(r.code)) for r in rules])
    with_validity = flagged.withColumns({"is_valid": ~any_failed, "violation_reasons": reasons})
    status = (
        F.when(F.col("is_valid"), F.lit(retail.VALID))
        .when(~F.col("is_valid"), F.lit(retail.INVALID))
        .otherwise(F.lit(retail.UNDECIDED))
    )
    return with_validity.withColumn("dq_status", status)


def evaluate_events(
    bronze: DataFrame,
    as_of: AsOf = None,
    late_days: int = retail.DEFAULT_LATE_DAYS,
    spike_threshold: int = retail.DEFAULT_SPIKE_THRESHOLD,
) -> DataFrame:
    """Parse event times and evaluate the four retail rules on Bronze rows."""
    return evaluate(with_event_ts(bronze), retail_rules(as_of, late_days, spike_threshold))


@dataclass(frozen=True)
class RunContext:
    """Identity of one validation run: an id and a creation time stamped on every written row."""

    run_id: str
    created_at: dt.datetime

    @staticmethod
    def new() -> RunContext:
        return RunContext(str(uuid.uuid4()), dt.datetime.now(dt.timezone.utc))

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add ``dq_run_id`` and ``dq_created_at``, one value each for the whole run."""
        return df.withColumns(
            {
                "dq_run_id": F.lit(self.run_id),
                "dq_created_at": F.lit(self.created_at.isoformat()).cast("timestamp"),
            }
        )


def silver_rows(evaluated: DataFrame) -> DataFrame:
    """Valid rows without flags, validity, reasons and status: the clean layer."""
    return evaluated.filter(F.col("is_valid")).drop(*retail.FLAG_COLUMNS, "is_valid", "violation_reasons", "dq_status")


def violation_rows(evaluated: DataFrame) -> DataFrame:
    """Invalid rows with every flag and the reasons, once per event row."""
    return evaluated.filter(~F.col("is_valid")).drop("dq_status")


def undecided_rows(evaluated: DataFrame) -> DataFrame:
    """Rows whose validity is NULL: no rule failed, but a price or quantity was missing."""
    return evaluated.filter(F.col("is_valid").isNull()).drop("dq_status")
