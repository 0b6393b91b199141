"""How well the rules detect labelled faults: precision and recall per rule,
and recall over a grid of thresholds.

Both are single-pass conditional aggregates. The threshold grid is evaluated
as one wide aggregate (one counter per setting) rather than by replicating
rows per setting, so the scan and the shuffle do not grow with the grid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcheck import retail
from rowcheck.operators.rules import as_of_column, evaluate, retail_rules

QUANTITY_GRID = list(range(50, 1201, 50))
LATE_DAYS_GRID = list(range(1, 11))


def _labelled_for(code: str) -> Column:
    labels = [label for label, rule in retail.RULE_OF_LABEL.items() if rule == code]
    return F.col("injected_issue").isin(labels)


def _safe_ratio(num: str, den: str) -> Column:
    return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den).cast("double"))


def detection_scorecard(evaluated: DataFrame, codes: Sequence[str] = retail.REASON_CODES) -> DataFrame:
    """Per rule: rows labelled for it, rows flagged, rows both, precision and recall.

    A NULL flag counts as not flagged.
    """
    aggs = []
    for code in codes:
        flag = F.coalesce(F.col(retail.FLAG_OF_CODE[code]), F.lit(False))
        labelled = F.coalesce(_labelled_for(code), F.lit(False))
        aggs += [
            F.count_if(labelled).alias(f"{code}__labelled"),
            F.count_if(flag).alias(f"{code}__flagged"),
            F.count_if(labelled & flag).alias(f"{code}__caught"),
        ]
    wide = evaluated.agg(*aggs)
    structs = [
        F.struct(
            F.lit(code).alias("rule_code"),
            F.col(f"{code}__labelled").alias("labelled"),
            F.col(f"{code}__flagged").alias("flagged"),
            F.col(f"{code}__caught").alias("caught"),
        )
        for code in codes
    ]
    return wide.select(F.inline(F.array(*structs))).select(
        "rule_code", "labelled", "flagged", "caught",
        _safe_ratio("caught", "flagged").alias("precision"),
        _safe_ratio("caught", "labelled").alias("recall"),
    )


def detection_by_key(evaluated: DataFrame, key: str, codes: Sequence[str] = retail.REASON_CODES) -> DataFrame:
    """Per value of ``key`` (such as a store) and rule: labelled, flagged and caught rows,
    precision and recall, so that a producer whose faults go undetected stands out.

    One partially aggregated pass grouped by the key, then an unpivot of the
    per-rule counters; a hot key is combined map-side.
    """
    aggs = []
    for code in codes:
        flag = F.coalesce(F.col(retail.FLAG_OF_CODE[code]), F.lit(False))
        labelled = F.coalesce(_labelled_for(code), F.lit(False))
        aggs += [
            F.count_if(labelled).alias(f"{code}__labelled"),
            F.count_if(flag).alias(f"{code}__flagged"),
            F.count_if(labelled & flag).alias(f"{code}__caught"),
        ]
    wide = evaluated.groupBy(key).agg(*aggs)
    structs = [
        F.struct(
            F.lit(code).alias("rule_code"),
            F.col(f"{code}__labelled").alias("labelled"),
            F.col(f"{code}__flagged").alias("flagged"),
            F.col(f"{code}__caught").alias("caught"),
        )
        for code in codes
    ]
    return wide.select(key, F.inline(F.array(*structs))).select(
        key, "rule_code", "labelled", "flagged", "caught",
        _safe_ratio("caught", "flagged").alias("precision"),
        _safe_ratio("caught", "labelled").alias("recall"),
    )


def threshold_sweep(
    parsed: DataFrame,
    as_of: Column | None = None,
    quantity_grid: Sequence[int] = QUANTITY_GRID,
    late_days_grid: Sequence[int] = LATE_DAYS_GRID,
) -> DataFrame:
    """Flagged rows, labelled rows, caught rows and recall per spike threshold and per lateness setting.

    A row that fails at one setting fails at all smaller ones, so each row is
    counted once, under the largest setting at which it fails.
    """
    as_of = as_of_column(F.col("ingest_ts") if as_of is None else as_of)
    spike_label = F.coalesce(F.col("injected_issue") == F.lit("QUANTITY_SPIKE"), F.lit(False))
    late_label = F.coalesce(F.col("injected_issue") == F.lit("LATE_EVENT_TIME"), F.lit(False))
    spike_level = F.lit(None).cast("int")
    for t in sorted(quantity_grid):
        spike_level = F.when(F.col("quantity") >= F.lit(int(t)), int(t)).otherwise(spike_level)
    # Whole days that an event is late by more than; a missing time counts as not late.
    late_by = (F.unix_micros(as_of) - F.unix_micros("event_ts")) / F.lit(86_400_000_000)
    late_level = F.least(F.greatest(F.ceil(late_by) - 1, F.lit(min(late_days_grid) - 1)), F.lit(max(late_days_grid)))
    levels = parsed.select(
        spike_level.alias("spike_level"), late_level.alias("late_level"), spike_label.alias("spike"), late_label.alias("late")
    )
    counted = levels.groupBy("spike_level", "late_level", "spike", "late").agg(F.count("*").alias("n"))
    rows_with = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0).cast("bigint"))
    aggs = [rows_with(F.col(k)).alias(f"{k}__labelled") for k in ("spike", "late")]
    for k, grid in (("spike", quantity_grid), ("late", late_days_grid)):
        for setting in grid:
            flag = F.col(f"{k}_level") >= F.lit(int(setting))
            aggs += [
                rows_with(flag).alias(f"{k}_{setting}__flagged"),
                rows_with(flag & F.col(k)).alias(f"{k}_{setting}__caught"),
            ]
    wide = counted.agg(*aggs)
    structs = [
        F.struct(
            F.lit(retail.QUANTITY_SPIKE).alias("rule_code"),
            F.lit(int(t)).alias("setting"),
            F.col(f"spike_{t}__flagged").alias("flagged"),
            F.col("spike__labelled").alias("labelled"),
            F.col(f"spike_{t}__caught").alias("caught"),
        )
        for t in quantity_grid
    ] + [
        F.struct(
            F.lit(retail.LATE_EVENT_TIME).alias("rule_code"),
            F.lit(int(d)).alias("setting"),
            F.col(f"late_{d}__flagged").alias("flagged"),
            F.col("late__labelled").alias("labelled"),
            F.col(f"late_{d}__caught").alias("caught"),
        )
        for d in late_days_grid
    ]
    return wide.select(F.inline(F.array(*structs))).withColumn("recall", _safe_ratio("caught", "labelled"))


def rule_settings_diff(
    parsed: DataFrame,
    current: tuple[int, int] = (retail.DEFAULT_LATE_DAYS, retail.DEFAULT_SPIKE_THRESHOLD),
    candidate: tuple[int, int] = (3, 300),
    as_of: Column | None = None,
) -> DataFrame:
    """Rows per status and reason combination under the current and a candidate (late_days,
    spike threshold) setting, and the change, to review a threshold change before rolling it out.

    Both settings are evaluated in the same projection; each row then counts once under each
    setting's (status, reasons) key, so Bronze is scanned once and only partial counts shuffle.
    """
    as_of = F.col("ingest_ts") if as_of is None else as_of
    cur_rules = retail_rules(as_of, current[0], current[1])
    cand_rules = retail_rules(as_of, candidate[0], candidate[1])
    cur = evaluate(parsed, cur_rules)
    both = evaluate(
        cur.select(
            *parsed.columns,
            F.col("dq_status").alias("current_status"),
            F.col("violation_reasons").alias("current_reasons"),
        ),
        cand_rules,
    )
    keyed = both.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("current_status").alias("dq_status"),
                    F.col("current_reasons").alias("violation_reasons"),
                    F.lit(1).alias("in_current"),
                    F.lit(0).alias("in_candidate"),
                ),
                F.struct(
                    F.col("dq_status").alias("dq_status"),
                    F.col("violation_reasons").alias("violation_reasons"),
                    F.lit(0).alias("in_current"),
                    F.lit(1).alias("in_candidate"),
                ),
            )
        )
    )
    return (
        keyed.groupBy("dq_status", "violation_reasons")
        .agg(
            F.sum("in_current").cast("bigint").alias("current_rows"),
            F.sum("in_candidate").cast("bigint").alias("candidate_rows"),
        )
        .withColumn("change", F.col("candidate_rows") - F.col("current_rows"))
    )
