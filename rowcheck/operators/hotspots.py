"""Where invalid events pile up: combinations of attribute values with more of them than their share."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowcheck import retail
from rowcheck.functions.timeparse import MICROS_PER_HOUR
from rowcheck.operators.metrics import is_status
from rowcheck.sources.tables import materialize

TOP_K = 20


def hour_of_day(ts: Column) -> Column:
    """The UTC hour (0-23) of an instant."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def invalid_hotspots(evaluated: DataFrame, columns: Sequence[str], k: int = TOP_K) -> DataFrame:
    """The ``k`` combinations of values of ``columns`` with the most invalid events beyond what is usual.

    A combination sets some columns to values and covers all rows that have them. Its
    excess is its invalid events minus those it would have at the overall rate. A combination is left
    out if a part of it has at least the same excess, since that part explains it.

    Rows are counted once per full set of values, and only these counts are rolled up. The ``k``-th best
    single value bounds the search from below: single values are never explained by a part, so no
    combination with less excess can be among the best, and its parts need not be looked at.
    """
    counts = evaluated.groupBy(*columns).agg(
        F.count(F.lit(1)).alias("total_events"), F.count_if(is_status(retail.INVALID)).alias("invalid_events")
    )
    counts = materialize(counts, "value-counts")
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("total_events", "invalid_events")]
    total, invalid = counts.agg(*sums).first()

    # Scaled by the number of all rows, the excess is a whole number and compares exactly.
    whole = lambda c: c.cast("decimal(18,0)")
    scaled = whole(F.col("invalid_events")) * whole(F.lit(total)) - whole(F.col("total_events")) * whole(F.lit(invalid))
    is_set = lambda c: (F.grouping(c) == 0).cast("int").alias(f"{c}_set")
    rolled = counts.cube(*columns).agg(*sums, *[is_set(c) for c in columns])
    honest = reduce(lambda a, b: a & b, [(F.col(f"{c}_set") == 0) | F.col(c).isNotNull() for c in columns])
    size = reduce(lambda a, b: a + b, [F.col(f"{c}_set") for c in columns])
    combinations = rolled.filter(honest).select(*columns, "total_events", "invalid_events", size.alias("size"), scaled.alias("excess"))
    combinations = materialize(combinations.filter("size > 0 AND excess > 0"), "combinations")

    single = combinations.filter("size = 1").orderBy(F.desc("excess")).limit(k).agg(F.count(F.lit(1)), F.min("excess")).first()
    promising = combinations.filter(F.col("excess") >= F.lit(single[1])) if single[0] == k else combinations

    masks = range(1, 2 ** len(columns) - 1)
    part = lambda mask: F.struct(*[(F.col(c) if mask >> i & 1 else F.lit(None)).alias(f"part_{c}") for i, c in enumerate(columns)])
    parts = promising.select(*columns, F.col("excess").alias("own_excess"), F.inline(F.array(*map(part, masks))))
    smaller = reduce(lambda a, b: a | b, [F.col(c).isNotNull() & F.col(f"part_{c}").isNull() for c in columns])
    known = combinations.select(*[F.col(c).alias(f"known_{c}") for c in columns], "excess")
    same = lambda a, b: reduce(lambda x, y: x & y, [F.col(f"{a}{c}").eqNullSafe(F.col(f"{b}{c}")) for c in columns])
    explained = parts.filter(smaller).join(known, same("part_", "known_")).filter("excess >= own_excess")
    explained = explained.select(*[F.col(c).alias(f"known_{c}") for c in columns]).distinct()

    order = [F.desc("excess"), *[F.asc_nulls_last(c) for c in columns]]
    best = promising.join(explained, same("", "known_"), "left_anti").orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        *columns,
        "total_events",
        "invalid_events",
        (F.col("excess").cast("double") / F.lit(float(total or 1))).alias("excess_invalid"),
    )
