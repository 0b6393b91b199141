"""When a store's quality moved to a lasting new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcheck import retail
from rowcheck.functions.timeparse import utc_date
from rowcheck.operators.metrics import is_status


def level_periods(values: np.ndarray) -> list[int]:
    """Where the periods of the cheapest division into levels start.

    A period costs its squared distance from its mean plus a price that grows with the noise from one
    value to the next. Of equally cheap divisions, the one with fewest periods wins, then that with the
    earlier first differing cut. Every cut is weighed, from the end of the series backwards.
    """
    n = len(values)
    price = np.log(n) * np.mean(np.diff(values) ** 2) if n > 1 else 0.0
    centred = values - values.mean()
    slack = 1e-9 * (1.0 + float(np.sum(centred**2)) + price)
    costs, periods, ends = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n, int)
    for start in range(n - 1, -1, -1):
        rest = centred[start:]
        lengths = np.arange(1, len(rest) + 1)
        spread = np.maximum(np.cumsum(rest**2) - np.cumsum(rest) ** 2 / lengths, 0.0)
        total = spread + price + costs[start + 1 :]
        cheap = np.flatnonzero(total <= total.min() + slack)
        best = cheap[np.argmin(periods[start + 1 :][cheap])]
        costs[start], periods[start], ends[start] = total[best], periods[start + 1 + best] + 1, start + 1 + best
    starts = [0]
    while ends[starts[-1]] < n:
        starts.append(int(ends[starts[-1]]))
    return starts


PERIODS_SCHEMA = (
    "store_id int, from_date date, to_date date, total_events bigint, invalid_events bigint, "
    "mean_rate double, previous_mean_rate double"
)


def quality_shifts(evaluated: DataFrame) -> DataFrame:
    """The periods of steady quality of each store: daily invalid rates by arrival date, cut where the level moved.

    Events are counted per store and date first, so a task receives one row per date of a store.
    Rows without a store are left out.
    """
    daily = (
        evaluated.groupBy("store_id", utc_date(F.col("ingest_ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("total_events"), F.count_if(is_status(retail.INVALID)).alias("invalid_events"))
        .filter("store_id IS NOT NULL AND day IS NOT NULL")
    )

    def periods(store: pd.DataFrame) -> pd.DataFrame:
        days = store.sort_values("day", ignore_index=True)
        rates = (days["invalid_events"] * 100.0 / days["total_events"]).to_numpy()
        starts = level_periods(rates)
        rows, before = [], None
        for start, end in zip(starts, [*starts[1:], len(days)]):
            own, mean = days.iloc[start:end], float(rates[start:end].mean())
            sums = int(own["total_events"].sum()), int(own["invalid_events"].sum())
            rows.append((int(own["store_id"].iloc[0]), own["day"].iloc[0], own["day"].iloc[-1], *sums, mean, before))
            before = mean
        return pd.DataFrame(rows, columns=[field.split()[0] for field in PERIODS_SCHEMA.split(", ")])

    return daily.groupBy("store_id").applyInPandas(periods, PERIODS_SCHEMA)
