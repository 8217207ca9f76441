"""Split series of daily values into phases of least cost."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def best_cuts(values: np.ndarray, penalty: float = 3.0) -> list[int]:
    """Where the phases of least total cost begin.

    A phase costs the squared differences from its mean plus ``penalty`` times
    the variance of all values times the logarithm of their number.  Of
    equally good splits, one with the fewest phases counts.
    """
    n = len(values)
    values = values - values.mean()
    spread = np.abs(values).max()
    if n < 2 or spread < 1e-9:  # equal values differ by rounding at most
        return [0]
    values = values / spread
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))
    each = penalty * values.var() * np.log(n)
    cost, phases, start = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        first = np.arange(end)
        within = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - first)
        total = cost[:end] + within + each
        ties = np.flatnonzero(total <= total.min() + 1e-10)
        best = ties[phases[ties].argmin()]
        cost[end], phases[end], start[end] = total[best], phases[best] + 1, best
    cuts = []
    while n:
        n = int(start[n])
        cuts.append(n)
    return cuts[::-1]


def series_phases(daily: DataFrame) -> DataFrame:
    """Phases of each series of rows ``(name, day, value)``, with the mean value of each phase.

    A series has one row per day, so it fits into a task's memory however many events lie behind it.
    """

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        cuts = best_cuts(rows["value"].to_numpy())
        parts = [rows.iloc[a:b] for a, b in zip(cuts, [*cuts[1:], len(rows)])]
        return pd.DataFrame(
            [(p["name"].iloc[0], i, p["day"].iloc[0], p["day"].iloc[-1], len(p), p["value"].mean()) for i, p in enumerate(parts, 1)],
            columns=["name", "phase", "first_day", "last_day", "days", "mean"],
        )

    return daily.groupBy("name").applyInPandas(split, "name string, phase int, first_day date, last_day date, days long, mean double")
