"""Forecasts of demand per item from its copies in earlier periods of equal length."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How much a new period counts against all earlier ones.
WEIGHTS = (0.05, 0.1, 0.2, 0.3, 0.5, 0.8)
#: Periods on which the methods are compared.
TRIALS = 3

Method = tuple[float, bool]


def period_counts(daily: DataFrame, last_day: int, days: int) -> DataFrame:
    """Copies per ``item`` in each whole period up to ``last_day``, oldest first, as the array ``periods``.

    ``daily`` holds ``(item, day, copies)`` with days as numbers.  Days before
    the first whole period are left out; with less than one period of days,
    the table has no rows.
    """
    daily = daily.where(F.col("day") <= last_day)
    first = daily.agg(F.min("day")).first()[0]
    count = (last_day - first + 1) // days if first is not None else 0
    if not count:
        return daily.select("item", F.array().cast("array<long>").alias("periods")).where("false")
    back = F.floor((last_day - F.col("day")) / days)
    sums = [F.coalesce(F.sum(F.when(back == i, F.col("copies"))), F.lit(0)).cast("long") for i in reversed(range(count))]
    return daily.where(back < count).groupBy("item").agg(F.array(*sums).alias("periods"))


def expected(periods: Column, method: Method) -> Column:
    """Copies expected after ``periods``: their smoothed mean, or about the median that goes with it."""
    weight, median = method
    rest = F.slice(periods, 2, F.size(periods))
    level = F.aggregate(rest, F.get(periods, F.lit(0)).cast("double"), lambda level, x: level + weight * (x - level))
    return F.greatest(F.floor(level + 1 / 3).cast("double") if median else level, F.lit(0.0))


def choose_method(past: DataFrame, trials: int = TRIALS) -> Method:
    """The method whose forecasts of the latest periods, each made from the periods before it, are off by the least in total."""
    methods: Sequence[Method] = list(product(WEIGHTS, (False, True)))
    errors = []
    for method in methods:
        off = F.lit(0.0)
        for back in range(trials):
            known = F.slice("periods", F.lit(1), F.greatest(F.size("periods") - 1 - back, F.lit(0)))
            actual = F.get("periods", F.size("periods") - 1 - back)
            off = off + F.when(F.size(known) > 0, F.abs(expected(known, method) - actual)).otherwise(0.0)
        errors.append(F.coalesce(F.sum(off), F.lit(0.0)))
    totals = past.agg(*errors).first()
    return min(zip(totals, methods))[1]


def forecast(past: DataFrame, method: Method) -> DataFrame:
    """The ``forecast`` of each ``item`` for the period after those of ``past``."""
    return past.select("item", expected(F.col("periods"), method).alias("forecast"))
