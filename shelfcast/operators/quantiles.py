"""Exact quantiles of groups of any size, and forecast intervals from past errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import clip_nonnegative
from shelfcast.operators.dims import broadcast_if_small
from shelfcast.operators.ranking import ordered_positions


def group_quantiles(frame: DataFrame, value: str, quantiles: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """``by`` and ``q0``, ``q1``, ...: the quantiles of each group's non-null values.

    Quantile ``p`` of ``n`` sorted values is the value at position ``p * (n - 1)``,
    counted from 0, with linear interpolation between neighbours.  Values are
    sorted across all tasks, so a group that holds most rows is spread over
    many of them, and only the values beside the wanted positions are gathered.
    """
    values = frame.where(F.col(value).isNotNull()).select(*by, value)
    placed = ordered_positions(values, (value,), by, "_position")
    sizes = placed.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    placed = placed.join(broadcast_if_small(sizes), list(by) or F.lit(True))

    wanted: list[tuple[Column, Column]] = []
    for p in quantiles:
        exact = F.lit(p) * (F.col("_n") - 1)
        wanted.append((F.floor(exact) + 1, exact - F.floor(exact)))
    near = F.lit(False)
    for below, _ in wanted:
        near = near | F.col("_position").between(below, below + 1)
    columns = []
    for i, (below, part) in enumerate(wanted):
        low = F.max(F.when(F.col("_position") == below, F.col(value)))
        high = F.max(F.when(F.col("_position") == below + 1, F.col(value)))
        columns.append((low + F.max(part) * (F.coalesce(high, low) - low)).alias(f"q{i}"))
    return placed.where(near).groupBy(*by).agg(*columns)


def forecast_intervals(forecast: DataFrame, past: DataFrame, coverage: float = 0.8) -> DataFrame:
    """``id``, ``sales``, and ``low`` and ``high``, between which the middle ``coverage`` of past errors would fall.

    ``forecast`` has ``id``, ``family`` and ``sales``; ``past`` has ``family``,
    ``actual`` and ``forecast``.  Errors are differences of logarithms.  A family
    without any takes the quantiles of all errors; without any errors at all
    both bounds are null.
    """
    tail = round((1 - coverage) / 2, 12)
    error = F.log1p(clip_nonnegative("actual")) - F.log1p("forecast")
    errors = past.where(F.col("actual").isNotNull()).select("family", error.alias("error")).checkpoint()
    own = group_quantiles(errors, "error", (tail, 1 - tail), ("family",))
    every = group_quantiles(errors, "error", (tail, 1 - tail)).toDF("all0", "all1")
    frame = forecast.join(broadcast_if_small(own), "family", "left").join(F.broadcast(every), F.lit(True), "left")

    def bound(i: int) -> Column:
        return clip_nonnegative((1 + F.col("sales")) * F.exp(F.coalesce(f"q{i}", f"all{i}")) - 1)

    return frame.select("id", "sales", bound(0).alias("low"), bound(1).alias("high"))
