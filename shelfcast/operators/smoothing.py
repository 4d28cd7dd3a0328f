"""Means that lean on coarser ones where they rest on few rows.

A forecast starts as the overall mean ``v`` and passes through ever finer keys,
from the weekday to the store, family, weekday and promotion count.  A key with
``n`` training rows that sell ``s`` in all turns ``v`` into
``(s + weight * v) / (n + weight)``, so a coarser mean counts like ``weight``
rows of its own.  With weight 0 the finest mean stands alone, as in the
hierarchical forecaster.

The sums and counts do not depend on the weight.  They are looked up once for
all weights that are tried, and one pass over the holdout scores them all.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import clip_nonnegative, rmsle_terms
from shelfcast.operators import means
from shelfcast.operators.evaluate import VALIDATION_START, holdout_split

WEIGHTS = (0.0, 1.0, 3.0, 10.0, 30.0, 100.0)

# Scores this close are equal, and the smaller weight is taken.
SAME_SCORE = 1e-9

# Keys that every series shares; the finer ones are packed into one table by series.
SHARED_LEVELS: tuple[means.Level, ...] = (("weekday",), ("family", "weekday"), ())


def series_sums(fine: DataFrame) -> DataFrame:
    """One row per series: its sum and count, and those of its weekdays and of their promotion counts.

    ``fine`` are the sums at the finest key, see :func:`means.fine_sums`.
    """
    keys = ["store_nbr", "family"]
    own = F.struct(F.col("sum_sales").alias("s"), F.col("rows").alias("n"))
    promotion = F.when(F.col("onpromotion").isNotNull(), F.struct("onpromotion", own))
    # As in means.levels_from_fine, exploding keeps the null filters from splitting the shared scan.
    fine = fine.select(F.explode(F.array(F.struct(*fine.columns))).alias("_r")).select("_r.*")
    days = fine.dropna(subset=[*keys, "weekday"]).groupBy(*keys, "weekday").agg(
        F.map_from_entries(F.collect_list(promotion)).alias("promotions"),
        F.sum("sum_sales").alias("sum_sales"), F.sum("rows").alias("rows"),
    )
    return days.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("weekday", F.struct(own.alias("own"), "promotions")))).alias("_days"),
        F.struct(F.sum("sum_sales").alias("s"), F.sum("rows").alias("n")).alias("_series"),
    )


def smoothed_forecasts(
    train: DataFrame, requests: DataFrame, weights: Sequence[float] = WEIGHTS, keep: Sequence[str] = ("id",)
) -> DataFrame:
    """``keep`` columns and ``forecasts``: one value, at least 0, for each of ``weights``."""
    fine = means.fine_sums(train, means.HIERARCHY_LEVELS)
    frame = means.with_weekday(requests).join(series_sums(fine), ["store_nbr", "family"], "left")
    for level, sums in zip(SHARED_LEVELS, means.levels_from_fine(fine, SHARED_LEVELS)):
        name = "_".join(("_of", *level))
        side = sums.select(*level, F.struct(F.col("sum_sales").alias("s"), F.col("rows").alias("n")).alias(name))
        bounded = set(level) <= means.BOUNDED_KEYS
        frame = frame.join(F.broadcast(side) if bounded else side, list(level) or F.lit(True), "left")
    day = F.try_element_at("_days", F.col("weekday"))
    steps = F.array(
        F.col("_of_weekday"), F.col("_of_family_weekday"), F.col("_series"), day["own"],
        F.try_element_at(day["promotions"], F.col("onpromotion")),
    )

    def forecast(weight: Column) -> Column:
        return F.aggregate(
            steps, F.col("_of.s") / F.col("_of.n"),
            lambda v, key: F.when(key["n"] > 0, (key["s"] + weight * v) / (key["n"] + weight)).otherwise(v),
            clip_nonnegative,
        )

    return frame.select(*keep, F.transform(F.array(*map(F.lit, weights)), forecast).alias("forecasts"))


def score_weights(
    history: DataFrame, weights: Sequence[float] = WEIGHTS, cutoff: dt.date = VALIDATION_START
) -> dict[float, float | None]:
    """Each weight's RMSLE on the rows from ``cutoff`` on, forecast from those before; None without such rows."""
    train, valid = holdout_split(history, cutoff)
    valid = valid.where(F.col("sales").isNotNull()).withColumnRenamed("sales", "actual")
    scored = smoothed_forecasts(train, valid, weights, ("actual",))
    errors = [F.sqrt(F.avg(rmsle_terms(F.col("actual"), F.col("forecasts")[i]))) for i in range(len(weights))]
    return dict(zip(weights, scored.agg(*(e.alias(f"e{i}") for i, e in enumerate(errors))).first()))


def best_weight(scores: dict[float, float | None]) -> float:
    """The weight with the lowest score; of equal ones, or if nothing was scored, the smallest."""
    known = {w: s for w, s in scores.items() if s is not None}
    return min(w for w in known or scores if not known or known[w] <= min(known.values()) + SAME_SCORE)
