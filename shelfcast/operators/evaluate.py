"""Time-based holdouts and RMSLE scoring.

Forecasts are paired with actuals by key (never by row position), and
holdout rows with a missing actual are left out of the score.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import rmsle_terms
from shelfcast.operators import means

# First day of the validation period of the standard holdout.
VALIDATION_START = dt.date(2017, 8, 1)

# Days forecast from each origin (the request horizon).
HORIZON_DAYS = 16

# Scores this close are equal, and the first candidate is taken.
SAME_SCORE = 1e-9

Forecaster = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def holdout_split(frame: DataFrame, cutoff: dt.date | str = VALIDATION_START) -> tuple[DataFrame, DataFrame]:
    """Rows dated before ``cutoff`` and rows on or after it; a null date is in neither."""
    c = F.lit(_as_date(cutoff))
    return frame.where(F.col("date") < c), frame.where(F.col("date") >= c)


def split_labels(frame: DataFrame, cutoff: dt.date | str = VALIDATION_START) -> DataFrame:
    """``id``, ``date`` and ``split`` (train / valid) for every row with a date."""
    c = F.lit(_as_date(cutoff))
    label = F.when(F.col("date") < c, "train").when(F.col("date") >= c, "valid")
    return frame.select("id", "date", label.alias("split")).where(F.col("split").isNotNull())


def rmsle_summary(scored: DataFrame, actual: str = "actual", forecast: str = "forecast",
                  by: Sequence[str] = ()) -> DataFrame:
    """``rows`` and ``rmsle`` over rows with a non-null actual, optionally per group."""
    kept = scored.where(F.col(actual).isNotNull())
    return kept.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(rmsle_terms(actual, forecast))).alias("rmsle"),
    )


def first_best(candidates: Sequence[str], scores: Mapping[str, float]) -> str:
    """The first candidate whose score is the lowest; the first of all if none has a score."""
    known = [c for c in candidates if scores.get(c) is not None]
    lowest = min((scores[c] for c in known), default=None)
    return next((c for c in known if scores[c] <= lowest + SAME_SCORE), candidates[0])


def holdout_forecasts(
    history: DataFrame,
    forecaster: Forecaster,
    cutoff: dt.date | str = VALIDATION_START,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Fit on rows before ``cutoff`` and forecast each later row (up to ``end`` inclusive).

    Returns ``id, date, store_nbr, family, actual, forecast``; repeated rows
    stay repeated.  The holdout rows are forecast in place, so their keys
    need not be unique.
    """
    train, valid = holdout_split(history, cutoff)
    if end is not None:
        valid = valid.where(F.col("date") <= F.lit(_as_date(end)))
    keep = ("id", "date", "store_nbr", "family", "actual")
    requests = valid.withColumnRenamed("sales", "actual")
    out = forecaster(train, requests, keep)
    return out.select(*keep, F.col("sales").alias("forecast"))


def holdout_score(
    history: DataFrame,
    forecaster: Forecaster,
    cutoff: dt.date | str = VALIDATION_START,
    end: dt.date | str | None = None,
) -> DataFrame:
    """One row: ``rows`` scored and ``rmsle`` of the forecaster on the holdout."""
    return rmsle_summary(holdout_forecasts(history, forecaster, cutoff, end))


def backtest(
    history: DataFrame,
    levels: Sequence[means.Level],
    origins: Sequence[dt.date | str],
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Score a chain of means from several origins, each holding out the next ``horizon_days`` days.

    Training rows are summed once, by key and by the first origin after them;
    an origin's means add up the sums of all intervals before it.  So any number
    of origins takes one scan of the history and one of the days held out.
    Origins without scored rows have 0 ``rows`` and a null ``rmsle``.
    """
    days = sorted({_as_date(o) for o in origins})
    starts = F.array(*(F.lit(d) for d in days))
    keyed = [("origin", *level) for level in levels]

    train = history.where(F.col("date") < F.lit(days[-1]))
    train = train.withColumn("origin", F.get(F.filter(starts, lambda o: o > F.col("date")), F.lit(0)))
    fine = means.fine_sums(train, keyed)
    fine = fine.withColumn("origin", F.explode(F.filter(starts, lambda o: o >= F.col("origin"))))
    fitted = means.means_from_sums(means.levels_from_fine(fine, keyed), keyed)

    last = days[-1] + dt.timedelta(days=horizon_days - 1)
    held_out = history.where(F.col("date").between(F.lit(days[0]), F.lit(last))).withColumnRenamed("sales", "actual")
    ahead = lambda o: F.datediff(F.col("date"), o).between(0, horizon_days - 1)
    held_out = held_out.withColumn("origin", F.explode(F.filter(starts, ahead)))
    scores = rmsle_summary(means.fallback_forecast(held_out, fitted, keyed, ("origin", "actual")), forecast="sales", by=("origin",))

    every = history.sparkSession.range(1).select(F.explode(starts).alias("origin"))
    return every.join(F.broadcast(scores), "origin", "left").select("origin", F.coalesce("rows", F.lit(0)).alias("rows"), "rmsle")
