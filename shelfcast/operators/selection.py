"""Choose a forecaster for each product family and send its rows there."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import rmsle_terms
from shelfcast.operators import means, recursive, series
from shelfcast.operators.dims import broadcast_if_small
from shelfcast.operators.evaluate import SAME_SCORE, VALIDATION_START, Forecaster, holdout_forecasts


def recursive_mean_forecast(train: DataFrame, requests: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
    """Forecast each request by the mean of its series' last seven values, day by day."""
    out = recursive.recursive_forecast(series.series_history(train), requests)
    return out.select(*keep, F.col("forecast_sales").alias("sales"))


CANDIDATES: dict[str, Forecaster] = {
    "hier_mean": means.hierarchical_forecast,
    "baseline_mean": means.baseline_forecast,
    "recursive_mean": recursive_mean_forecast,
}


def score_by_family(
    history: DataFrame, candidates: Mapping[str, Forecaster] = CANDIDATES, cutoff: dt.date = VALIDATION_START
) -> DataFrame:
    """``family``, ``rows`` scored and ``errors``: each candidate's sum of squared log errors, in their order."""
    parts = []
    for place, forecaster in enumerate(candidates.values()):
        scored = holdout_forecasts(history, forecaster, cutoff).where(F.col("actual").isNotNull())
        parts.append(scored.groupBy("family").agg(
            F.lit(place).alias("place"), F.count(F.lit(1)).alias("rows"), F.sum(rmsle_terms("actual", "forecast")).alias("error")
        ))
    entries = F.sort_array(F.collect_list(F.struct("place", "error")))
    return reduce(DataFrame.unionByName, parts).groupBy("family").agg(
        F.max("rows").alias("rows"), F.transform(entries, lambda e: e["error"]).alias("errors")
    )


def choose_by_family(scores: DataFrame, candidates: Mapping[str, Forecaster] = CANDIDATES) -> DataFrame:
    """``family``, its ``model``, and that model's ``rows`` and ``error``; of equally good ones the first is taken."""
    rmsle = F.transform("errors", lambda e: F.sqrt(e / F.col("rows")))
    place = F.array_position(F.transform(rmsle, lambda e: e <= F.array_min(rmsle) + SAME_SCORE), True)
    chosen = scores.withColumn("place", place)
    names = F.array(*map(F.lit, candidates))
    return chosen.select("family", F.element_at(names, F.col("place").cast("int")).alias("model"), "rows",
                         F.element_at("errors", F.col("place").cast("int")).alias("error"))


def forecast_by_choice(
    history: DataFrame, requests: DataFrame, choices: DataFrame, candidates: Mapping[str, Forecaster] = CANDIDATES
) -> DataFrame:
    """``id``, ``family``, ``model`` and ``sales``: each request forecast by its family's model only.

    Families without a choice take the first candidate.
    """
    default = next(iter(candidates))
    routed = requests.join(broadcast_if_small(choices.select("family", "model")), "family", "left")
    routed = routed.withColumn("model", F.coalesce("model", F.lit(default)))
    parts = [f(history, routed.where(F.col("model") == name), ("id", "family", "model")) for name, f in candidates.items()]
    return reduce(DataFrame.unionByName, parts).select("id", "family", "model", "sales")
