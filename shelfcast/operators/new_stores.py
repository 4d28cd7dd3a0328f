"""Forecast stores without sales history from stores that resemble them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import clip_nonnegative, weekday
from shelfcast.operators.dims import broadcast_if_small
from shelfcast.operators.evaluate import VALIDATION_START, holdout_split, rmsle_summary

# What two stores can have in common.
ATTRIBUTES = ("city", "state", "type", "cluster")
KEYS = ("store_nbr", "family", "weekday")


def forecasts_from_others(train: DataFrame, stores: DataFrame, wanted: DataFrame) -> DataFrame:
    """A forecast for each ``attribute`` and each distinct store, family and weekday in ``wanted``.

    It is the mean sales of the other stores with the same value of the
    attribute, the same family and weekday; failing that, of all others with this
    family and weekday; then with this weekday; then of all others.  Sales are
    summed once by store, family and weekday; a store's own share is subtracted
    from the sums of its group, so no pairs of stores are made.
    """
    known = F.array(*(
        F.struct(F.lit(a).alias("attribute"), F.lower(F.trim(F.col(a).cast("string"))).alias("value")) for a in ATTRIBUTES
    ))
    traits = broadcast_if_small(stores.select("store_nbr", known.alias("traits")))
    unknown = F.array(*(F.struct(F.lit(a).alias("attribute"), F.lit(None).cast("string").alias("value")) for a in ATTRIBUTES))
    by_trait = lambda rows: rows.join(traits, "store_nbr", "left").select(
        *rows.columns, F.explode(F.coalesce("traits", unknown)).alias("trait")
    ).select(*rows.columns, "trait.*")

    sums = train.where("sales IS NOT NULL").withColumn("weekday", weekday("date")).groupBy(*KEYS).agg(
        F.sum("sales").alias("total"), F.count("*").alias("rows")
    )
    found = by_trait(wanted.select(*KEYS).distinct())
    levels = (("attribute", "value", "family", "weekday"), ("family", "weekday"), ("weekday",), ())
    means = []
    for i, level in enumerate(levels):
        own_keys = ["store_nbr", *(k for k in level if k in KEYS)]
        both = lambda name: F.struct(F.sum("total").alias("total"), F.sum("rows").alias("rows")).alias(name)
        group = (by_trait(sums) if i == 0 else sums).groupBy(*level).agg(both(f"all_{i}"))
        found = found.join(group, list(level), "left") if level else found.join(F.broadcast(group), F.lit(True), "left")
        found = found.join(sums.groupBy(*own_keys).agg(both(f"own_{i}")), own_keys, "left")
        others = lambda part: F.col(f"all_{i}.{part}") - F.coalesce(f"own_{i}.{part}", F.lit(0))
        means.append(F.when(others("rows") > 0, others("total") / others("rows")))
    return found.select(*KEYS, "attribute", clip_nonnegative(F.coalesce(*means)).alias("forecast"))


def score_attributes(history: DataFrame, stores: DataFrame, cutoff: dt.date = VALIDATION_START) -> dict[str, float]:
    """For each attribute, the RMSLE of forecasting every store from the others alone; none without scored rows."""
    train, held_out = holdout_split(history, cutoff)
    held_out = held_out.withColumn("weekday", weekday("date"))
    scored = held_out.join(forecasts_from_others(train, stores, held_out), list(KEYS)).where("forecast IS NOT NULL")
    return {r["attribute"]: r["rmsle"] for r in rmsle_summary(scored, actual="sales", by=("attribute",)).collect()}


def new_store_forecast(history: DataFrame, requests: DataFrame, stores: DataFrame, attribute: str) -> DataFrame:
    """``id``, ``attribute`` and ``sales`` for each request at a store without any sales figure."""
    sold: Column = F.col("sales").isNotNull()
    new = requests.join(history.where(sold).select("store_nbr").distinct(), "store_nbr", "left_anti").withColumn("weekday", weekday("date"))
    forecasts = forecasts_from_others(history, stores, new).where(F.col("attribute") == attribute)
    return new.join(forecasts.drop("attribute"), list(KEYS), "left").select("id", F.lit(attribute).alias("attribute"), F.col("forecast").alias("sales"))
