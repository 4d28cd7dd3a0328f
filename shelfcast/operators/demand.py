"""Compare sales and forecasts with those of the same weekday a year earlier, 364 days before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.dims import broadcast_if_small
from shelfcast.operators.enrich import frame_oil
from shelfcast.operators.quality import latest_per_key

YEAR_DAYS = 364

# What counts as no change at all.
SAME = 1e-9


def demand_plan(forecast: DataFrame, sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Sums of ``forecast`` in all, by state, by family and by both, with like-for-like growth over last year.

    ``forecast`` has ``date, store_nbr, family, sales``.  Its rows are matched with
    the latest sales figure of their store and family 364 days earlier; growth
    compares matched rows only.  Stores missing from ``stores`` have no state.
    """
    # Only the days a year before the forecast's are read from history.
    days = forecast.select(F.date_sub("date", YEAR_DAYS).alias("date")).distinct()
    earlier = latest_per_key(sales.join(F.broadcast(days), "date", "left_semi")).select(
        F.date_add("date", YEAR_DAYS).alias("date"), "store_nbr", "family", F.col("sales").alias("last_year")
    )
    rows = forecast.join(earlier, ["date", "store_nbr", "family"], "left")
    rows = rows.join(broadcast_if_small(stores.select("store_nbr", "state")), "store_nbr", "left")
    known = F.col("last_year").isNotNull()
    sums = rows.groupBy("state", "family").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("sales").alias("forecast"), F.count_if(known).alias("matched"),
        F.sum("last_year").alias("last_year"), F.sum(F.when(known, F.col("sales"))).alias("comparable"),
    )
    # The bits of the grouping id say by which columns a row isn't grouped.
    level = F.element_at(F.array(*map(F.lit, ("state_family", "state", "family", "total"))), F.grouping_id().cast("int") + 1)
    totals = sums.cube("state", "family").agg(
        level.alias("level"), *(F.sum(c).alias(c) for c in ("requests", "forecast", "matched", "last_year", "comparable"))
    )
    growth = F.when(F.col("last_year") > 0, F.col("comparable") / F.col("last_year") - 1)
    return totals.where("requests > 0").select("level", "state", "family", "requests", "forecast", "matched", "last_year", growth.alias("growth"))


def oil_effects(sales: DataFrame, oil: DataFrame) -> DataFrame:
    """Per family, how changes of its log sales over a year go with changes of the oil price.

    Each latest sales figure is compared with that of its store and family 364
    days earlier, so season, weekday and size of the store don't count.  Pairs
    that lack a price are left out.
    """
    latest = latest_per_key(sales).where(F.col("sales").isNotNull())
    rows = latest.join(F.broadcast(frame_oil(sales, oil)), "date", "left").select(
        "store_nbr", "family", F.unix_date("date").alias("day"), F.col("dcoilwtico").alias("x"), F.log1p(F.greatest("sales", F.lit(0.0))).alias("y")
    )
    # A series has one row a day, so this frame holds the day a year earlier or nothing.
    year_before = Window.partitionBy("store_nbr", "family").orderBy("day").rangeBetween(-YEAR_DAYS, -YEAR_DAYS)
    change = lambda c: F.col(c) - F.first(c).over(year_before)
    pairs = rows.select("family", change("x").alias("dx"), change("y").alias("dy")).where("dx IS NOT NULL AND dy IS NOT NULL")

    def varies(c: str) -> Column:
        return F.max(c) - F.min(c) > SAME

    # Aggregates are computed even where nothing varies, so divisions must allow for zero.
    together = F.covar_pop("dx", "dy")
    return pairs.groupBy("family").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.when(varies("dx") & varies("dy"), F.try_divide(together, F.stddev_pop("dx") * F.stddev_pop("dy"))).alias("correlation"),
        F.when(varies("dx"), F.try_divide(together, F.var_pop("dx"))).alias("slope"),
    )
