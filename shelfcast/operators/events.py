"""How events change sales in the stores that they concern."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import col, weekday
from shelfcast.operators.dims import broadcast_if_small


def _place(name: str | Column) -> Column:
    """A place's name without regard to case and outer white space."""
    return F.upper(F.regexp_replace(col(name), r"^\s+|\s+$", ""))


def with_events(sales: DataFrame, stores: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``events``: the distinct (``type``, ``locale``) of events that apply to the row's store on its date.

    National events apply everywhere, regional ones in stores of that state,
    local ones in stores of that city; transferred events, and events that don't
    say whether they are, don't apply.  Stores missing from ``stores`` have
    national events only.
    """
    event = F.struct("type", "locale", _place("locale_name").alias("place"))
    days = holidays.where(~F.col("transferred")).groupBy("date").agg(F.collect_set(event).alias("_day"))
    places = stores.select("store_nbr", _place("state").alias("_state"), _place("city").alias("_city"))
    frame = sales.join(F.broadcast(days), "date", "left").join(broadcast_if_small(places), "store_nbr", "left")

    def applies(e: Column) -> Column:
        return (
            (e["locale"] == "National")
            | ((e["locale"] == "Regional") & F.coalesce(e["place"] == F.col("_state"), F.lit(False)))
            | ((e["locale"] == "Local") & F.coalesce(e["place"] == F.col("_city"), F.lit(False)))
        )

    found = F.transform(F.filter("_day", applies), lambda e: F.struct(e["type"].alias("type"), e["locale"].alias("locale")))
    return frame.withColumn("events", F.coalesce(F.array_distinct(found), F.array().cast("array<struct<type:string,locale:string>>"))).drop("_day", "_state", "_city")


def holiday_effects(sales: DataFrame, stores: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per family, event type and locale: sales rows on such days, their mean, the mean expected, and their ratio.

    A row is expected to sell what its store and family sell on average on
    ordinary days of the same weekday; rows without such days are left out.
    A row counts once however many events of one kind its day has.  The history
    is read once: sums per store, family and weekday yield both sides.
    """
    keys = ["store_nbr", "family", "weekday"]
    rows = with_events(sales.where(F.col("sales").isNotNull()), stores, holidays).withColumn("weekday", weekday("date"))
    # An ordinary day has one event without a type.
    kinds = rows.withColumn("event", F.explode_outer("events"))
    sums = kinds.groupBy(*keys, "event").agg(F.sum("sales").alias("s"), F.count(F.lit(1)).alias("n"))
    ordinary = F.sum(F.when(F.col("event").isNull(), F.col("s"))) / F.sum(F.when(F.col("event").isNull(), F.col("n")))
    per_day = sums.groupBy(*keys).agg(
        ordinary.alias("expected"), F.collect_list(F.when(F.col("event").isNotNull(), F.struct("event", "s", "n"))).alias("kinds")
    )
    found = per_day.where(F.col("expected").isNotNull()).select("family", "expected", F.explode("kinds").alias("k"))
    effects = found.groupBy("family", "k.event.type", "k.event.locale").agg(
        F.sum("k.n").alias("rows"),
        (F.sum("k.s") / F.sum("k.n")).alias("mean_sales"),
        (F.sum(F.col("expected") * F.col("k.n")) / F.sum("k.n")).alias("mean_expected"),
    )
    return effects.withColumn("lift", F.when(F.col("mean_expected") != 0, F.col("mean_sales") / F.col("mean_expected")))
