"""Enrichment of sales or request rows with store, oil, holiday and calendar data.

Date-keyed tables (the holiday calendar, the filled oil prices and the
distinct dates of a frame) hold at most one row per calendar day, so they
are broadcast: their size is bounded by the calendar, not by the data.  The
store master grows with the number of stores and is broadcast only after a
bounded row count proves it small.

Ordered fills (oil prices carried forward, leading gaps backward) run over
those date-keyed tables only -- never over fact rows -- so the window that
needs a total order sees a few thousand rows at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import calendar_columns
from shelfcast.operators.dims import broadcast_if_small

STORE_ATTRIBUTES = ("city", "state", "type", "cluster")


def holiday_calendar(holidays: DataFrame) -> DataFrame:
    """One row per date with at least one event not marked transferred; ``is_holiday`` = 1.

    Type and locale are ignored, so any such event flags every store.  A
    null ``transferred`` does not qualify.
    """
    return (
        holidays.where(F.col("transferred") == F.lit(False))
        .select("date")
        .distinct()
        .withColumn("is_holiday", F.lit(1).cast("tinyint"))
    )


def _fill_forward_backward(frame: DataFrame, value: str, order: str = "date") -> DataFrame:
    """Fill nulls of ``value`` with the latest earlier non-null, leading nulls with the first non-null.

    Runs one window over the whole (date-keyed, calendar-sized) table.
    """
    upto = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = F.coalesce(
        F.last(value, ignorenulls=True).over(upto),
        F.first(value, ignorenulls=True).over(whole),
    )
    return frame.withColumn(value, filled)


def fill_oil(oil: DataFrame) -> DataFrame:
    """Oil prices with gaps filled forward in date order and leading gaps backward."""
    return _fill_forward_backward(oil.select("date", "dcoilwtico"), "dcoilwtico")


def frame_oil(frame: DataFrame, oil: DataFrame) -> DataFrame:
    """Oil price for each distinct date of ``frame``.

    Each frame date takes the filled oil price of that date; a date without
    one takes the price of the nearest earlier frame date that has one, and
    dates before any take the nearest later one.  This is deliberately not
    an as-of join: a Saturday inherits Friday's price only if Friday is
    itself a frame date.
    """
    dates = frame.select("date").where(F.col("date").isNotNull()).distinct()
    priced = dates.join(F.broadcast(fill_oil(oil)), "date", "left")
    return _fill_forward_backward(priced, "dcoilwtico")


def join_stores(frame: DataFrame, stores: DataFrame) -> DataFrame:
    """Add city, state, type and cluster; unknown stores keep nulls. Row count is unchanged."""
    dim = stores.select("store_nbr", *STORE_ATTRIBUTES)
    return frame.join(broadcast_if_small(dim), "store_nbr", "left")


def join_oil(frame: DataFrame, oil: DataFrame, dated: DataFrame | None = None) -> DataFrame:
    """Add ``dcoilwtico`` from :func:`frame_oil`, filled over the dates of ``dated`` (by default the frame itself)."""
    return frame.join(F.broadcast(frame_oil(frame if dated is None else dated, oil)), "date", "left")


def join_holidays(frame: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday`` (1 on a holiday-calendar date, else 0)."""
    flagged = frame.join(F.broadcast(holiday_calendar(holidays)), "date", "left")
    return flagged.withColumn("is_holiday", F.coalesce("is_holiday", F.lit(0)).cast("tinyint"))


def add_calendar_features(frame: DataFrame, date: str = "date") -> DataFrame:
    """Add year, month, dayofmonth, dayofweek (Monday 0), ISO weekofyear and weekend."""
    return frame.withColumns(calendar_columns(date))


def enrich(
    frame: DataFrame, stores: DataFrame, oil: DataFrame, holidays: DataFrame, dated: DataFrame | None = None
) -> DataFrame:
    """Widen rows with store attributes, oil price, holiday flag and calendar fields.

    Keeps the frame's columns first, then city, state, type, cluster,
    dcoilwtico, is_holiday and the calendar fields.  Every join is a
    map-side lookup, so the fact rows are not shuffled.  For a frame that is a
    part of other rows, give these as ``dated``: oil prices are filled over
    their dates then.
    """
    base_cols = frame.columns
    out = join_stores(frame, stores)
    out = join_oil(out, oil, frame if dated is None else dated)
    out = join_holidays(out, holidays)
    out = add_calendar_features(out)
    return out.select(
        *base_cols,
        *STORE_ATTRIBUTES,
        "dcoilwtico",
        "is_holiday",
        *calendar_columns().keys(),
    )
