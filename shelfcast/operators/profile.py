"""Profiling and data-quality aggregates over sales history and requests.

All of these are aggregations with map-side partial aggregation, so a hot
family or store is combined before the shuffle.  Windows appear only over
aggregated tables keyed by date (calendar-sized) or inside small groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import weekday
from shelfcast.operators.dims import broadcast_if_small
from shelfcast.operators.ranking import ordered_positions
from shelfcast.operators.series import SERIES_KEYS

# Quantiles reported per family.
SALES_QUANTILES = (0.5, 0.9, 0.99)

# Accuracy of the quantile sketch: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def table_summary(frame: DataFrame, name: str, with_keys: bool) -> DataFrame:
    """One row: table name, rows, columns, date range and (optionally) distinct stores and families."""
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    ]
    if with_keys:
        aggs += [F.count_distinct("store_nbr").alias("stores"), F.count_distinct("family").alias("families")]
    else:
        aggs += [F.lit(None).cast("bigint").alias("stores"), F.lit(None).cast("bigint").alias("families")]
    out = frame.agg(*aggs)
    return out.select(
        F.lit(name).alias("table_name"),
        F.col("rows").cast("bigint"),
        F.lit(len(frame.columns)).cast("int").alias("columns"),
        "min_date",
        "max_date",
        F.col("stores").cast("bigint"),
        F.col("families").cast("bigint"),
    )


def dataset_summary(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Size and date range of history and requests; distinct stores and families in history."""
    return table_summary(sales, "daily_sales", True).unionByName(
        table_summary(requests, "forecast_requests", False)
    )


def sales_by_weekday(sales: DataFrame) -> DataFrame:
    """Mean sales per weekday 0 (Monday) to 6; always seven rows, null where no sales."""
    means = sales.groupBy(weekday("date").alias("dayofweek")).agg(F.avg("sales").alias("mean_sales"))
    days = sales.sparkSession.range(7).select(F.col("id").cast("int").alias("dayofweek"))
    return days.join(F.broadcast(means), "dayofweek", "left")


def sales_by_promo_flag(sales: DataFrame) -> DataFrame:
    """Mean sales with (1) and without (0) any item on promotion; a null count is 0."""
    flag = F.when(F.col("onpromotion") > 0, 1).otherwise(0).alias("promo_flag")
    means = sales.groupBy(flag).agg(F.avg("sales").alias("mean_sales"))
    flags = sales.sparkSession.range(2).select(F.col("id").cast("int").alias("promo_flag"))
    return flags.join(F.broadcast(means), "promo_flag", "left")


def preview(frame: DataFrame, n: int = 5, order: str = "id") -> DataFrame:
    """The first ``n`` rows by ``order`` (a distributed top-k, not a full sort)."""
    return frame.orderBy(order).limit(n)


def horizon_dates(requests: DataFrame) -> DataFrame:
    """Distinct request dates with their 1-based step and request count.

    The window runs over the aggregated dates only (one row per day).
    """
    per_day = requests.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    step = F.row_number().over(Window.orderBy("date")).cast("int")
    return per_day.select("date", step.alias("step"), F.col("rows").cast("bigint"))


def forecast_order(requests: DataFrame) -> DataFrame:
    """1-based position of each request by (date, store_nbr, family, id).

    Computed by range partitioning (see :func:`ordered_positions`) rather
    than a single-task window over all requests.
    """
    ranked = ordered_positions(requests.select("id", "date", "store_nbr", "family"),
                               ("date", "store_nbr", "family", "id"))
    return ranked.select("id", "position")


def series_gaps(sales: DataFrame) -> DataFrame:
    """Per series: first and last date, rows, distinct days and calendar days with no row."""
    keys = list(SERIES_KEYS)
    per_day = sales.groupBy(*keys, "date").agg(F.count(F.lit(1)).alias("_n"))
    spans = per_day.groupBy(*keys).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("days"),
    )
    missing = F.datediff("last_date", "first_date") + 1 - F.col("days")
    return spans.select(
        *keys,
        "first_date",
        "last_date",
        F.col("rows").cast("bigint"),
        F.col("days").cast("bigint"),
        missing.cast("bigint").alias("missing_days"),
    )


def duplicate_keys(sales: DataFrame) -> DataFrame:
    """(date, store_nbr, family) keys with more than one row: rows, distinct ids,
    distinct non-null sales values and the sales of the largest id."""
    # Rows with equal ids are copies; one row per id is left for the distinct count.
    # Dealt out by key, the rows are shuffled once for all these groupings.
    by_id = sales.repartition("date", "store_nbr", "family").groupBy("date", "store_nbr", "family", "id").agg(F.count(F.lit(1)).alias("n"), F.first("sales").alias("sales"))
    grouped = by_id.groupBy("date", "store_nbr", "family").agg(
        F.sum("n").alias("rows"),
        F.count("id").alias("ids"),
        F.count_distinct("sales").alias("sales_values"),
        F.max_by("sales", "id").alias("latest_sales"),
    )
    return grouped.where(F.col("rows") > 1).select(
        "date",
        "store_nbr",
        "family",
        F.col("rows").cast("bigint"),
        F.col("ids").cast("bigint"),
        F.col("sales_values").cast("bigint"),
        "latest_sales",
    )


def unknown_stores(sales: DataFrame, requests: DataFrame, stores: DataFrame) -> DataFrame:
    """Store numbers used in sales or requests but absent from the store master, with row counts."""
    s = sales.groupBy("store_nbr").agg(F.count(F.lit(1)).alias("sales_rows"))
    r = requests.groupBy("store_nbr").agg(F.count(F.lit(1)).alias("request_rows"))
    used = s.join(r, "store_nbr", "full_outer")
    known = broadcast_if_small(stores.select("store_nbr"))
    return used.join(known, "store_nbr", "left_anti").select(
        "store_nbr",
        F.coalesce("sales_rows", F.lit(0)).cast("bigint").alias("sales_rows"),
        F.coalesce("request_rows", F.lit(0)).cast("bigint").alias("request_rows"),
    )


def sales_quantiles_by_family(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of non-null sales per family.

    Uses Spark's mergeable quantile sketch, so a hot family is summarized
    map-side; each result is one of the family's values with rank error at
    most ``1/accuracy`` of the family's row count.
    """
    q = F.percentile_approx("sales", list(SALES_QUANTILES), accuracy)
    grouped = sales.where(F.col("sales").isNotNull()).groupBy("family").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q")
    )
    return grouped.select(
        "family",
        F.col("rows").cast("bigint"),
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def promo_lift_by_family(sales: DataFrame) -> DataFrame:
    """Per family: mean sales with and without items on promotion, their row counts and the ratio.

    A null promotion count counts as no promotion.  ``lift`` is null when
    either mean is missing or the mean without promotion is 0.  One
    aggregation with map-side combine, so a hot family is summed before the
    shuffle.
    """
    promoted = F.coalesce(F.col("onpromotion"), F.lit(0)) > 0
    grouped = sales.groupBy("family").agg(
        F.avg(F.when(promoted, F.col("sales"))).alias("promo_mean"),
        F.count(F.when(promoted, F.col("sales"))).alias("promo_rows"),
        F.avg(F.when(~promoted, F.col("sales"))).alias("base_mean"),
        F.count(F.when(~promoted, F.col("sales"))).alias("base_rows"),
    )
    lift = F.when(F.col("base_mean") != 0, F.col("promo_mean") / F.col("base_mean"))
    return grouped.select(
        "family",
        "promo_mean",
        F.col("promo_rows").cast("bigint"),
        "base_mean",
        F.col("base_rows").cast("bigint"),
        lift.alias("lift"),
    )
