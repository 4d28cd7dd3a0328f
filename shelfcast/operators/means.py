"""Group-mean forecasters with fallback chains.

A forecaster is an ordered list of key sets (levels).  A requested row takes
the mean sales of the first level whose key it matches in training, and the
result is floored at 0.  Two chains are provided:

* the hierarchical chain, from (store, family, weekday, promotion count)
  down to the overall mean -- the adopted model;
* the baseline chain, from (store, family) via family and store to overall.

Means are plain arithmetic means over rows with non-null sales; every row
counts, repeats included.  Sums and counts are aggregated once at the finest
key and coarser levels are re-aggregated from those partial sums (never by
averaging averages), so the fact table is scanned and shuffled once and a
hot key is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import clip_nonnegative, weekday

Level = tuple[str, ...]

# Key sets of the hierarchical mean forecaster, most specific first.
HIERARCHY_LEVELS: tuple[Level, ...] = (
    ("store_nbr", "family", "weekday", "onpromotion"),
    ("store_nbr", "family", "weekday"),
    ("store_nbr", "family"),
    ("family", "weekday"),
    ("weekday",),
    (),
)

# Key sets of the baseline mean forecaster, most specific first.
BASELINE_LEVELS: tuple[Level, ...] = (
    ("store_nbr", "family"),
    ("family",),
    ("store_nbr",),
    (),
)

# Names of the baseline levels in the fitted mean table.
BASELINE_LEVEL_NAMES = ("store_family", "family", "store", "global")

# Types of the key columns in the long mean tables.
KEY_TYPES = {"store_nbr": "bigint", "family": "string", "weekday": "int", "onpromotion": "int"}

# Keys whose value domain is bounded whatever the data size (weekday: 7 values; origin: the days a backtest starts
# from; treatment: what is done with outliers).
BOUNDED_KEYS = frozenset({"weekday", "origin", "treatment"})


def with_weekday(frame: DataFrame, date: str = "date") -> DataFrame:
    """Add ``weekday`` (Monday 0) if the frame does not have it yet."""
    if "weekday" in frame.columns:
        return frame
    return frame.withColumn("weekday", weekday(date))


def finest_keys(levels: Sequence[Level]) -> list[str]:
    keys: list[str] = []
    for level in levels:
        for k in level:
            if k not in keys:
                keys.append(k)
    return keys


def fit_level_sums(train: DataFrame, levels: Sequence[Level], target: str = "sales") -> list[DataFrame]:
    """Per level: its key columns plus ``sum_sales`` and ``rows`` (non-null target count).

    The finest grouping is aggregated once from the fact table; every level
    is a re-aggregation of it.  Keys with a null component form no group,
    and keys without any non-null target have no row.
    """
    return levels_from_fine(fine_sums(train, levels, target), levels)


def fine_sums(train: DataFrame, levels: Sequence[Level], target: str = "sales") -> DataFrame:
    """Sum and non-null count of ``target`` at the finest key covering all ``levels``.

    Works on batch and streaming frames alike; null key values form their
    own group here and are dropped level by level later.
    """
    finest = finest_keys(levels)
    base = with_weekday(train) if "weekday" in finest else train
    return base.groupBy(*finest).agg(
        F.sum(target).alias("sum_sales"),
        F.count(target).alias("rows"),
    )


def levels_from_fine(fine: DataFrame, levels: Sequence[Level]) -> list[DataFrame]:
    """Each level's table (its key columns, ``sum_sales``, ``rows``) re-aggregated from finest-key sums.

    Every level groups the same finest-key aggregate by its own keys, so its
    shuffle is by exactly the keys it is later joined on.  The finest-key
    rows pass through a one-element ``explode`` first: the optimizer cannot
    push a level's key filters through it, so all levels keep sharing one
    scan and one shuffle of the fact rows instead of each filtering the
    scan differently.
    """
    out = []
    for level in levels:
        cols = [*level, "sum_sales", "rows"]
        shared = fine.select(F.explode(F.array(F.struct(*cols))).alias("_r")).select("_r.*")
        for k in level:
            shared = shared.where(F.col(k).isNotNull())
        summed = shared.groupBy(*level).agg(
            F.sum("sum_sales").alias("sum_sales"),
            F.sum("rows").alias("rows"),
        )
        out.append(summed.where(F.col("rows") > 0))
    return out


def means_from_sums(sums: Sequence[DataFrame], levels: Sequence[Level]) -> list[DataFrame]:
    """Per level: key columns, ``mean_sales`` = sum / count and ``rows``."""
    return [
        s.select(*level, (F.col("sum_sales") / F.col("rows")).alias("mean_sales"), "rows")
        for level, s in zip(levels, sums)
    ]


def fit_level_means(train: DataFrame, levels: Sequence[Level], target: str = "sales") -> list[DataFrame]:
    """Per level: key columns, ``mean_sales`` and ``rows``."""
    return means_from_sums(fit_level_sums(train, levels, target), levels)


def long_mean_table(
    means: Sequence[DataFrame],
    levels: Sequence[Level],
    level_labels: Sequence[object],
    key_columns: Sequence[str],
) -> DataFrame:
    """Stack per-level mean tables into one table; keys outside a level are NULL."""
    label_type = "int" if isinstance(level_labels[0], int) else "string"
    parts = []
    for label, level, m in zip(level_labels, levels, means):
        cols = [F.lit(label).cast(label_type).alias("level")]
        for k in key_columns:
            cols.append((F.col(k) if k in level else F.lit(None)).cast(KEY_TYPES[k]).alias(k))
        cols += [F.col("mean_sales").cast("double"), F.col("rows").cast("bigint")]
        parts.append(m.select(*cols))
    return reduce(DataFrame.unionByName, parts)


def _attach_means(frame: DataFrame, means: Sequence[DataFrame], levels: Sequence[Level], first: int) -> DataFrame:
    """Left-join each level's mean as ``_mean_<n>`` (n counted from ``first``)."""
    for i, (level, m) in enumerate(zip(levels, means), start=first):
        side = m.select(*level, F.col("mean_sales").alias(f"_mean_{i}"))
        if not level:
            frame = frame.join(F.broadcast(side), F.lit(True), "left")
        elif set(level) <= BOUNDED_KEYS:
            frame = frame.join(F.broadcast(side), list(level), "left")
        else:
            frame = frame.join(side, list(level), "left")
    return frame


def _resolve(frame: DataFrame, n_levels: int, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns, the first level with a mean, that mean and the floored forecast."""
    mean_cols = [F.col(f"_mean_{i}") for i in range(1, n_levels + 1)]
    level_col = F.coalesce(
        *[F.when(c.isNotNull(), F.lit(i)) for i, c in enumerate(mean_cols, start=1)]
    ).cast("int")
    mean = F.coalesce(*mean_cols)
    return frame.select(
        *keep,
        level_col.alias("level"),
        mean.alias("mean_sales"),
        clip_nonnegative(mean).alias("sales"),
    )


def fallback_forecast(
    requests: DataFrame,
    means: Sequence[DataFrame],
    levels: Sequence[Level],
    keep: Sequence[str] = ("id",),
) -> DataFrame:
    """Attach to each request row the first matching level mean.

    Returns ``keep`` columns plus ``level`` (1-based), ``mean_sales`` and
    ``sales`` = ``mean_sales`` floored at 0.  One left join per level.
    Levels keyed only by bounded domains (weekday, or no key at all) have at
    most seven rows and are broadcast; the others grow with the number of
    series and are left to the planner, which shuffles only the request side
    and the already-aggregated means.  A null key component never matches.
    """
    needs_weekday = any("weekday" in lv for lv in levels)
    frame = with_weekday(requests) if needs_weekday else requests
    return _resolve(_attach_means(frame, means, levels, 1), len(levels), keep)


def weekday_means(fine: DataFrame) -> DataFrame:
    """Hierarchical levels 1 and 2 in one table keyed by (store_nbr, family, weekday).

    ``_mean_2`` is the weekday mean of the series (null without any sales)
    and ``_promo_means`` maps each promotion count seen on that weekday to
    its mean.  One aggregation of the finest-key sums yields both levels,
    so they share a shuffle and the requests join them once.
    """
    shielded = fine.select(F.explode(F.array(F.struct(*fine.columns))).alias("_r")).select("_r.*")
    keys = ["store_nbr", "family", "weekday"]
    for k in keys:
        shielded = shielded.where(F.col(k).isNotNull())
    promo_entry = F.when(
        F.col("onpromotion").isNotNull() & (F.col("rows") > 0),
        F.struct(F.col("onpromotion"), (F.col("sum_sales") / F.col("rows")).alias("mean")),
    )
    summed = shielded.groupBy(*keys).agg(
        F.sum("sum_sales").alias("sum_sales"),
        F.sum("rows").alias("rows"),
        F.collect_list(promo_entry).alias("_promo"),
    )
    return summed.select(
        *keys,
        "sum_sales",
        "rows",
        F.when(F.col("rows") > 0, F.col("sum_sales") / F.col("rows")).alias("_mean_2"),
        F.map_from_entries("_promo").alias("_promo_means"),
    )


def series_means(fine: DataFrame) -> DataFrame:
    """Hierarchical levels 1 to 3 in one table keyed by (store_nbr, family).

    ``_mean_3`` is the series mean and ``_days`` maps each weekday to its
    weekday mean and promotion-count means (at most seven entries), so the
    requests join all three series-keyed levels at once.
    """
    days = weekday_means(fine)
    per_series = days.groupBy("store_nbr", "family").agg(
        F.sum("sum_sales").alias("sum_sales"),
        F.sum("rows").alias("rows"),
        F.map_from_entries(
            F.collect_list(F.struct("weekday", F.struct("_mean_2", "_promo_means")))
        ).alias("_days"),
    )
    return per_series.select(
        "store_nbr",
        "family",
        F.when(F.col("rows") > 0, F.col("sum_sales") / F.col("rows")).alias("_mean_3"),
        "_days",
    )


def fit_hierarchical_means(train: DataFrame) -> DataFrame:
    """Long table of the hierarchical means: ``level`` 1-6, the four keys, ``mean_sales``, ``rows``."""
    means = fit_level_means(train, HIERARCHY_LEVELS)
    return long_mean_table(
        means, HIERARCHY_LEVELS, list(range(1, 7)), ("store_nbr", "family", "weekday", "onpromotion")
    )


def fit_baseline_means(train: DataFrame) -> DataFrame:
    """Long table of the baseline means: ``level`` name, store and family keys, ``mean_sales``, ``rows``."""
    means = fit_level_means(train, BASELINE_LEVELS)
    return long_mean_table(means, BASELINE_LEVELS, BASELINE_LEVEL_NAMES, ("store_nbr", "family"))


def packed_means(train: DataFrame) -> list[DataFrame]:
    """The hierarchical means as four tables: levels 1 to 3 by series (:func:`series_means`), then levels 4, 5 and 6.

    All share one aggregation of the sales rows at the finest key.
    """
    fine = fine_sums(train, HIERARCHY_LEVELS)
    coarser = HIERARCHY_LEVELS[3:]
    return [series_means(fine), *means_from_sums(levels_from_fine(fine, coarser), coarser)]


def forecast_from_packed(requests: DataFrame, packed: Sequence[DataFrame], keep: Sequence[str] = ("id",)) -> DataFrame:
    """Forecast requests, which may be a stream, from :func:`packed_means`, with the level that supplied each value."""
    series, *coarser = packed
    frame = with_weekday(requests).join(series, ["store_nbr", "family"], "left")
    day = F.try_element_at("_days", F.col("weekday"))
    frame = frame.withColumns(
        {"_mean_2": day["_mean_2"], "_mean_1": F.try_element_at(day["_promo_means"], F.col("onpromotion"))}
    )
    frame = _attach_means(frame, coarser, HIERARCHY_LEVELS[3:], 4)
    return _resolve(frame, len(HIERARCHY_LEVELS), keep)


def hierarchical_forecast_levels(train: DataFrame, requests: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
    """Hierarchical-mean forecast with the level that supplied each value."""
    return forecast_from_packed(requests, packed_means(train), keep)


def hierarchical_forecast(train: DataFrame, requests: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
    """Forecast each request with the first available hierarchical mean: ``keep`` columns and ``sales``."""
    return hierarchical_forecast_levels(train, requests, keep).select(*keep, "sales")


def baseline_forecast(train: DataFrame, requests: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
    """Forecast each request with its store-family mean, else family, store, overall mean."""
    out = fallback_forecast(requests, fit_level_means(train, BASELINE_LEVELS), BASELINE_LEVELS, keep)
    return out.select(*keep, "sales")


def level_counts(forecast_levels: DataFrame, n_levels: int = 6) -> DataFrame:
    """Rows resolved at each level 1..n, always n rows (0 where none)."""
    spark = forecast_levels.sparkSession
    counts = forecast_levels.groupBy("level").agg(F.count(F.lit(1)).alias("rows"))
    all_levels = spark.range(1, n_levels + 1).select(F.col("id").cast("int").alias("level"))
    return (
        all_levels.join(F.broadcast(counts), "level", "left")
        .select("level", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    )
