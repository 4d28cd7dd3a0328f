"""Jobs of the group-mean forecasters: fitting, forecasting and holdout scoring.

Each job reads its tables from ``data_dir`` and returns a lazy DataFrame.
The SQL constants state the same results in plain SQL over the tables
(registered as views under their own names); the tests compare the two.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import demand, evaluate, means, new_stores, quantiles
from shelfcast.plans import common
from shelfcast.session import checkpoint_root

# Default forecast origins of the rolling backtest.
BACKTEST_ORIGINS = (dt.date(2017, 7, 16), dt.date(2017, 7, 31))


def _hier_means_sql(train: str) -> str:
    return f"""
t AS (SELECT *, CAST(isodow(date) - 1 AS INTEGER) AS weekday FROM ({train}) x),
l1 AS (SELECT store_nbr, family, weekday, onpromotion, avg(sales) AS m, count(sales) AS n FROM t
       WHERE onpromotion IS NOT NULL GROUP BY ALL HAVING count(sales) > 0),
l2 AS (SELECT store_nbr, family, weekday, avg(sales) AS m, count(sales) AS n FROM t GROUP BY ALL HAVING count(sales) > 0),
l3 AS (SELECT store_nbr, family, avg(sales) AS m, count(sales) AS n FROM t GROUP BY ALL HAVING count(sales) > 0),
l4 AS (SELECT family, weekday, avg(sales) AS m, count(sales) AS n FROM t GROUP BY ALL HAVING count(sales) > 0),
l5 AS (SELECT weekday, avg(sales) AS m, count(sales) AS n FROM t GROUP BY ALL HAVING count(sales) > 0),
l6 AS (SELECT avg(sales) AS m, count(sales) AS n FROM t HAVING count(sales) > 0)"""


def hier_levels_sql(train: str, requests: str, keep: str) -> str:
    return f"""WITH {_hier_means_sql(train)},
r AS (SELECT *, CAST(isodow(date) - 1 AS INTEGER) AS weekday FROM ({requests}) y),
j AS (
  SELECT {keep},
         CASE WHEN l1.m IS NOT NULL THEN 1 WHEN l2.m IS NOT NULL THEN 2 WHEN l3.m IS NOT NULL THEN 3
              WHEN l4.m IS NOT NULL THEN 4 WHEN l5.m IS NOT NULL THEN 5 WHEN l6.m IS NOT NULL THEN 6 END AS level,
         coalesce(l1.m, l2.m, l3.m, l4.m, l5.m, l6.m) AS mean_sales
  FROM r
  LEFT JOIN l1 ON r.store_nbr = l1.store_nbr AND r.family = l1.family AND r.weekday = l1.weekday
              AND r.onpromotion = l1.onpromotion
  LEFT JOIN l2 ON r.store_nbr = l2.store_nbr AND r.family = l2.family AND r.weekday = l2.weekday
  LEFT JOIN l3 ON r.store_nbr = l3.store_nbr AND r.family = l3.family
  LEFT JOIN l4 ON r.family = l4.family AND r.weekday = l4.weekday
  LEFT JOIN l5 ON r.weekday = l5.weekday
  LEFT JOIN l6 ON TRUE)
SELECT *, CASE WHEN mean_sales < 0 THEN 0.0 ELSE mean_sales END AS sales FROM j"""


def _baseline_sql(train: str, requests: str, keep: str) -> str:
    return f"""WITH t AS (SELECT * FROM ({train}) x),
b1 AS (SELECT store_nbr, family, avg(sales) AS m FROM t GROUP BY ALL HAVING count(sales) > 0),
b2 AS (SELECT family, avg(sales) AS m FROM t GROUP BY ALL HAVING count(sales) > 0),
b3 AS (SELECT store_nbr, avg(sales) AS m FROM t GROUP BY ALL HAVING count(sales) > 0),
b4 AS (SELECT avg(sales) AS m FROM t HAVING count(sales) > 0),
j AS (
  SELECT {keep}, coalesce(b1.m, b2.m, b3.m, b4.m) AS mean_sales
  FROM ({requests}) r
  LEFT JOIN b1 ON r.store_nbr = b1.store_nbr AND r.family = b1.family
  LEFT JOIN b2 ON r.family = b2.family
  LEFT JOIN b3 ON r.store_nbr = b3.store_nbr
  LEFT JOIN b4 ON TRUE)
SELECT *, CASE WHEN mean_sales < 0 THEN 0.0 ELSE mean_sales END AS sales FROM j"""


def smoothed_sql(train: str, requests: str, keep: str) -> str:
    """Forecasts ``v`` for each weight ``w``, from the overall mean to ever finer keys; not floored at 0."""
    keys = (("weekday",), ("family", "weekday"), ("store_nbr", "family"), ("store_nbr", "family", "weekday"),
            ("store_nbr", "family", "weekday", "onpromotion"))
    joins = " ".join(
        f"LEFT JOIN (SELECT {', '.join(k)}, sum(sales) AS s, count(sales) AS n FROM t GROUP BY ALL HAVING count(sales) > 0) "
        f"k{i} ON {' AND '.join(f'r.{c} = k{i}.{c}' for c in k)}"
        for i, k in enumerate(keys)
    )
    counts = ", ".join(f"k{i}.s AS s{i}, k{i}.n AS n{i}" for i in range(len(keys)))
    steps = (f"SELECT {keep}, {counts}, w.w, (SELECT avg(sales) FROM t) AS v FROM r {joins} "
             f"CROSS JOIN (VALUES (0.0::DOUBLE), (1.0), (3.0), (10.0), (30.0), (100.0)) w(w)")
    for i in range(len(keys)):
        steps = f"SELECT * REPLACE (CASE WHEN n{i} > 0 THEN (s{i} + w * v) / (n{i} + w) ELSE v END AS v) FROM ({steps}) x{i}"
    return f"""WITH t AS (SELECT *, isodow(date) - 1 AS weekday FROM ({train}) a),
r AS (SELECT *, isodow(date) - 1 AS weekday FROM ({requests}) b) {steps}"""


HOLDOUT_TRAIN_SQL = "SELECT * FROM daily_sales WHERE date < DATE '2017-08-01'"
HOLDOUT_ROWS_SQL = "SELECT * FROM daily_sales WHERE date >= DATE '2017-08-01'"
_HOLDOUT_KEEP = "r.id, r.date, r.store_nbr, r.family, r.sales AS actual"
RMSLE_SQL = "sqrt(avg(pow(ln(1 + greatest(actual, 0)) - ln(1 + greatest(forecast, 0)), 2)))"

# Hierarchical-mean forecast of every requested row, fitted on all sales history.
HIERARCHICAL_FORECAST_SQL = (
    f"SELECT id, sales FROM ({hier_levels_sql('SELECT * FROM daily_sales', 'SELECT * FROM forecast_requests', 'r.id')}) q"
)

# The same forecast with the level that supplied it and the mean before flooring.
HIERARCHICAL_FORECAST_LEVELS_SQL = (
    f"SELECT id, level, mean_sales, sales FROM "
    f"({hier_levels_sql('SELECT * FROM daily_sales', 'SELECT * FROM forecast_requests', 'r.id')}) q"
)

# Forecasts summed in all, by state, by family and by both, with the latest sales figures 364 days earlier.
DEMAND_PLAN_SQL = f"""
WITH latest AS (SELECT * FROM daily_sales QUALIFY row_number() OVER (PARTITION BY date, store_nbr, family ORDER BY id DESC) = 1),
r AS (SELECT m.state, q.family, f.sales, l.sales AS earlier
      FROM forecast_requests q JOIN ({HIERARCHICAL_FORECAST_SQL}) f ON f.id = q.id LEFT JOIN store_master m ON m.store_nbr = q.store_nbr
      LEFT JOIN latest l ON l.store_nbr = q.store_nbr AND l.family = q.family AND l.date = q.date - 364)
SELECT CASE grouping(state) * 2 + grouping(family) WHEN 3 THEN 'total' WHEN 2 THEN 'family' WHEN 1 THEN 'state' ELSE 'state_family' END AS level,
       state, family, count(*) AS requests, sum(sales) AS forecast, count(earlier) AS matched, sum(earlier) AS last_year,
       CASE WHEN sum(earlier) > 0 THEN sum(sales) FILTER (earlier IS NOT NULL) / sum(earlier) - 1 END AS growth
FROM r GROUP BY CUBE (state, family) HAVING count(*) > 0"""

# Requested rows resolved at each of the six levels.
FALLBACK_LEVEL_COUNTS_SQL = f"""
SELECT lv.level, CAST(count(q.level) AS BIGINT) AS rows
FROM (SELECT CAST(range + 1 AS INTEGER) AS level FROM range(6)) lv
LEFT JOIN ({hier_levels_sql('SELECT * FROM daily_sales', 'SELECT * FROM forecast_requests', 'r.id')}) q
  ON q.level = lv.level
GROUP BY lv.level"""

# Baseline-mean forecast of every requested row.
BASELINE_FORECAST_SQL = (
    f"SELECT id, sales FROM ({_baseline_sql('SELECT * FROM daily_sales', 'SELECT * FROM forecast_requests', 'r.id')}) q"
)

# Mean tables of the hierarchical forecaster at all six levels.
FIT_HIERARCHICAL_MEANS_SQL = f"""WITH {_hier_means_sql('SELECT * FROM daily_sales')}
SELECT 1 AS level, store_nbr, family, weekday, onpromotion, m AS mean_sales, n AS rows FROM l1
UNION ALL SELECT 2, store_nbr, family, weekday, NULL, m, n FROM l2
UNION ALL SELECT 3, store_nbr, family, NULL, NULL, m, n FROM l3
UNION ALL SELECT 4, NULL, family, weekday, NULL, m, n FROM l4
UNION ALL SELECT 5, NULL, NULL, weekday, NULL, m, n FROM l5
UNION ALL SELECT 6, NULL, NULL, NULL, NULL, m, n FROM l6"""

# Mean tables of the baseline forecaster.
FIT_BASELINE_MEANS_SQL = """
SELECT 'store_family' AS level, store_nbr, family, avg(sales) AS mean_sales, count(sales) AS rows
FROM daily_sales GROUP BY store_nbr, family HAVING count(sales) > 0
UNION ALL SELECT 'family', NULL, family, avg(sales), count(sales) FROM daily_sales GROUP BY family HAVING count(sales) > 0
UNION ALL SELECT 'store', store_nbr, NULL, avg(sales), count(sales) FROM daily_sales GROUP BY store_nbr HAVING count(sales) > 0
UNION ALL SELECT 'global', NULL, NULL, avg(sales), count(sales) FROM daily_sales HAVING count(sales) > 0"""

# Every holdout row with its actual and its hierarchical forecast from earlier history.
HOLDOUT_FORECASTS_HIER_SQL = (
    f"SELECT id, date, store_nbr, family, actual, sales AS forecast FROM "
    f"({hier_levels_sql(HOLDOUT_TRAIN_SQL, HOLDOUT_ROWS_SQL, _HOLDOUT_KEEP)}) q"
)

# Holdout RMSLE of the hierarchical forecaster.
HOLDOUT_SCORE_HIER_SQL = f"""
SELECT count(*) AS rows, {RMSLE_SQL} AS rmsle
FROM ({HOLDOUT_FORECASTS_HIER_SQL}) s WHERE actual IS NOT NULL"""

HOLDOUT_FORECASTS_BASELINE_SQL = (
    f"SELECT id, family, actual, sales AS forecast FROM "
    f"({_baseline_sql(HOLDOUT_TRAIN_SQL, HOLDOUT_ROWS_SQL, _HOLDOUT_KEEP)}) q"
)

# Holdout RMSLE of the baseline forecaster.
HOLDOUT_SCORE_BASELINE_SQL = f"""
SELECT count(*) AS rows, {RMSLE_SQL} AS rmsle
FROM ({HOLDOUT_FORECASTS_BASELINE_SQL}) s WHERE actual IS NOT NULL"""

# Both holdout scores side by side.
COMPARE_FORECASTERS_SQL = f"""
SELECT 'baseline_mean' AS model, * FROM ({HOLDOUT_SCORE_BASELINE_SQL}) b
UNION ALL SELECT 'hier_mean', * FROM ({HOLDOUT_SCORE_HIER_SQL}) h"""

# Holdout RMSLE of the hierarchical forecaster per family.
RMSLE_BY_FAMILY_SQL = f"""
SELECT family, count(*) AS rows, {RMSLE_SQL} AS rmsle
FROM ({HOLDOUT_FORECASTS_HIER_SQL}) s WHERE actual IS NOT NULL GROUP BY family"""

# Holdout RMSLE of the hierarchical forecaster per store.
RMSLE_BY_STORE_SQL = f"""
SELECT store_nbr, count(*) AS rows, {RMSLE_SQL} AS rmsle
FROM ({HOLDOUT_FORECASTS_HIER_SQL}) s WHERE actual IS NOT NULL GROUP BY store_nbr"""


def _backtest_sql(origin: str) -> str:
    train = f"SELECT * FROM daily_sales WHERE date < DATE '{origin}'"
    rows = (
        f"SELECT * FROM daily_sales WHERE date >= DATE '{origin}' "
        f"AND date <= DATE '{origin}' + INTERVAL 15 DAY"
    )
    fc = f"SELECT actual, sales AS forecast FROM ({hier_levels_sql(train, rows, _HOLDOUT_KEEP)}) q"
    return (
        f"SELECT DATE '{origin}' AS origin, count(*) AS rows, {RMSLE_SQL} AS rmsle "
        f"FROM ({fc}) s WHERE actual IS NOT NULL"
    )


# Rolling-origin backtest of the hierarchical forecaster at the default origins.
BACKTEST_HIER_MEAN_SQL = " UNION ALL ".join(_backtest_sql(o.isoformat()) for o in BACKTEST_ORIGINS)


def _backtest_baseline_sql(origin: str) -> str:
    train = f"SELECT * FROM daily_sales WHERE date < DATE '{origin}'"
    rows = (
        f"SELECT * FROM daily_sales WHERE date >= DATE '{origin}' "
        f"AND date <= DATE '{origin}' + INTERVAL 15 DAY"
    )
    fc = f"SELECT actual, sales AS forecast FROM ({_baseline_sql(train, rows, _HOLDOUT_KEEP)}) q"
    return (
        f"SELECT DATE '{origin}' AS origin, count(*) AS rows, {RMSLE_SQL} AS rmsle "
        f"FROM ({fc}) s WHERE actual IS NOT NULL"
    )


# Rolling-origin backtest of the baseline forecaster at the default origins.
BACKTEST_BASELINE_MEAN_SQL = " UNION ALL ".join(_backtest_baseline_sql(o.isoformat()) for o in BACKTEST_ORIGINS)

# The hierarchical forecast with the range that the middle 80% of its family's holdout errors span.
FORECAST_INTERVALS_SQL = f"""
WITH e AS (SELECT family, ln(1 + greatest(actual, 0)) - ln(1 + forecast) AS error
           FROM ({HOLDOUT_FORECASTS_HIER_SQL}) a WHERE actual IS NOT NULL),
q AS (SELECT family, quantile_cont(error, 0.1) AS q10, quantile_cont(error, 0.9) AS q90 FROM e GROUP BY family),
g AS (SELECT quantile_cont(error, 0.1) AS q10, quantile_cont(error, 0.9) AS q90 FROM e)
SELECT f.id, f.sales, greatest(0, (1 + f.sales) * exp(coalesce(q.q10, g.q10)) - 1) AS low,
       greatest(0, (1 + f.sales) * exp(coalesce(q.q90, g.q90)) - 1) AS high
FROM ({HIERARCHICAL_FORECAST_SQL}) f JOIN forecast_requests r ON r.id = f.id
LEFT JOIN q ON q.family = r.family CROSS JOIN g"""

# Share of each family's requests resolved at each hierarchical level.
FAMILY_LEVEL_FALLBACK_SHARE_SQL = f"""
SELECT family, level, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY family) AS share
FROM ({hier_levels_sql('SELECT * FROM daily_sales', 'SELECT * FROM forecast_requests', 'r.id, r.family')}) q
GROUP BY family, level"""

# Train / valid label of every dated sales row.
HOLDOUT_SPLIT_SQL = """
SELECT id, date, CASE WHEN date < DATE '2017-08-01' THEN 'train' ELSE 'valid' END AS split
FROM daily_sales WHERE date IS NOT NULL"""


def hierarchical_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every requested row with the hierarchical mean fitted on all history."""
    return means.hierarchical_forecast(common.sales(spark, data_dir), common.requests(spark, data_dir))


def hierarchical_forecast_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hierarchical forecast plus the level (1-6) and the unfloored mean that supplied it."""
    return means.hierarchical_forecast_levels(common.sales(spark, data_dir), common.requests(spark, data_dir))


def fallback_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many requested rows each level resolves; shows how much of the forecast falls back."""
    return means.level_counts(hierarchical_forecast_levels(spark, data_dir))


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every requested row with the baseline chain fitted on all history."""
    return means.baseline_forecast(common.sales(spark, data_dir), common.requests(spark, data_dir))


def fit_hierarchical_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hierarchical forecaster's mean tables at its six levels, as one long table."""
    return means.fit_hierarchical_means(common.sales(spark, data_dir))


def fit_baseline_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline forecaster's mean tables (store-family, family, store, global)."""
    return means.fit_baseline_means(common.sales(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each sales row train (before 2017-08-01) or valid."""
    return evaluate.split_labels(common.sales(spark, data_dir))


def holdout_forecasts_hier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every holdout row's actual sales next to its hierarchical forecast from earlier history."""
    return evaluate.holdout_forecasts(common.sales(spark, data_dir), means.hierarchical_forecast)


def holdout_score_hier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSLE of the hierarchical forecaster."""
    return evaluate.holdout_score(common.sales(spark, data_dir), means.hierarchical_forecast)


def holdout_score_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSLE of the baseline forecaster."""
    return evaluate.holdout_score(common.sales(spark, data_dir), means.baseline_forecast)


def compare_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline and hierarchical holdout scores on the same split, side by side."""
    history = common.sales(spark, data_dir)
    base = evaluate.holdout_score(history, means.baseline_forecast)
    hier = evaluate.holdout_score(history, means.hierarchical_forecast)
    return base.select(F.lit("baseline_mean").alias("model"), "rows", "rmsle").unionByName(
        hier.select(F.lit("hier_mean").alias("model"), "rows", "rmsle")
    )


def rmsle_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hierarchical holdout RMSLE per product family."""
    return evaluate.rmsle_summary(holdout_forecasts_hier(spark, data_dir), by=["family"])


def rmsle_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hierarchical holdout RMSLE per store."""
    return evaluate.rmsle_summary(holdout_forecasts_hier(spark, data_dir), by=["store_nbr"])


def _from_others_sql(train: str, rows: str) -> str:
    """``rows`` with the forecast ``f`` by each attribute ``a`` at ``place``, from the sales of other stores in ``train``."""
    traits = " UNION ALL ".join(
        f"SELECT store_nbr, {i} AS place, '{a}' AS a, lower(trim(CAST({a} AS VARCHAR))) AS v FROM store_master"
        for i, a in enumerate(new_stores.ATTRIBUTES)
    )
    names = ", ".join(f"({i}, '{a}')" for i, a in enumerate(new_stores.ATTRIBUTES))
    return f"""
WITH traits AS ({traits}), names(place, a) AS (VALUES {names}),
t AS (SELECT store_nbr, family, isodow(date) AS wd, sum(sales) AS s, count(sales) AS n FROM ({train}) x WHERE sales IS NOT NULL GROUP BY ALL),
r AS (SELECT *, isodow(date) AS wd FROM ({rows}) y),
k AS (SELECT DISTINCT store_nbr, family, wd FROM r),
f AS (SELECT k.store_nbr, k.family, k.wd, names.place, names.a, coalesce(
        sum(t.s) FILTER (t.family = k.family AND t.wd = k.wd AND theirs.v = own.v) / sum(t.n) FILTER (t.family = k.family AND t.wd = k.wd AND theirs.v = own.v),
        sum(t.s) FILTER (t.family = k.family AND t.wd = k.wd) / sum(t.n) FILTER (t.family = k.family AND t.wd = k.wd),
        sum(t.s) FILTER (t.wd = k.wd) / sum(t.n) FILTER (t.wd = k.wd), sum(t.s) / sum(t.n)) AS f
      FROM k CROSS JOIN names LEFT JOIN t ON t.store_nbr <> k.store_nbr
      LEFT JOIN traits own ON own.store_nbr = k.store_nbr AND own.place = names.place
      LEFT JOIN traits theirs ON theirs.store_nbr = t.store_nbr AND theirs.place = names.place GROUP BY ALL)
SELECT r.*, f.place, f.a, CASE WHEN f.f < 0 THEN 0.0 ELSE f.f END AS f FROM r JOIN f USING (store_nbr, family, wd)"""


# Forecasts of stores without sales, by the attribute that best predicts the holdout from other stores.
NEW_STORE_FORECAST_SQL = f"""
WITH scores AS (SELECT place, {RMSLE_SQL} AS rmsle FROM (SELECT place, sales AS actual, f AS forecast FROM (
  {_from_others_sql(HOLDOUT_TRAIN_SQL, HOLDOUT_ROWS_SQL)}) a) b WHERE actual IS NOT NULL AND forecast IS NOT NULL GROUP BY place)
SELECT id, a AS attribute, f AS sales FROM ({_from_others_sql("SELECT * FROM daily_sales",
  "SELECT * FROM forecast_requests WHERE store_nbr NOT IN (SELECT store_nbr FROM daily_sales WHERE sales IS NOT NULL)")}) c
WHERE place = coalesce((SELECT min(place) FROM scores WHERE rmsle <= (SELECT min(rmsle) FROM scores) + 1e-9), 0)"""


def new_store_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the requests of stores without sales from stores that share the most telling attribute."""
    history, stores = common.sales(spark, data_dir), common.stores(spark, data_dir)
    attribute = evaluate.first_best(new_stores.ATTRIBUTES, new_stores.score_attributes(history, stores))
    return new_stores.new_store_forecast(history, common.requests(spark, data_dir), stores, attribute)


def backtest_hier_mean(
    spark: SparkSession, data_dir: str, origins: Sequence[dt.date | str] = BACKTEST_ORIGINS
) -> DataFrame:
    """Hierarchical-mean RMSLE from several origins, each scoring the next 16 days."""
    return evaluate.backtest(common.sales(spark, data_dir), means.HIERARCHY_LEVELS, origins)


def backtest_baseline_mean(
    spark: SparkSession, data_dir: str, origins: Sequence[dt.date | str] = BACKTEST_ORIGINS
) -> DataFrame:
    """Baseline-mean RMSLE from several origins, each scoring the next 16 days."""
    return evaluate.backtest(common.sales(spark, data_dir), means.BASELINE_LEVELS, origins)


def family_level_fallback_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family: requests resolved at each hierarchical level and their share of the family.

    Families whose requests mostly fall back to coarse levels lack history.
    """
    levels = means.hierarchical_forecast_levels(
        common.sales(spark, data_dir), common.requests(spark, data_dir), keep=("id", "family")
    )
    counts = levels.groupBy("family", "level").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("family").agg(F.sum("rows").alias("_total"))
    return counts.join(totals, "family").select(
        "family", "level", F.col("rows").cast("bigint"), (F.col("rows") / F.col("_total")).alias("share")
    )


def demand_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts summed by state and family for ordering stock, with growth over the same weekdays a year earlier."""
    sales, requests = common.sales(spark, data_dir), common.requests(spark, data_dir)
    forecast = means.hierarchical_forecast(sales, requests, ("date", "store_nbr", "family"))
    return demand.demand_plan(forecast, sales, common.stores(spark, data_dir))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hierarchical forecast of every requested row with a low and a high value for planning stock."""
    checkpoint_root(spark)
    sales, requests = common.sales(spark, data_dir), common.requests(spark, data_dir)
    forecast = means.hierarchical_forecast(sales, requests, ("id", "family"))
    return quantiles.forecast_intervals(forecast, evaluate.holdout_forecasts(sales, means.hierarchical_forecast))
