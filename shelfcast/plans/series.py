"""Jobs over ordered sales series: lags, rolling means, forecast state and recursion.

The SQL constants state the same results in plain SQL over the tables; the
recursive forecast is stated as a recursive common table expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import from_log_sales, log_sales
from shelfcast.operators import evaluate, recursive, series
from shelfcast.plans import common

_W = "PARTITION BY store_nbr, family ORDER BY date, id"

# Every sales row with the sales 1, 7 and 14 rows earlier in its series.
LAG_FEATURES_SQL = f"""
SELECT id, date, store_nbr, family, sales,
       lag(sales, 1) OVER ({_W}) AS sales_lag_1,
       lag(sales, 7) OVER ({_W}) AS sales_lag_7,
       lag(sales, 14) OVER ({_W}) AS sales_lag_14
FROM daily_sales"""

_ROLL = f"""CASE WHEN count(sales) OVER ({_W} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
            THEN avg(sales) OVER ({_W} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END"""

# Every sales row with the mean of the seven previous rows of its series.
ROLLING_MEAN_SQL = f"SELECT id, date, store_nbr, family, sales, {_ROLL} AS sales_roll_mean_7 FROM daily_sales"

# Lagged rows from 2016 on with all four lag features present.
TRAINING_WINDOW_SQL = f"""
SELECT * FROM (
  SELECT id, date, store_nbr, family, sales,
         lag(sales, 1) OVER ({_W}) AS sales_lag_1,
         lag(sales, 7) OVER ({_W}) AS sales_lag_7,
         lag(sales, 14) OVER ({_W}) AS sales_lag_14,
         {_ROLL} AS sales_roll_mean_7
  FROM daily_sales) t
WHERE date >= DATE '2016-01-01' AND sales_lag_1 IS NOT NULL AND sales_lag_7 IS NOT NULL
  AND sales_lag_14 IS NOT NULL AND sales_roll_mean_7 IS NOT NULL"""

_HISTORY = """(
SELECT store_nbr, family, list(sales ORDER BY date, id) AS history, CAST(count(*) AS INTEGER) AS length
FROM (SELECT *, row_number() OVER (PARTITION BY store_nbr, family ORDER BY date DESC, id DESC) AS rn
      FROM daily_sales WHERE sales IS NOT NULL) r
WHERE rn <= 14 GROUP BY store_nbr, family)"""

# Last up to 14 non-null sales of every series, oldest first.
SERIES_HISTORY_SQL = f"SELECT * FROM {_HISTORY} h"

# First-horizon-day lag features of each request, read from series history.
NEXT_STEP_FEATURES_SQL = f"""
SELECT id, l1 AS sales_lag_1, coalesce(l7, l1) AS sales_lag_7, coalesce(l14, l7, l1) AS sales_lag_14,
       roll AS sales_roll_mean_7
FROM (
  SELECT r.id,
         coalesce(list_extract(h.history, -1), 0.0) AS l1,
         list_extract(h.history, -7) AS l7,
         list_extract(h.history, -14) AS l14,
         coalesce(list_avg(list_slice(h.history, greatest(len(h.history) - 6, 1), len(h.history))), 0.0) AS roll
  FROM forecast_requests r LEFT JOIN {_HISTORY} h ON r.store_nbr = h.store_nbr AND r.family = h.family
  WHERE r.date = (SELECT min(date) FROM forecast_requests)) x"""

# Sales on the log scale and back.
LOG_TARGET_SQL = """
SELECT id, sales, CASE WHEN sales > -1 THEN ln(1 + sales) END AS log_sales,
       exp(CASE WHEN sales > -1 THEN ln(1 + sales) END) - 1 AS sales_back
FROM daily_sales"""

def _recursive_sql(history: str, future: str) -> str:
    """Future rows with the recursive rolling-mean lags and forecast, as a recursive CTE."""
    return f"""
WITH RECURSIVE
fut AS (SELECT * FROM ({future}) f0),
hist AS (SELECT store_nbr, family, list(sales ORDER BY date, id) AS h
         FROM ({history}) h0 WHERE sales IS NOT NULL GROUP BY store_nbr, family),
days AS (SELECT date, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS step
         FROM (SELECT DISTINCT date FROM fut) d),
cnt AS (SELECT store_nbr, family, date, count(*) AS n FROM fut GROUP BY ALL),
ser AS (SELECT DISTINCT store_nbr, family FROM fut),
roll(store_nbr, family, step, h, date, l1, l7, l14, rm, f) AS (
  SELECT s.store_nbr, s.family, 0, coalesce(hist.h, CAST([] AS DOUBLE[])),
         CAST(NULL AS DATE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
         CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
  FROM ser s LEFT JOIN hist ON s.store_nbr = hist.store_nbr AND s.family = hist.family
  UNION ALL
  SELECT store_nbr, family, step, list_concat(h, list_transform(range(n), lambda x: f)), date, l1, l7, l14, rm, f
  FROM (
    SELECT store_nbr, family, step, h, date, n, l1, l7, l14, rm,
           CASE WHEN rm < 0 THEN 0.0 ELSE rm END AS f
    FROM (
      SELECT p.store_nbr, p.family, days.step, p.h, days.date, coalesce(c.n, 0) AS n,
             coalesce(list_extract(p.h, -1), 0.0) AS l1,
             coalesce(list_extract(p.h, -7), list_extract(p.h, -1), 0.0) AS l7,
             coalesce(list_extract(p.h, -14), list_extract(p.h, -7), list_extract(p.h, -1), 0.0) AS l14,
             coalesce(list_avg(list_slice(p.h, greatest(len(p.h) - 6, 1), len(p.h))), 0.0) AS rm
      FROM roll p JOIN days ON days.step = p.step + 1
      LEFT JOIN cnt c ON c.store_nbr = p.store_nbr AND c.family = p.family AND c.date = days.date) a) b)
SELECT r.*, roll.l1 AS sales_lag_1, roll.l7 AS sales_lag_7, roll.l14 AS sales_lag_14,
       roll.rm AS sales_roll_mean_7, roll.f AS forecast_sales
FROM fut r JOIN roll ON roll.store_nbr = r.store_nbr AND roll.family = r.family AND roll.date = r.date"""


# Day-by-day recursion of the rolling-mean predictor over the request horizon.
RECURSIVE_FORECAST_SQL = (
    "SELECT id, sales_lag_1, sales_lag_7, sales_lag_14, sales_roll_mean_7, forecast_sales FROM "
    f"({_recursive_sql('SELECT * FROM daily_sales', 'SELECT * FROM forecast_requests')}) q"
)

# Recursive rolling-mean forecasts of the rows from 2017-08-01 on, started from earlier history.
HOLDOUT_FORECASTS_RECURSIVE_SQL = _recursive_sql(
    "SELECT * FROM daily_sales WHERE date < DATE '2017-08-01'", "SELECT * FROM daily_sales WHERE date >= DATE '2017-08-01'"
)

# Their RMSLE.
HOLDOUT_SCORE_RECURSIVE_MEAN_SQL = f"""
SELECT count(*) AS rows,
       sqrt(avg(pow(ln(1 + greatest(sales, 0)) - ln(1 + greatest(forecast_sales, 0)), 2))) AS rmsle
FROM ({HOLDOUT_FORECASTS_RECURSIVE_SQL}) q
WHERE sales IS NOT NULL"""


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales row with its series' sales 1, 7 and 14 rows earlier."""
    frame = common.sales(spark, data_dir).select("id", "date", "store_nbr", "family", "sales")
    lagged = series.add_lag_features(frame)
    return lagged.select("id", "date", "store_nbr", "family", "sales", "sales_lag_1", "sales_lag_7", "sales_lag_14")


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales row with the mean of its series' seven previous rows."""
    frame = common.sales(spark, data_dir).select("id", "date", "store_nbr", "family", "sales")
    lagged = series.add_lag_features(frame)
    return lagged.select("id", "date", "store_nbr", "family", "sales", "sales_roll_mean_7")


def training_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged sales rows from 2016 on that have all four lag features."""
    frame = common.sales(spark, data_dir).select("id", "date", "store_nbr", "family", "sales")
    return series.training_window(series.add_lag_features(frame))


def series_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast state: the last 14 non-null sales of every series."""
    return series.series_history(common.sales(spark, data_dir))


def next_step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag features of the first horizon day's requests, from series history."""
    state = series.series_history(common.sales(spark, data_dir))
    rows = series.next_step_features(state, common.requests(spark, data_dir))
    return rows.select("id", *series.LAG_COLUMNS)


def log_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales on the training log scale and mapped back."""
    frame = common.sales(spark, data_dir).select("id", "sales")
    return frame.withColumn("log_sales", log_sales("sales")).withColumn(
        "sales_back", from_log_sales("log_sales")
    )


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the seven-day-mean predictor over the request horizon, feeding predictions back."""
    state = series.series_history(common.sales(spark, data_dir))
    future = common.requests(spark, data_dir)
    out = recursive.recursive_forecast(state, future, recursive.rolling_mean_predictor)
    return out.select("id", *series.LAG_COLUMNS, F.col("forecast_sales"))


def holdout_score_recursive_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSLE of the recursive seven-day-mean forecaster started from pre-holdout history."""
    train, valid = evaluate.holdout_split(common.sales(spark, data_dir))
    state = series.series_history(train)
    future = valid.select("id", "date", "store_nbr", "family", F.col("sales").alias("actual"))
    out = recursive.recursive_forecast(state, future, recursive.rolling_mean_predictor)
    return evaluate.rmsle_summary(out.select("actual", F.col("forecast_sales").alias("forecast")))
