"""Profiling, data-quality and run-log jobs.

The SQL constants state each exact result in plain SQL over the tables; the
quantile sketch has no exact statement and is tested against exact ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import demand, events, panel, profile, runs
from shelfcast.plans import common, features
from shelfcast.sources.tables import load_tables as read_inputs
from shelfcast.sources.tables import table_row_counts

# Size, columns and date range of history and requests.
DATASET_SUMMARY_SQL = """
SELECT 'daily_sales' AS table_name, count(*) AS rows, CAST(6 AS INTEGER) AS columns, min(date) AS min_date,
       max(date) AS max_date, count(DISTINCT store_nbr) AS stores, count(DISTINCT family) AS families
FROM daily_sales
UNION ALL
SELECT 'forecast_requests', count(*), CAST(5 AS INTEGER), min(date), max(date), NULL, NULL FROM forecast_requests"""

# Mean sales per weekday, seven rows.
SALES_BY_WEEKDAY_SQL = """
SELECT d.dayofweek, m.mean_sales
FROM (SELECT CAST(range AS INTEGER) AS dayofweek FROM range(7)) d
LEFT JOIN (SELECT CAST(isodow(date) - 1 AS INTEGER) AS dayofweek, avg(sales) AS mean_sales
           FROM daily_sales GROUP BY 1) m ON d.dayofweek = m.dayofweek"""

# Mean sales with and without promotion, two rows.
SALES_BY_PROMO_FLAG_SQL = """
SELECT f.promo_flag, m.mean_sales
FROM (SELECT CAST(range AS INTEGER) AS promo_flag FROM range(2)) f
LEFT JOIN (SELECT CASE WHEN onpromotion > 0 THEN 1 ELSE 0 END AS promo_flag, avg(sales) AS mean_sales
           FROM daily_sales GROUP BY 1) m ON f.promo_flag = m.promo_flag"""

# The five sales rows with the smallest ids.
PREVIEW_SQL = "SELECT * FROM daily_sales ORDER BY id LIMIT 5"

# Distinct request dates with step number and request count.
HORIZON_DATES_SQL = """
SELECT date, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS step, count(*) AS rows
FROM forecast_requests GROUP BY date"""

# Position of each request in (date, store, family, id) order.
FORECAST_ORDER_SQL = """
SELECT id, row_number() OVER (ORDER BY date, store_nbr, family, id) AS position FROM forecast_requests"""

# Span, rows, days and missing days of every series.
SERIES_GAPS_SQL = """
SELECT store_nbr, family, first_date, last_date, rows, days,
       CAST(date_diff('day', first_date, last_date) + 1 - days AS BIGINT) AS missing_days
FROM (SELECT store_nbr, family, min(date) AS first_date, max(date) AS last_date, count(*) AS rows,
             count(DISTINCT date) AS days
      FROM daily_sales GROUP BY store_nbr, family) g"""

# Sales keys delivered more than once.
DUPLICATE_KEYS_SQL = """
SELECT date, store_nbr, family, count(*) AS rows, count(DISTINCT id) AS ids,
       count(DISTINCT sales) AS sales_values, arg_max_null(sales, id) AS latest_sales
FROM daily_sales GROUP BY date, store_nbr, family HAVING count(*) > 1"""

# Store numbers in sales or requests missing from the store master.
UNKNOWN_STORES_SQL = """
WITH s AS (SELECT store_nbr, count(*) AS n FROM daily_sales GROUP BY 1),
     r AS (SELECT store_nbr, count(*) AS n FROM forecast_requests GROUP BY 1)
SELECT coalesce(s.store_nbr, r.store_nbr) AS store_nbr, coalesce(s.n, 0) AS sales_rows,
       coalesce(r.n, 0) AS request_rows
FROM s FULL OUTER JOIN r ON s.store_nbr = r.store_nbr
WHERE coalesce(s.store_nbr, r.store_nbr) NOT IN (SELECT store_nbr FROM store_master)"""

# Mean sales with and without promotion per family, and their ratio.
PROMO_LIFT_BY_FAMILY_SQL = """
SELECT family,
       avg(CASE WHEN coalesce(onpromotion, 0) > 0 THEN sales END) AS promo_mean,
       count(CASE WHEN coalesce(onpromotion, 0) > 0 THEN sales END) AS promo_rows,
       avg(CASE WHEN coalesce(onpromotion, 0) <= 0 THEN sales END) AS base_mean,
       count(CASE WHEN coalesce(onpromotion, 0) <= 0 THEN sales END) AS base_rows,
       CASE WHEN avg(CASE WHEN coalesce(onpromotion, 0) <= 0 THEN sales END) <> 0
            THEN avg(CASE WHEN coalesce(onpromotion, 0) > 0 THEN sales END)
                 / avg(CASE WHEN coalesce(onpromotion, 0) <= 0 THEN sales END) END AS lift
FROM daily_sales GROUP BY family"""

# Stored row count of each raw input table.
LOAD_TABLES_SQL = """
SELECT 'daily_sales' AS table_name, count(*) AS rows FROM daily_sales
UNION ALL SELECT 'forecast_requests', count(*) FROM forecast_requests
UNION ALL SELECT 'store_master', count(*) FROM store_master
UNION ALL SELECT 'oil_prices', count(*) FROM oil_prices
UNION ALL SELECT 'holiday_events', count(*) FROM holiday_events"""

# The run log with NaN scores read as null.
READ_RUNS_SQL = """
SELECT timestamp, run_name, model,
       CASE WHEN isnan(cv_rmsle) THEN NULL ELSE cv_rmsle END AS cv_rmsle,
       CASE WHEN isnan(lb_rmsle) THEN NULL ELSE lb_rmsle END AS lb_rmsle,
       submission_path, notes
FROM run_log"""

# Runs with both scores.
SCORED_RUNS_SQL = f"""
SELECT run_name, cv_rmsle, lb_rmsle FROM ({READ_RUNS_SQL}) r
WHERE cv_rmsle IS NOT NULL AND lb_rmsle IS NOT NULL"""

# Run stamps read as UTC times.
PARSE_RUN_STAMPS_SQL = """
SELECT timestamp, CASE WHEN regexp_full_match(timestamp, '[0-9]{8}T[0-9]{6}Z')
                       THEN try_strptime(timestamp, '%Y%m%dT%H%M%SZ') END AS run_time
FROM run_log"""

# Best holdout score per run name and the earliest run reaching it.
BEST_RUN_PER_NAME_SQL = f"""
WITH r AS (SELECT * FROM ({READ_RUNS_SQL}) x WHERE cv_rmsle IS NOT NULL),
b AS (SELECT run_name, count(*) AS runs, min(cv_rmsle) AS best_cv_rmsle FROM r GROUP BY run_name)
SELECT b.run_name, b.runs, b.best_cv_rmsle, min(r.timestamp) AS timestamp
FROM b JOIN r ON r.run_name = b.run_name AND r.cv_rmsle = b.best_cv_rmsle
GROUP BY b.run_name, b.runs, b.best_cv_rmsle"""


# One row per series and day; names differ by more than case, outer spaces and the encoding of accents.
CLEAN_DAILY_PANEL_SQL = """
WITH t AS (SELECT *, upper(trim(nfc_normalize(family))) AS name FROM daily_sales),
spans AS (SELECT store_nbr, name, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
          FROM t GROUP BY store_nbr, name),
latest AS (SELECT store_nbr, name, date, id, sales, onpromotion FROM t
           QUALIFY row_number() OVER (PARTITION BY store_nbr, name, date ORDER BY id DESC) = 1)
SELECT s.store_nbr, s.name AS family, s.date, l.id IS NOT NULL AS reported, l.id, l.sales, l.onpromotion
FROM spans s LEFT JOIN latest l ON l.store_nbr = s.store_nbr AND l.name = s.name AND l.date = s.date"""

# Rows far from their series' median on the log scale, copies counted once.
SALES_OUTLIERS_SQL = """
WITH x AS (SELECT DISTINCT id, date, store_nbr, family, sales, ln(1 + sales) AS x FROM daily_sales WHERE sales > 0),
m AS (SELECT *, median(x) OVER (PARTITION BY store_nbr, family) AS m FROM x),
d AS (SELECT *, median(abs(x - m)) OVER (PARTITION BY store_nbr, family) AS d FROM m)
SELECT id, date, store_nbr, family, sales, exp(m) - 1 AS typical_sales, (x - m) / (1.4826 * d) AS score
FROM d WHERE d > 0 AND abs(x - m) > 3.5 * 1.4826 * d"""

# Sales on days with an event in the store's area against ordinary days of the same weekday.
HOLIDAY_EFFECTS_SQL = """
WITH s AS (SELECT row_number() OVER () AS r, d.*, isodow(d.date) AS wd, upper(trim(m.state)) AS state, upper(trim(m.city)) AS city
           FROM daily_sales d LEFT JOIN store_master m ON m.store_nbr = d.store_nbr WHERE d.sales IS NOT NULL),
e AS (SELECT DISTINCT s.r, h.type, h.locale FROM s JOIN holiday_events h ON h.date = s.date AND h.transferred = FALSE
      AND (h.locale = 'National' OR (h.locale = 'Regional' AND upper(trim(h.locale_name)) = s.state)
           OR (h.locale = 'Local' AND upper(trim(h.locale_name)) = s.city))),
o AS (SELECT store_nbr, family, wd, avg(sales) AS expected FROM s WHERE r NOT IN (SELECT r FROM e) GROUP BY ALL)
SELECT s.family, e.type, e.locale, count(*) AS rows, avg(s.sales) AS mean_sales, avg(o.expected) AS mean_expected,
       CASE WHEN avg(o.expected) <> 0 THEN avg(s.sales) / avg(o.expected) END AS lift
FROM e JOIN s ON s.r = e.r JOIN o ON o.store_nbr = s.store_nbr AND o.family = s.family AND o.wd = s.wd GROUP BY ALL"""

# Changes of log sales and of the oil price over 364 days, compared per family.
OIL_EFFECTS_SQL = f"""
WITH latest AS (SELECT * FROM daily_sales QUALIFY row_number() OVER (PARTITION BY date, store_nbr, family ORDER BY id DESC) = 1),
s AS (SELECT l.*, ln(1 + greatest(l.sales, 0)) AS y, o.dcoilwtico AS x
      FROM latest l LEFT JOIN ({features.JOIN_OIL_SQL}) o ON o.date = l.date WHERE l.sales IS NOT NULL),
p AS (SELECT a.family, a.x - b.x AS dx, a.y - b.y AS dy
      FROM s a JOIN s b ON b.store_nbr = a.store_nbr AND b.family = a.family AND b.date = a.date - 364 WHERE a.x - b.x IS NOT NULL)
SELECT family, count(*) AS pairs,
       CASE WHEN max(dx) - min(dx) > 1e-9 AND max(dy) - min(dy) > 1e-9 THEN corr(dy, dx) END AS correlation,
       CASE WHEN max(dx) - min(dx) > 1e-9 THEN regr_slope(dy, dx) END AS slope
FROM p GROUP BY family"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and date range of history and requests; stores and families in history."""
    return profile.dataset_summary(common.sales(spark, data_dir), common.requests(spark, data_dir))


def sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sales per weekday over the whole history."""
    return profile.sales_by_weekday(common.sales(spark, data_dir))


def sales_by_promo_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sales with and without items on promotion."""
    return profile.sales_by_promo_flag(common.sales(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five sales rows by id."""
    return profile.preview(common.sales(spark, data_dir))


def horizon_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates to forecast, in order, with request counts."""
    return profile.horizon_dates(common.requests(spark, data_dir))


def forecast_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing position of every request by date, store and family."""
    return profile.forecast_order(common.requests(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span and missing days of every series (where row lags and day lags differ)."""
    return profile.series_gaps(common.sales(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales keys delivered more than once, with their ids and values."""
    return profile.duplicate_keys(common.sales(spark, data_dir))


def unknown_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store numbers used in sales or requests but missing from the store master."""
    return profile.unknown_stores(
        common.sales(spark, data_dir), common.requests(spark, data_dir), common.stores(spark, data_dir)
    )


def sales_quantiles_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of daily sales per family."""
    return profile.sales_quantiles_by_family(common.sales(spark, data_dir))


def load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the five inputs with declared schemas and report their row counts."""
    return table_row_counts(read_inputs(spark, data_dir))


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log read with its declared schema; NaN scores become null."""
    return common.runs(spark, data_dir)


def scored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs with both a holdout and a leaderboard score."""
    return runs.scored_runs(common.runs(spark, data_dir))


def parse_run_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stamps as UTC timestamps, null where malformed."""
    return runs.parse_run_stamps(common.runs(spark, data_dir))


def best_run_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest holdout score per run name and the earliest run reaching it."""
    return runs.best_run_per_name(common.runs(spark, data_dir))


def promo_lift_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family: mean sales with and without promotion and the lift between them."""
    return profile.promo_lift_by_family(common.sales(spark, data_dir))


def clean_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily series of every store and family, by the families' unified names."""
    return panel.clean_daily_panel(common.sales(spark, data_dir))


def sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales figures far from what their store and family usually sell, for review before means are fitted."""
    return panel.sales_outliers(common.sales(spark, data_dir))


def holiday_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How events change each family's sales in the stores that they concern."""
    return events.holiday_effects(common.sales(spark, data_dir), common.stores(spark, data_dir), common.holidays(spark, data_dir))


def oil_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each family's sales move with the oil price from one year to the next."""
    return demand.oil_effects(common.sales(spark, data_dir), common.oil(spark, data_dir))
