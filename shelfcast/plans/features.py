"""Jobs that enrich and encode sales history and rows to forecast.

The SQL constants state each result in plain SQL over the tables; the
tests compare them with the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.columns import weekday
from shelfcast.operators import encode, enrich
from shelfcast.plans import common

_FILL = """coalesce(
  last_value({v} IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
  first_value({v} IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))"""

# Days counted as holidays: any event not marked transferred.
HOLIDAY_CALENDAR_SQL = """
SELECT DISTINCT date, CAST(1 AS TINYINT) AS is_holiday FROM holiday_events WHERE transferred = false"""

# Oil prices filled forward in date order, leading gaps backward.
FILL_OIL_SQL = f"SELECT date, {_FILL.format(v='dcoilwtico')} AS dcoilwtico FROM oil_prices"


def _frame_oil_sql(frame: str) -> str:
    return f"""(SELECT date, {_FILL.format(v='p')} AS dcoilwtico FROM (
  SELECT d.date, f.dcoilwtico AS p FROM (SELECT DISTINCT date FROM {frame} WHERE date IS NOT NULL) d
  LEFT JOIN ({FILL_OIL_SQL}) f ON d.date = f.date) x)"""


# Oil price of every distinct sales date, filled across sales dates.
JOIN_OIL_SQL = f"SELECT * FROM {_frame_oil_sql('daily_sales')} o"

# Sales rows with their store attributes.
JOIN_STORES_SQL = """
SELECT s.id, s.date, s.store_nbr, s.family, m.city, m.state, m.type, m.cluster
FROM daily_sales s LEFT JOIN store_master m ON s.store_nbr = m.store_nbr"""

# Sales rows flagged with the holiday calendar.
JOIN_HOLIDAYS_SQL = f"""
SELECT s.id, s.date, s.store_nbr, s.family,
       CAST(CASE WHEN h.date IS NULL THEN 0 ELSE 1 END AS TINYINT) AS is_holiday
FROM daily_sales s LEFT JOIN ({HOLIDAY_CALENDAR_SQL}) h ON s.date = h.date"""

_CALENDAR = """CAST(year({d}) AS SMALLINT) AS year, CAST(month({d}) AS TINYINT) AS month,
CAST(day({d}) AS TINYINT) AS dayofmonth, CAST(isodow({d}) - 1 AS TINYINT) AS dayofweek,
CAST(weekofyear({d}) AS SMALLINT) AS weekofyear,
CAST(CASE WHEN isodow({d}) >= 6 THEN 1 ELSE 0 END AS TINYINT) AS weekend"""

# Calendar fields of every sales row.
CALENDAR_FEATURES_SQL = f"SELECT id, date, {_CALENDAR.format(d='date')} FROM daily_sales"


def _enrich_sql(frame: str, columns: str) -> str:
    return f"""
SELECT {columns}, m.city, m.state, m.type, m.cluster, o.dcoilwtico,
       CAST(CASE WHEN h.date IS NULL THEN 0 ELSE 1 END AS TINYINT) AS is_holiday,
       {_CALENDAR.format(d='s.date')}
FROM {frame} s
LEFT JOIN store_master m ON s.store_nbr = m.store_nbr
LEFT JOIN {_frame_oil_sql(frame)} o ON s.date = o.date
LEFT JOIN ({HOLIDAY_CALENDAR_SQL}) h ON s.date = h.date"""


_SALES_COLS = "s.id, s.date, s.store_nbr, s.family, s.sales, s.onpromotion"
_REQUEST_COLS = "s.id, s.date, s.store_nbr, s.family, s.onpromotion"

# Sales history widened with store, oil, holiday and calendar columns.
ENRICH_SQL = _enrich_sql("daily_sales", _SALES_COLS)

# Rows to forecast widened the same way.
ENRICH_REQUESTS_SQL = _enrich_sql("forecast_requests", _REQUEST_COLS)

_CODES = """(
WITH e AS (SELECT m.city, m.state, m.type, CAST(m.cluster AS VARCHAR) AS cluster, s.family
           FROM daily_sales s LEFT JOIN store_master m ON s.store_nbr = m.store_nbr),
v AS (SELECT 'city' AS attribute, coalesce(city, '__missing__') AS value FROM e
      UNION SELECT 'state', coalesce(state, '__missing__') FROM e
      UNION SELECT 'type', coalesce(type, '__missing__') FROM e
      UNION SELECT 'cluster', coalesce(cluster, '__missing__') FROM e
      UNION SELECT 'family', coalesce(family, '__missing__') FROM e)
SELECT attribute, value, CAST(row_number() OVER (PARTITION BY attribute ORDER BY value) - 1 AS INTEGER) AS code
FROM v)"""

# Category codes fitted on the store-enriched sales history.
FIT_CATEGORY_CODES_SQL = f"SELECT * FROM {_CODES} c"


def _apply_codes_sql(src: str, cols: str) -> str:
    joins = []
    encs = []
    for a in encode.CATEGORY_COLUMNS:
        joins.append(
            f"LEFT JOIN (SELECT value, code FROM codes WHERE attribute = '{a}') c_{a} "
            f"ON coalesce(CAST(x.{a} AS VARCHAR), '__missing__') = c_{a}.value"
        )
        encs.append(f"CAST(coalesce(c_{a}.code, -1) AS INTEGER) AS {a}_enc")
    return f"""WITH codes AS {_CODES}
SELECT {cols}, {', '.join(encs)} FROM ({src}) x
{chr(10).join(joins)}"""


# Rows to forecast with category codes fitted on history; -1 when unseen.
APPLY_CATEGORY_CODES_SQL = _apply_codes_sql(
    "SELECT r.id, m.city, m.state, m.type, m.cluster, r.family "
    "FROM forecast_requests r LEFT JOIN store_master m ON r.store_nbr = m.store_nbr",
    "x.id",
)

# Enriched history with category codes fitted on that same history.
TIME_FEATURES_SQL = _apply_codes_sql(ENRICH_SQL, "x.*")

_TE = """(
WITH t AS (SELECT *, CAST(isodow(date) - 1 AS TINYINT) AS dayofweek FROM daily_sales)
SELECT 'store_family_mean' AS encoding, store_nbr, family, CAST(NULL AS TINYINT) AS dayofweek, avg(sales) AS mean_sales
FROM t GROUP BY store_nbr, family HAVING count(sales) > 0
UNION ALL SELECT 'family_mean', NULL, family, NULL, avg(sales) FROM t GROUP BY family HAVING count(sales) > 0
UNION ALL SELECT 'store_mean', store_nbr, NULL, NULL, avg(sales) FROM t GROUP BY store_nbr HAVING count(sales) > 0
UNION ALL SELECT 'dow_mean', NULL, NULL, dayofweek, avg(sales) FROM t GROUP BY dayofweek HAVING count(sales) > 0
UNION ALL SELECT 'store_dow_mean', store_nbr, NULL, dayofweek, avg(sales) FROM t
  GROUP BY store_nbr, dayofweek HAVING count(sales) > 0
UNION ALL SELECT 'global_mean', NULL, NULL, NULL, avg(sales) FROM t HAVING count(sales) > 0)"""

# Target-mean encoding tables fitted on all sales history.
FIT_TARGET_ENCODINGS_SQL = f"SELECT * FROM {_TE} e"

# Rows to forecast with the five target means; misses take the overall mean.
APPLY_TARGET_ENCODINGS_SQL = f"""
WITH te AS {_TE},
r AS (SELECT id, store_nbr, family, CAST(isodow(date) - 1 AS TINYINT) AS dayofweek FROM forecast_requests),
g AS (SELECT mean_sales AS g FROM te WHERE encoding = 'global_mean')
SELECT r.id,
  CAST(coalesce(a.mean_sales, g.g) AS FLOAT) AS store_family_mean,
  CAST(coalesce(b.mean_sales, g.g) AS FLOAT) AS family_mean,
  CAST(coalesce(c.mean_sales, g.g) AS FLOAT) AS store_mean,
  CAST(coalesce(d.mean_sales, g.g) AS FLOAT) AS dow_mean,
  CAST(coalesce(e.mean_sales, g.g) AS FLOAT) AS store_dow_mean
FROM r
LEFT JOIN te a ON a.encoding = 'store_family_mean' AND a.store_nbr = r.store_nbr AND a.family = r.family
LEFT JOIN te b ON b.encoding = 'family_mean' AND b.family = r.family
LEFT JOIN te c ON c.encoding = 'store_mean' AND c.store_nbr = r.store_nbr
LEFT JOIN te d ON d.encoding = 'dow_mean' AND d.dayofweek = r.dayofweek
LEFT JOIN te e ON e.encoding = 'store_dow_mean' AND e.store_nbr = r.store_nbr AND e.dayofweek = r.dayofweek
LEFT JOIN g ON TRUE"""


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates with at least one non-transferred event."""
    return enrich.holiday_calendar(common.holidays(spark, data_dir))


def fill_oil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oil prices with gaps filled forward and leading gaps backward."""
    return enrich.fill_oil(common.oil(spark, data_dir))


def join_oil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oil price for every distinct sales date, filled across the sales dates."""
    return enrich.frame_oil(common.sales(spark, data_dir), common.oil(spark, data_dir))


def join_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows with the store attributes of their store."""
    frame = common.sales(spark, data_dir).select("id", "date", "store_nbr", "family")
    return enrich.join_stores(frame, common.stores(spark, data_dir)).select(
        "id", "date", "store_nbr", "family", *enrich.STORE_ATTRIBUTES
    )


def join_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows flagged 1 on holiday-calendar dates, else 0."""
    frame = common.sales(spark, data_dir).select("id", "date", "store_nbr", "family")
    return enrich.join_holidays(frame, common.holidays(spark, data_dir)).select(
        "id", "date", "store_nbr", "family", "is_holiday"
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar fields of every sales row."""
    frame = common.sales(spark, data_dir).select("id", "date")
    return enrich.add_calendar_features(frame)


def _enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.enrich(
        common.sales(spark, data_dir),
        common.stores(spark, data_dir),
        common.oil(spark, data_dir),
        common.holidays(spark, data_dir),
    )


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales history widened with store, oil, holiday and calendar columns."""
    return _enriched_sales(spark, data_dir)


def enrich_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows to forecast widened with store, oil (filled over request dates), holiday and calendar columns."""
    return enrich.enrich(
        common.requests(spark, data_dir),
        common.stores(spark, data_dir),
        common.oil(spark, data_dir),
        common.holidays(spark, data_dir),
    )


def _history_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = enrich.join_stores(common.sales(spark, data_dir), common.stores(spark, data_dir))
    return encode.fit_category_codes(frame)


def fit_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of each store and family attribute value of the history, in string order."""
    return _history_codes(spark, data_dir)


def apply_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows to forecast encoded with history-fitted codes; unseen values get -1."""
    frame = enrich.join_stores(common.requests(spark, data_dir), common.stores(spark, data_dir))
    encoded = encode.apply_category_codes(frame, _history_codes(spark, data_dir))
    return encoded.select("id", *[f"{c}_enc" for c in encode.CATEGORY_COLUMNS])


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched history plus category codes fitted on that same history."""
    enriched = _enriched_sales(spark, data_dir)
    encoded, _ = encode.encode_categories(enriched)
    return encoded


def _history_target_encodings(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    history = common.sales(spark, data_dir).withColumn("dayofweek", weekday("date").cast("tinyint"))
    return encode.fit_target_encodings(history)


def fit_target_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sales per store-family, family, store, weekday, store-weekday and overall."""
    return encode.target_encoding_table(_history_target_encodings(spark, data_dir))


def apply_target_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows to forecast with history-fitted target means as floats."""
    frame = common.requests(spark, data_dir).withColumn("dayofweek", weekday("date").cast("tinyint"))
    out = encode.apply_target_encodings(frame, _history_target_encodings(spark, data_dir))
    return out.select("id", *encode.ENCODING_COLUMNS)
