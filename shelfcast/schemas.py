"""Declared schemas of the input and output tables.

Every reader uses these instead of inferring types, so a renamed or missing
column fails loudly and dates always arrive as ``DateType``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

DAILY_SALES = StructType(
    [
        StructField("id", LongType()),
        StructField("date", DateType()),
        StructField("store_nbr", LongType()),
        StructField("family", StringType()),
        StructField("sales", DoubleType()),
        StructField("onpromotion", IntegerType()),
    ]
)

FORECAST_REQUESTS = StructType(
    [
        StructField("id", LongType()),
        StructField("date", DateType()),
        StructField("store_nbr", LongType()),
        StructField("family", StringType()),
        StructField("onpromotion", IntegerType()),
    ]
)

STORE_MASTER = StructType(
    [
        StructField("store_nbr", LongType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("type", StringType()),
        StructField("cluster", IntegerType()),
    ]
)

OIL_PRICES = StructType(
    [
        StructField("date", DateType()),
        StructField("dcoilwtico", DoubleType()),
    ]
)

HOLIDAY_EVENTS = StructType(
    [
        StructField("date", DateType()),
        StructField("type", StringType()),
        StructField("locale", StringType()),
        StructField("locale_name", StringType()),
        StructField("description", StringType()),
        StructField("transferred", BooleanType()),
    ]
)

RUN_LOG = StructType(
    [
        StructField("timestamp", StringType()),
        StructField("run_name", StringType()),
        StructField("model", StringType()),
        StructField("cv_rmsle", DoubleType()),
        StructField("lb_rmsle", DoubleType()),
        StructField("submission_path", StringType()),
        StructField("notes", StringType()),
    ]
)

FORECAST = StructType(
    [
        StructField("id", LongType()),
        StructField("sales", DoubleType()),
    ]
)

# Table name -> schema of the five raw inputs of a forecasting run.
INPUT_TABLES = {
    "daily_sales": DAILY_SALES,
    "forecast_requests": FORECAST_REQUESTS,
    "store_master": STORE_MASTER,
    "oil_prices": OIL_PRICES,
    "holiday_events": HOLIDAY_EVENTS,
}

# Columns whose floating-point NaN is read as a missing value.
NAN_AS_NULL = {
    "daily_sales": ("sales",),
    "oil_prices": ("dcoilwtico",),
    "run_log": ("cv_rmsle", "lb_rmsle"),
}
