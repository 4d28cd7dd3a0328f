"""Shared readers for the ready-made jobs of :mod:`shelfcast.plans`.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
table per input, and returns a DataFrame.  Jobs that write files put them in
a fresh folder below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.tables import read_named


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "daily_sales")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "forecast_requests")


def stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "store_master")


def oil(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "oil_prices")


def holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "holiday_events")


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "run_log")
