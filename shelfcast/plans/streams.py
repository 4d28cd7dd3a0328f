"""Streaming jobs over the sales and request tables of a folder of tables.

Each job streams one table of ``data_dir`` (a file or a folder of files), keeps its progress in a
fresh checkpoint folder under the session's checkpoint folder, runs until
everything available is processed, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import means
from shelfcast.plans import common, forecasting
from shelfcast.session import work_path
from shelfcast.sources.tables import table_path
from shelfcast.streaming import sales as streaming

# The ingested history: one row per distinct id.
INGEST_SALES_STREAM_SQL = "SELECT DISTINCT id, date, store_nbr, family, sales, onpromotion FROM daily_sales"

# The streamed mean tables equal the batch mean tables.
STREAMING_HIER_MEANS_SQL = forecasting.FIT_HIERARCHICAL_MEANS_SQL

# The streamed forecasts equal the batch forecast.
STREAM_FORECAST_REQUESTS_SQL = forecasting.HIERARCHICAL_FORECAST_SQL


def _any_layout(data_dir: str, table: str) -> str:
    """A pattern for the table's path: streams take a plain path for a folder, but a pattern may match a file too."""
    folder, name = table_path(data_dir, table).rsplit("/", 1)
    return f"{folder}/{{{name}}}"


def ingest_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream daily_sales into a history table that keeps one row per id."""
    folder = work_path(spark, "ingest_sales_stream")
    stream = streaming.sales_stream(spark, _any_layout(data_dir, "daily_sales"))
    streaming.ingest_sales(stream, f"{folder}/history", f"{folder}/checkpoint")
    return streaming.read_history(spark, f"{folder}/history")


def streaming_hier_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the hierarchical mean tables from streamed daily_sales rows, write them and return them."""
    folder = work_path(spark, "streaming_hier_means")
    stream = streaming.sales_stream(spark, _any_layout(data_dir, "daily_sales"))
    streaming.stream_hierarchical_means(stream, f"{folder}/changes", f"{folder}/checkpoint")
    streaming.hierarchical_means_from_changes(spark, f"{folder}/changes").write.parquet(f"{folder}/means")
    return spark.read.parquet(f"{folder}/means")


def stream_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast streamed forecast_requests rows against mean tables fitted once on history."""
    folder = work_path(spark, "stream_forecast_requests")
    stored = []
    for i, table in enumerate(means.packed_means(common.sales(spark, data_dir)), start=1):
        path = f"{folder}/means-{i}"
        table.write.mode("overwrite").parquet(path)
        stored.append(spark.read.parquet(path))
    stream = streaming.request_stream(spark, _any_layout(data_dir, "forecast_requests"))
    streaming.stream_forecasts(stream, stored, f"{folder}/forecasts", f"{folder}/checkpoint")
    return streaming.read_forecasts(spark, f"{folder}/forecasts")
