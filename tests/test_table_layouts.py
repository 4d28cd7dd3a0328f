"""Jobs over tables stored as folders of files, without rows to report, and with one row repeated many times."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.operators import profile
from shelfcast.plans import common, forecasting, streams
from shelfcast.schemas import INPUT_TABLES


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The smallest tables, each as a folder of three files."""
    target = str(tmp_path_factory.mktemp("tables"))
    for name in (*INPUT_TABLES, "run_log"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{target}/{name}.parquet")
    return target


def test_streams_read_every_file_of_a_folder(spark, folders):
    assert streams.ingest_sales_stream(spark, folders).count() == common.sales(spark, folders).select("id").distinct().count()
    streamed, batch = streams.stream_forecast_requests(spark, folders), forecasting.hierarchical_forecast(spark, folders)
    difference = streamed.join(batch.withColumnRenamed("sales", "expected"), "id", "full").where(
        F.coalesce(F.abs(F.col("sales") - F.col("expected")) > 1e-6, F.lit(True))
    )
    assert streamed.count() == common.requests(spark, folders).count() and difference.count() == 0
    assert streams.streaming_hier_means(spark, folders).count() == forecasting.fit_hierarchical_means(spark, folders).count()


def test_duplicate_keys_by_hand(spark):
    day = dt.date(2017, 1, 2)
    rows = [(1, day, 1, "A", 5.0, 0)] * 30 + [(2, day, 1, "A", None, 0), (3, day, 1, "B", 1.0, 0), (4, day, 2, "A", 7.0, 0), (5, day, 2, "A", 7.0, 0)]
    found = profile.duplicate_keys(spark.createDataFrame(rows, schemas.DAILY_SALES)).collect()
    assert sorted(tuple(r)[1:] for r in found) == [(1, "A", 31, 2, 1, None), (2, "A", 2, 2, 1, 7.0)]
