"""Streaming jobs: restarts resume without loss or repeats, and results equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import data_dir
from sql_compare import assert_frames_close, spark_rows
from shelfcast import schemas
from shelfcast.operators import means
from shelfcast.plans import common
from shelfcast.streaming import sales as streaming


def _land(frame, folder: str, name: str) -> None:
    """Write ``frame`` as one more arriving Parquet file set in ``folder``."""
    frame.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "staging", name))
    staged = os.path.join(folder, "staging", name)
    for f in os.listdir(staged):
        if f.endswith(".parquet"):
            os.replace(os.path.join(staged, f), os.path.join(folder, "landing", f"{name}.parquet"))


def _arrivals(spark, scratch):
    """The odd sales table cut into four arriving files, late rows and repeats included."""
    history = common.sales(spark, data_dir("odd"))
    os.makedirs(os.path.join(scratch, "landing"), exist_ok=True)
    parts = [
        history.where(F.col("date") < "2015-01-01"),
        history.where((F.col("date") >= "2015-01-01") & (F.col("date") < "2016-06-01")),
        history.where(F.col("date") >= "2016-06-01"),
        history.where(F.col("date") >= "2017-07-01"),  # a second delivery of recent rows
    ]
    return history, parts


def test_ingest_resumes_without_loss_or_repeats(spark, scratch):
    history, parts = _arrivals(spark, scratch)
    landing = os.path.join(scratch, "landing")
    target, ckpt = os.path.join(scratch, "history"), os.path.join(scratch, "ckpt")
    _land(parts[0], scratch, "p0")
    _land(parts[1], scratch, "p1")
    streaming.ingest_sales(streaming.sales_stream(spark, landing, max_files_per_trigger=1), target, ckpt)
    first = streaming.read_history(spark, target).count()
    _land(parts[2], scratch, "p2")
    _land(parts[3], scratch, "p3")
    streaming.ingest_sales(streaming.sales_stream(spark, landing, max_files_per_trigger=1), target, ckpt)
    final = streaming.read_history(spark, target)
    assert 0 < first < final.count()
    assert final.count() == final.select("id").distinct().count() == history.select("id").distinct().count()
    assert spark_rows(final)[1] == spark_rows(history.dropDuplicates(["id"]))[1]


def test_streamed_means_equal_batch_means(spark, scratch):
    history, parts = _arrivals(spark, scratch)
    landing = os.path.join(scratch, "landing")
    changes, ckpt = os.path.join(scratch, "changes"), os.path.join(scratch, "ckpt")
    for i, part in enumerate(parts[:3]):
        _land(part, scratch, f"p{i}")
        streaming.stream_hierarchical_means(streaming.sales_stream(spark, landing), changes, ckpt)
    streamed = streaming.hierarchical_means_from_changes(spark, changes)
    batch = means.fit_hierarchical_means(history)
    assert_frames_close(streamed, batch)


def test_a_batch_that_runs_again_adds_only_what_is_missing(spark, scratch):
    history, parts = _arrivals(spark, scratch)
    landing, target = os.path.join(scratch, "landing"), os.path.join(scratch, "history")
    _land(parts[0], scratch, "p0")
    streaming.ingest_sales(streaming.sales_stream(spark, landing), target, os.path.join(scratch, "ckpt-0"))
    # With its progress lost, the job sees the same file once more.
    _land(parts[1], scratch, "p1")
    streaming.ingest_sales(streaming.sales_stream(spark, landing), target, os.path.join(scratch, "ckpt-1"))
    want = history.where(F.col("date") < "2016-06-01").dropDuplicates(["id"])
    assert spark_rows(streaming.read_history(spark, target))[1] == spark_rows(want)[1]


def test_readers_of_streamed_means_need_only_recent_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(streaming, "FULL_EVERY", 2)
    history = spark.createDataFrame(
        [(i, dt.date(2017, 1, 2 + i % 3), i % 2, "A", float(i), None if i % 4 else i) for i in range(14)], schemas.DAILY_SALES
    )
    landing, changes = os.path.join(scratch, "landing"), os.path.join(scratch, "changes")
    os.makedirs(landing)
    for i in range(7):
        _land(history.where(F.col("id").between(2 * i, 2 * i + 1)), scratch, f"p{i}")
    stream = streaming.sales_stream(spark, landing, max_files_per_trigger=1)
    streaming.stream_hierarchical_means(stream, changes, os.path.join(scratch, "ckpt"))
    read = {r["batch_id"] for r in streaming._recent_changes(spark, changes).select("batch_id").distinct().collect()}
    assert read == {4, 5, 6}
    assert_frames_close(streaming.hierarchical_means_from_changes(spark, changes), means.fit_hierarchical_means(history))


def test_streamed_forecasts_equal_batch_forecasts(spark, scratch):
    where = data_dir("odd")
    history, requests = common.sales(spark, where), common.requests(spark, where)
    os.makedirs(os.path.join(scratch, "landing"), exist_ok=True)
    fitted = means.packed_means(history)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    landing = os.path.join(scratch, "landing")
    _land(requests.where(F.col("date") < "2017-08-20"), scratch, "r0")
    streaming.stream_forecasts(streaming.request_stream(spark, landing), fitted, out, ckpt)
    _land(requests.where(F.col("date") >= "2017-08-20"), scratch, "r1")
    streaming.stream_forecasts(streaming.request_stream(spark, landing), fitted, out, ckpt)
    got = streaming.read_forecasts(spark, out)
    want = means.hierarchical_forecast(history, requests)
    assert_frames_close(got, want)
