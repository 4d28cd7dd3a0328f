"""Writers, the run log, validation with quarantine, keyed merges and quantile sketches."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from shelfcast import schemas
from shelfcast.operators import profile as prof
from shelfcast.plans import common
from shelfcast.sources.tables import load_tables, read_table

D = dt.date


def test_missing_required_column_fails(spark, scratch):
    path = os.path.join(scratch, "oil")
    spark.createDataFrame([(D(2017, 1, 2),)], "date date").write.parquet(path)
    with pytest.raises(ValueError):
        read_table(spark, path, schemas.OIL_PRICES)


def test_nan_prices_are_read_as_null(spark, scratch):
    path = os.path.join(scratch, "oil")
    spark.createDataFrame([(D(2017, 1, 2), float("nan")), (D(2017, 1, 3), 1.5)], schemas.OIL_PRICES).write.parquet(path)
    got = sorted(read_table(spark, path, schemas.OIL_PRICES, ("dcoilwtico",)).collect())
    assert [r.dcoilwtico for r in got] == [None, 1.5]


def test_quantiles_are_family_values_within_rank_tolerance(spark):
    history = common.sales(spark, data_dir("odd"))
    got = {r.family: r for r in prof.sales_quantiles_by_family(history).collect()}
    exact = history.where(F.col("sales").isNotNull()).groupBy("family").agg(
        F.sort_array(F.collect_list("sales")).alias("v")
    )
    for row in exact.collect():
        values = np.array(row.v)
        n = len(values)
        q = got[row.family]
        assert q.rows == n
        for level, value in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
            assert value in set(values.tolist())
            lo = np.searchsorted(values, value, side="left") + 1
            hi = np.searchsorted(values, value, side="right")
            target = level * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_union_runs_matches_columns_by_name(spark):
    from shelfcast.operators.runs import union_runs

    runs = spark.createDataFrame([("20170816T093000Z", "a", 0.4)], "timestamp string, run_name string, cv_rmsle double")
    record = spark.createDataFrame([("b", "20170817T093000Z", "note")], "run_name string, timestamp string, notes string")
    got = sorted(tuple(r) for r in union_runs(runs, record).collect())
    assert got == [("20170816T093000Z", "a", 0.4, None), ("20170817T093000Z", "b", None, "note")]


def test_csv_tables_read_with_declared_schema(spark, scratch):
    from shelfcast.sources.tables import load_tables

    where = data_dir("sf0.001")
    csv_dir = os.path.join(scratch, "csv")
    for name in schemas.INPUT_TABLES:
        spark.read.parquet(os.path.join(where, f"{name}.parquet")).write.option("header", True).csv(
            os.path.join(csv_dir, f"{name}.csv")
        )
    from_csv = load_tables(spark, csv_dir, fmt="csv")
    from_parquet = load_tables(spark, where)
    for name in schemas.INPUT_TABLES:
        a, b = getattr(from_csv, name), getattr(from_parquet, name)
        assert a.schema == b.schema
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
