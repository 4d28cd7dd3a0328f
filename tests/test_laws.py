"""Laws the forecasters obey on the real tables, checked by perturbing the inputs."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from shelfcast import schemas
from shelfcast.operators import evaluate, means
from shelfcast.plans import common


def max_gap(a, b) -> float:
    """Largest relative difference of ``sales`` between two forecasts paired by id (1.0 if ids differ)."""
    joined = a.alias("a").join(b.alias("b"), "id", "full_outer")
    row = joined.agg(
        F.max(F.abs(F.col("a.sales") - F.col("b.sales")) / F.greatest(F.lit(1.0), F.abs("a.sales"))).alias("gap"),
        F.sum(F.when(F.col("a.sales").isNull() | F.col("b.sales").isNull(), 1).otherwise(0)).alias("unpaired"),
    ).first()
    return 1.0 if row.unpaired else (row.gap or 0.0)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark):
    where = data_dir(request.param)
    return common.sales(spark, where), common.requests(spark, where)


@pytest.mark.parametrize("forecaster", [means.baseline_forecast, means.hierarchical_forecast])
def test_one_non_negative_forecast_per_request(tables, forecaster):
    history, requests = tables
    out = forecaster(history, requests)
    counts = out.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("ids"),
        F.sum(F.when(F.col("sales").isNull() | (F.col("sales") < 0), 1).otherwise(0)).alias("bad"),
    ).first()
    assert counts.rows == counts.ids == requests.count()
    assert counts.bad == 0


def test_holdout_labels_do_not_change_holdout_forecasts(tables):
    history, _ = tables
    relabelled = history.withColumn(
        "sales",
        F.when(F.col("date") >= F.lit(evaluate.VALIDATION_START), F.col("sales") * 10 + 7).otherwise(F.col("sales")),
    )
    a = evaluate.holdout_forecasts(history, means.hierarchical_forecast).select("id", "forecast").distinct()
    b = evaluate.holdout_forecasts(relabelled, means.hierarchical_forecast).select("id", "forecast").distinct()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_changing_one_series_leaves_other_families_baseline_forecasts(tables):
    """Other families' forecasts stay put unless they fall back to a mean that pools that series:
    the changed store's own mean or the overall mean."""
    history, requests = tables
    target = requests.join(history.select("store_nbr", "family").distinct(), ["store_nbr", "family"]).first()
    changed = history.withColumn(
        "sales",
        F.when(
            (F.col("store_nbr") == target.store_nbr) & (F.col("family") == target.family), F.col("sales") * 3 + 11
        ).otherwise(F.col("sales")),
    )
    keep = ("id", "store_nbr")
    levels = means.BASELINE_LEVELS
    before = means.fallback_forecast(requests.where(F.col("family") != target.family),
                                     means.fit_level_means(history, levels), levels, keep)
    pooled = (F.col("level") == 4) | ((F.col("level") == 3) & (F.col("store_nbr") == target.store_nbr))
    unaffected = before.where(~pooled).select("id", "sales")
    after = means.baseline_forecast(changed, requests.join(unaffected.select("id"), "id"))
    assert unaffected.count() > 0
    assert max_gap(unaffected, after) < 1e-9


def test_results_do_not_depend_on_partitioning(tables):
    history, requests = tables
    a = means.hierarchical_forecast(history, requests)
    b = means.hierarchical_forecast(history.repartition(13, "family"), requests.repartition(3))
    assert max_gap(a, b) < 1e-9


def test_each_backtest_origin_learns_from_all_rows_before_it(spark):
    day = lambda d: dt.date(2017, 1, d)
    rows = [(1, day(1), 1, "A", 2.0, 0), (2, day(3), 1, "A", 4.0, 0), (3, day(5), 1, "A", 9.0, 0), (4, day(5), 1, "A", None, 0)]
    got = evaluate.backtest(spark.createDataFrame(rows, schemas.DAILY_SALES), [("store_nbr",)], [day(5), day(2), day(9)], horizon_days=4)
    off = lambda actual, forecast: math.log((1 + actual) / (1 + forecast))
    want = {day(2): (2, math.sqrt((off(4, 2) ** 2 + off(9, 2) ** 2) / 2)), day(5): (1, abs(off(9, 3))), day(9): (0, None)}
    assert {r["origin"]: (r["rows"], r["rmsle"] and pytest.approx(r["rmsle"])) for r in got.collect()} == want
