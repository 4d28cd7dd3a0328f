"""Hand-worked cases of forecasts for new stores and of the treatment of outliers.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.operators import evaluate, new_stores

MONDAY, TUESDAY = dt.date(2017, 7, 3), dt.date(2017, 7, 4)


def sales(spark, *rows):
    return spark.createDataFrame([(i, day, store, family, value, 0) for i, (day, store, family, value) in enumerate(rows)], schemas.DAILY_SALES)


def test_a_new_store_takes_the_sales_of_stores_like_it(spark):
    stores = spark.createDataFrame(
        [(1, "Quito", "A"), (2, "Loja", "A"), (3, "Loja", None), (8, " quito ", None), (9, None, "A")], "store_nbr long, city string, type string"
    ).withColumns({"state": F.lit(None).cast("string"), "cluster": F.lit(None).cast("int")})
    history = sales(spark, (MONDAY, 1, "EGGS", 10.0), (MONDAY, 2, "EGGS", 20.0), (MONDAY, 3, "EGGS", 60.0),
                    (TUESDAY, 1, "MEATS", 2.0), (MONDAY, 9, "EGGS", None))
    wanted = [(1, 8, "EGGS", MONDAY), (2, 9, "EGGS", MONDAY), (3, 8, "MEATS", MONDAY), (4, 8, "NEW", dt.date(2017, 7, 5)), (5, 1, "EGGS", MONDAY)]
    requests = spark.createDataFrame([(i, d, s, f, 0) for i, s, f, d in wanted], schemas.FORECAST_REQUESTS)
    forecast = lambda a: {r["id"]: r["sales"] for r in new_stores.new_store_forecast(history, requests, stores, a).collect()}
    # Store 1 has sales of its own.  Families or weekdays that no store like it has sold fall back to all stores.
    assert forecast("city") == {1: 10.0, 2: 30.0, 3: 30.0, 4: 23.0}
    assert forecast("type") == {1: 30.0, 2: 15.0, 3: 30.0, 4: 23.0}


def test_a_stores_own_sales_never_count_for_it(spark):
    stores = spark.createDataFrame([(1, "a"), (2, "a")], "store_nbr long, city string").withColumns(
        {c: F.lit(None).cast("string") for c in ("state", "type", "cluster")}
    )
    train = sales(spark, (MONDAY, 1, "EGGS", 10.0), (MONDAY, 2, "EGGS", 20.0), (TUESDAY, 2, "EGGS", 5.0))
    wanted = train.select("store_nbr", "family", (F.weekday("date")).alias("weekday"))
    got = new_stores.forecasts_from_others(train, stores, wanted).where("attribute = 'city'").collect()
    assert {(r["store_nbr"], r["weekday"]): r["forecast"] for r in got} == {(1, 0): 20.0, (2, 0): 10.0, (2, 1): 10.0}


def test_the_first_of_equally_good_candidates_is_taken():
    assert evaluate.first_best("abc", {"a": 2.0, "b": 1.0 + 1e-10, "c": 1.0}) == "b"
    assert evaluate.first_best("abc", {}) == "a"
