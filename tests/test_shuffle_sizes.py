"""The history is shuffled once where one key suffices, in narrow rows, and costly inputs are worked out once."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfcast import schemas
from shelfcast.operators import enrich, profile

D = dt.date


@pytest.fixture()
def sales(spark):
    days = [D(2017, 1, 1) + dt.timedelta(days=n) for n in range(40)]
    rows = [(n, day, 1 + n % 2, "A", float(n), 0) for n, day in enumerate(days)]
    rows += [rows[-1]] * 20 + [(100, days[-1], 2, "A", 7.0, 1)]
    return spark.createDataFrame(rows, schemas.DAILY_SALES)


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def _shuffles(frame) -> int:
    return _plan(frame).count("Exchange hashpartitioning")


@pytest.fixture()
def long_history(spark):
    """Series 1 sells daily, series 2 every 40 days and series 3 only ten times, long before 2016."""
    days = [D(2013, 1, 1) + dt.timedelta(days=n) for n in range(1200)]
    rows = [(n, day, 1, "A", float(n), 0) for n, day in enumerate(days)]
    rows += [(2000 + n, day, 2, "A", float(n), 0) for n, day in enumerate(days[::40])]
    rows += [(3000 + n, day, 3, "A", float(n), 0) for n, day in enumerate(days[:10])]
    return spark.createDataFrame([*rows, (4000, D(2016, 2, 1), 3, "A", 5.0, 0)], schemas.DAILY_SALES)


def test_repeated_keys_take_one_shuffle(sales):
    repeated = profile.duplicate_keys(sales)
    assert _shuffles(repeated) == 1
    assert [tuple(r) for r in repeated.collect()] == [(D(2017, 2, 9), 2, "A", 22, 2, 2, 7.0)]
