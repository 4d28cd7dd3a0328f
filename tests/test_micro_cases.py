"""Hand-worked cases for the operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from shelfcast import schemas
from shelfcast.operators import demand, enrich, evaluate, events, means, quantiles, selection, smoothing
from shelfcast.operators import profile as prof

D = dt.date

# Training rows whose mean chains resolve at every level; the overall mean is 20.
TRAIN = [
    (1, D(2017, 7, 3), 1, "A", 10.0, 0),
    (2, D(2017, 7, 10), 1, "A", 20.0, 0),
    (3, D(2017, 7, 17), 1, "A", 60.0, 2),
    (4, D(2017, 7, 4), 1, "A", 2.0, 0),
    (5, D(2017, 7, 3), 2, "B", 8.0, 0),
    (6, D(2017, 7, 5), 2, "A", 50.0, 0),
    (7, D(2017, 7, 6), 3, "C", -10.0, 0),
]

# Requests with the expected baseline forecast, hierarchical forecast and level.
REQUESTS = [
    (101, D(2017, 8, 21), 1, "A", 0, 23.0, 15.0, 1),
    (102, D(2017, 8, 21), 1, "A", 1, 23.0, 30.0, 2),
    (103, D(2017, 8, 25), 1, "A", 0, 23.0, 23.0, 3),
    (104, D(2017, 8, 23), 9, "A", 0, 28.4, 50.0, 4),
    (105, D(2017, 8, 21), 2, "Z", 0, 29.0, 24.5, 5),
    (106, D(2017, 8, 27), 9, "Z", 0, 20.0, 20.0, 6),
    (107, D(2017, 8, 24), 3, "C", 0, 0.0, 0.0, 1),
]


@pytest.fixture()
def train(spark):
    return spark.createDataFrame(TRAIN, schemas.DAILY_SALES)


@pytest.fixture()
def requests(spark):
    return spark.createDataFrame([r[:5] for r in REQUESTS], schemas.FORECAST_REQUESTS)


def by_id(frame, col):
    return {r["id"]: r[col] for r in frame.collect()}


def test_baseline_chain(train, requests):
    got = by_id(means.baseline_forecast(train, requests), "sales")
    for r in REQUESTS:
        assert got[r[0]] == pytest.approx(r[5])


def test_hierarchical_chain_and_levels(train, requests):
    out = means.hierarchical_forecast_levels(train, requests)
    sales, levels = by_id(out, "sales"), by_id(out, "level")
    for r in REQUESTS:
        assert sales[r[0]] == pytest.approx(r[6])
        assert levels[r[0]] == r[7]
    counts = {r["level"]: r["rows"] for r in means.level_counts(out).collect()}
    assert counts == {1: 2, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1}


def test_null_promotion_skips_first_level_and_all_null_group_falls_through(spark, train):
    rows = TRAIN + [(8, D(2017, 7, 24), 4, "D", None, 0)]
    history = spark.createDataFrame(rows, schemas.DAILY_SALES)
    reqs = spark.createDataFrame(
        [(1, D(2017, 8, 21), 1, "A", None), (2, D(2017, 8, 21), 4, "D", 0)], schemas.FORECAST_REQUESTS
    )
    out = means.hierarchical_forecast_levels(history, reqs)
    assert by_id(out, "level") == {1: 2, 2: 5}
    assert by_id(out, "sales")[2] == pytest.approx(24.5)


def test_forecast_never_drops_rows_when_history_is_all_null(spark, requests):
    empty = spark.createDataFrame([(1, D(2017, 7, 3), 1, "A", None, 0)], schemas.DAILY_SALES)
    out = means.hierarchical_forecast_levels(empty, requests)
    assert out.count() == len(REQUESTS)
    assert all(r["level"] is None for r in out.collect())


def test_calendar_of_new_year_2017(spark):
    frame = spark.createDataFrame([(D(2017, 1, 1),)], "date date")
    row = enrich.add_calendar_features(frame).first()
    assert (row.year, row.dayofweek, row.weekofyear, row.weekend) == (2017, 6, 52, 1)


def test_holiday_calendar_keeps_only_untransferred_days(spark):
    rows = [
        (D(2017, 1, 2), "Holiday", "National", "X", "a", False),
        (D(2017, 1, 2), "Event", "Local", "Y", "b", False),
        (D(2017, 1, 3), "Holiday", "National", "X", "c", True),
        (D(2017, 1, 4), "Holiday", "National", "X", "d", None),
    ]
    cal = enrich.holiday_calendar(spark.createDataFrame(rows, schemas.HOLIDAY_EVENTS))
    assert [(r.date, r.is_holiday) for r in cal.collect()] == [(D(2017, 1, 2), 1)]


def test_holdout_split_edges(spark):
    frame = spark.createDataFrame(
        [(1, D(2017, 7, 31)), (2, D(2017, 8, 1)), (3, None)], "id bigint, date date"
    )
    labels = {r.id: r.split for r in evaluate.split_labels(frame).collect()}
    assert labels == {1: "train", 2: "valid"}


@pytest.fixture()
def oil(spark):
    rows = [(D(2017, 8, 3), None), (D(2017, 8, 4), 50.0), (D(2017, 8, 7), None), (D(2017, 8, 8), 52.0)]
    return spark.createDataFrame(rows, schemas.OIL_PRICES)


def test_fill_oil(oil):
    got = [r.dcoilwtico for r in enrich.fill_oil(oil).orderBy("date").collect()]
    assert got == [50.0, 50.0, 50.0, 52.0]


@pytest.mark.parametrize(
    "days, expected",
    [((4, 5, 8), [50.0, 50.0, 52.0]), ((5, 6, 8), [52.0, 52.0, 52.0])],
)
def test_frame_oil_is_not_an_as_of_join(spark, oil, days, expected):
    frame = spark.createDataFrame([(D(2017, 8, d),) for d in days], "date date")
    got = [r.dcoilwtico for r in enrich.frame_oil(frame, oil).orderBy("date").collect()]
    assert got == expected


def test_rmsle_floors_both_sides(spark):
    rows = [(0.0, 0.0), (math.e - 1, 0.0), (-5.0, -1.0), (None, 3.0)]
    scored = spark.createDataFrame(rows, "actual double, forecast double")
    row = evaluate.rmsle_summary(scored).first()
    assert row.rows == 3 and row.rmsle == pytest.approx(math.sqrt(1 / 3))


def test_sales_by_weekday_always_seven_rows(train):
    got = [r.mean_sales for r in prof.sales_by_weekday(train).orderBy("dayofweek").collect()]
    assert got[:4] == pytest.approx([24.5, 2.0, 50.0, -10.0])
    assert got[4:] == [None, None, None]


def test_forecast_order_matches_a_global_sort(spark):
    rows = [(i, D(2017, 8, 16 + i % 3), i % 4, ["b", "a", "B", "é"][i % 4 - 1], 0) for i in range(40)]
    frame = spark.createDataFrame(rows, schemas.FORECAST_REQUESTS)
    got = {r.id: r.position for r in prof.forecast_order(frame).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[2], r[3].encode("utf-8"), r[0]))
    assert got == {r[0]: i for i, r in enumerate(ordered, start=1)}


def _brute_force_lags(rows):
    """Lags and rolling mean by walking each series in (date, id) order in plain Python."""
    out = {}
    by_series = {}
    for r in sorted(rows, key=lambda r: (r[2], r[3], r[1], r[0])):
        by_series.setdefault((r[2], r[3]), []).append(r)
    for seq in by_series.values():
        for i, r in enumerate(seq):
            prev = [x[4] for x in seq[max(0, i - 7):i]]
            lag = {k: (seq[i - k][4] if i >= k else None) for k in (1, 7, 14)}
            roll = sum(prev) / 7 if len(prev) == 7 and None not in prev else None
            out.setdefault(r[0], []).append((lag[1], lag[7], lag[14], roll))
    return {k: sorted(v, key=str) for k, v in out.items()}


def test_ordered_positions_match_a_sort_per_group(spark):
    from shelfcast.operators.ranking import ordered_positions

    rows = [(i, ["x", "y", "z"][i % 3], ["b", "a", "é", "B", None][i % 5], i * 7 % 11) for i in range(300)]
    frame = spark.createDataFrame(rows, "id int, g string, v string, w int")
    got = {r.id: r.position for r in ordered_positions(frame, ("v", "w", "id"), ("g",), partitions=7).collect()}
    for g in ("x", "y", "z"):
        members = [r for r in rows if r[1] == g]
        members.sort(key=lambda r: (r[2] is not None, (r[2] or "").encode("utf-8"), r[3], r[0]))
        assert [got[r[0]] for r in members] == list(range(1, len(members) + 1))


def test_promotion_group_with_only_null_sales_falls_to_weekday_mean(spark):
    rows = TRAIN + [(9, D(2017, 7, 24), 1, "A", None, 5), (10, D(2017, 7, 31), 1, "A", None, 5)]
    history = spark.createDataFrame(rows, schemas.DAILY_SALES)
    reqs = spark.createDataFrame(
        [(1, D(2017, 8, 21), 1, "A", 5), (2, D(2017, 8, 22), 1, "A", 0), (3, D(2017, 8, 26), 1, "A", 0)],
        schemas.FORECAST_REQUESTS,
    )
    out = means.hierarchical_forecast_levels(history, reqs)
    assert by_id(out, "level") == {1: 2, 2: 1, 3: 3}
    assert by_id(out, "sales") == {1: pytest.approx(30.0), 2: pytest.approx(2.0), 3: pytest.approx(23.0)}


def test_weight_zero_is_the_hierarchical_forecast_and_weights_lean_on_coarser_means(train, requests):
    got = {r["id"]: r["forecasts"] for r in smoothing.smoothed_forecasts(train, requests, [0.0, 1.0]).collect()}
    for r in REQUESTS:
        assert got[r[0]][0] == pytest.approx(r[6])
    # From the overall mean 20 over Monday (98 in 4 rows), A on Monday (90 in 3), store 1's A (92 in 4),
    # that on Monday (90 in 3), to no promotion (30 in 2).
    v = 20.0
    for s, n in ((98, 4), (90, 3), (92, 4), (90, 3), (30, 2)):
        v = (s + v) / (n + 1)
    assert got[101][1] == pytest.approx(v)


def test_best_weight_takes_the_smallest_of_equal_scores(spark):
    assert smoothing.best_weight({0.0: 0.5, 1.0: 0.4 + 5e-10, 3.0: 0.4, 10.0: 0.6}) == 1.0
    assert smoothing.best_weight({0.0: None, 1.0: None}) == 0.0
    # Store 1 sold 0 once, all others 9: leaning on the others is right for its next sale of 9.
    days = [(i, D(2017, 7, 3), i, "A", 0.0 if i == 1 else 9.0, 0) for i in range(1, 30)] + [(99, D(2017, 8, 7), 1, "A", 9.0, 0)]
    scores = smoothing.score_weights(spark.createDataFrame(days, schemas.DAILY_SALES))
    assert smoothing.best_weight(scores) == 100.0 and scores[0.0] == pytest.approx(math.log(10))


def test_exact_quantiles_of_groups(spark):
    rows = [("a", float(v)) for v in (5, 1, 4, 2)] + [("b", 7.0), ("c", None)] + [("d", float(i % 100)) for i in range(5000)]
    frame = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r.g: (r.q0, r.q1) for r in quantiles.group_quantiles(frame, "v", (0.1, 0.5), ("g",)).collect()}
    assert got == {"a": pytest.approx((1.3, 3.0)), "b": (7.0, 7.0), "d": pytest.approx((9.9, 49.5))}


def test_intervals_of_a_family_without_errors_take_all_errors(spark):
    past = spark.createDataFrame([("a", 1.0, 0.0), ("a", 3.0, 0.0), ("a", None, 0.0)], "family string, actual double, forecast double")
    forecast = spark.createDataFrame([(1, "a", 0.0), (2, "new", 1.0)], "id long, family string, sales double")
    got = {r.id: (r.low, r.high) for r in quantiles.forecast_intervals(forecast, past).collect()}
    step = math.log(2)
    assert got[1] == pytest.approx((math.exp(1.1 * step) - 1, math.exp(1.9 * step) - 1))
    assert got[2] == pytest.approx((2 * math.exp(1.1 * step) - 1, 2 * math.exp(1.9 * step) - 1))
    assert [r.low for r in quantiles.forecast_intervals(forecast, past.limit(0)).collect()] == [None, None]


def test_events_count_once_where_they_apply(spark):
    monday = [D(2017, 1, 2), D(2017, 1, 9), D(2017, 1, 16), D(2017, 1, 23)]
    sales = [(i, d, store, "A", 10.0 * (i + 1), 0) for store in (1, 2, 9) for i, d in enumerate(monday)]
    stores = [(1, " Quito", "Pichincha", "A", 1), (2, None, "GUAYAS ", "A", 1)]
    holidays = [
        (monday[0], "Holiday", "National", "Ecuador", "x", False), (monday[0], "Holiday", "National", "Ecuador", "y", False),
        (monday[1], "Event", "Local", "quito", "x", False), (monday[2], "Holiday", "Regional", "Guayas", "x", False),
        (monday[3], "Event", "National", "Ecuador", "x", True), (monday[3], "Event", "National", "Ecuador", "x", None),
    ]
    effects = events.holiday_effects(
        spark.createDataFrame(sales, schemas.DAILY_SALES), spark.createDataFrame(stores, schemas.STORE_MASTER),
        spark.createDataFrame(holidays, schemas.HOLIDAY_EVENTS),
    )
    # Ordinary Mondays: store 1 sold 30 and 40, store 2 20 and 40, the unknown store 20, 30 and 40.
    got = {(r.type, r.locale): (r.rows, r.mean_sales, r.mean_expected) for r in effects.collect()}
    assert got == {
        ("Holiday", "National"): (3, 10.0, pytest.approx(95 / 3)), ("Event", "Local"): (1, 20.0, 35.0), ("Holiday", "Regional"): (1, 30.0, 30.0),
    }


def test_equally_good_models_and_families_without_scores_take_the_first(spark):
    scores = spark.createDataFrame(
        [("a", 4, [4.0, 1.0, 1.0]), ("b", 1, [2.0, 2.0, 2.0]), ("c", 1, [3.0, 2.0, 0.5])], "family string, rows long, errors array<double>"
    )
    chosen = selection.choose_by_family(scores)
    assert {r.family: (r.model, r.error) for r in chosen.collect()} == {"a": ("baseline_mean", 1.0), "b": ("hier_mean", 2.0), "c": ("recursive_mean", 0.5)}
    history = spark.createDataFrame([(1, D(2017, 7, 3), 1, "c", 6.0, 0), (2, D(2017, 7, 4), 1, "c", 2.0, 0)], schemas.DAILY_SALES)
    requests = spark.createDataFrame([(10, D(2017, 8, 1), 1, "c", 0), (11, D(2017, 8, 7), 1, "new", 0)], schemas.FORECAST_REQUESTS)
    got = {tuple(r) for r in selection.forecast_by_choice(history, requests, chosen).collect()}
    assert got == {(10, "c", "recursive_mean", 4.0), (11, "new", "hier_mean", 6.0)}


def test_plan_compares_matched_rows_only(spark):
    day, before = D(2017, 8, 16), D(2016, 8, 17)
    forecast = [(day, 1, "A", 30.0), (day, 1, "B", 8.0), (day, 2, "A", 12.0), (day, 9, "A", 1.0)]
    sales = [(1, before, 1, "A", 99.0, 0), (5, before, 1, "A", 20.0, 0), (5, before, 1, "A", 20.0, 0), (6, before, 2, "A", 4.0, 0),
             (7, before, 1, "B", None, 0), (8, D(2016, 8, 16), 9, "A", 7.0, 0)]
    stores = [(1, "x", "North", "A", 1), (2, "y", "South", "A", 1)]
    plan = demand.demand_plan(
        spark.createDataFrame(forecast, "date date, store_nbr int, family string, sales double"),
        spark.createDataFrame(sales, schemas.DAILY_SALES), spark.createDataFrame(stores, schemas.STORE_MASTER),
    )
    got = {(r.level, r.state, r.family): tuple(r)[3:] for r in plan.collect()}
    assert got == {
        ("total", None, None): (4, 51.0, 2, 24.0, 0.75), ("state", "North", None): (2, 38.0, 1, 20.0, 0.5),
        ("state", "South", None): (1, 12.0, 1, 4.0, 2.0), ("state", None, None): (1, 1.0, 0, None, None),
        ("family", None, "A"): (3, 43.0, 2, 24.0, 0.75), ("family", None, "B"): (1, 8.0, 0, None, None),
        ("state_family", "North", "A"): (1, 30.0, 1, 20.0, 0.5), ("state_family", "North", "B"): (1, 8.0, 0, None, None),
        ("state_family", "South", "A"): (1, 12.0, 1, 4.0, 2.0), ("state_family", None, "A"): (1, 1.0, 0, None, None),
    }


def test_oil_price_changes_against_sales_changes(spark):
    first, prices = D(2016, 1, 4), (40.0, 41.0, 42.0)
    sales, oil = [], []
    for i, price in enumerate(prices):
        early, late = first + dt.timedelta(days=i), first + dt.timedelta(days=364 + i)
        oil += [(early, 30.0), (late, price)]
        # Family A's log sales rise by a tenth of the price's rise; B's don't change; C lacks the earlier year.
        sales += [(10 * i, early, 1, "A", math.expm1(1), 0), (10 * i + 1, late, 1, "A", math.expm1(1 + (price - 30) / 10), 0),
                  (10 * i + 2, early, 1, "B", -3.0, 0), (10 * i + 3, late, 1, "B", 0.0, 0), (10 * i + 4, late, 1, "C", 5.0, 0)]
    got = demand.oil_effects(spark.createDataFrame(sales + sales[:2], schemas.DAILY_SALES), spark.createDataFrame(oil, schemas.OIL_PRICES))
    assert {r.family: tuple(r)[1:] for r in got.collect()} == {"A": (3, pytest.approx(1.0), pytest.approx(0.1)), "B": (3, None, 0.0)}
