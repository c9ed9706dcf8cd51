"""Report scenarios on made-up histories, approximate statistics within their bounds, and the price model."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarifa import schemas
from tarifa.operators import regression as R
from tarifa.operators import reports as RP
from tarifa.operators import sketches as S
from tarifa.sources.tables import FareLake

T = dt.datetime(2020, 1, 1)


def history(spark, rows):
    """Stored rows from (departure, arrival, departure_time, airline, price) tuples."""
    full = [
        (d, a, dt.date(2019, 10, 18), dt.date(2019, 10, 25), 7, t, "10:00:00", al, "0", p, T) for d, a, t, al, p in rows
    ]
    return spark.createDataFrame(full, schemas.STORED_SCHEMA)


def test_hour_statistics(spark):
    h = history(spark, [("A", "B", "06:15:00", "X", p) for p in (10, 20, 30, 100, None)])
    row = RP.price_stats_by_hour(h).first()
    assert (row.departure_hour, row["count"], row.mean, row["min"], row["max"]) == (6, 4, 40.0, 10.0, 100.0)
    assert row.std == pytest.approx(40.824829, abs=1e-6)
    assert (row.p25, row.p50, row.p75) == (17.5, 25.0, 47.5)


def test_single_price_hour(spark):
    row = RP.price_stats_by_hour(history(spark, [("A", "B", "07:00:00", "X", 55)])).first()
    assert row.std is None and (row.p25, row.p50, row.p75) == (55.0, 55.0, 55.0)


def test_all_null_group_is_kept_and_ranked_last(spark):
    h = history(spark, [("A", "B", "07:00:00", "X", 50), ("A", "B", "07:00:00", "Y", None), ("A", "B", "07:00:00", "Z", 80)])
    ranked = RP.rank_airlines_by_price(h).collect()
    assert [(r.airline, r.price, r.price_rank) for r in ranked] == [("Z", 80.0, 1), ("X", 50.0, 2), ("Y", None, 3)]


def test_null_key_left_out_of_that_report_only(spark):
    h = history(spark, [(None, "B", "07:00:00", "X", 50), ("A", "B", "07:00:00", "X", 70)])
    assert RP.avg_price_by_route(h).count() == 1
    assert RP.avg_price_by_route_airline(h).count() == 1
    assert RP.avg_price_by_airline(h).first().price == 60.0


def test_matrix_has_null_diagonal_and_no_empty_column(spark):
    h = history(spark, [("A", "B", "07:00:00", "X", 50), ("B", "A", "07:00:00", "X", 70), ("A", "C", "07:00:00", "X", None)])
    m = {r.departure_city: r.asDict() for r in RP.route_price_matrix(h).collect()}
    assert set(m) == {"A", "B"}
    assert set(m["A"]) == {"departure_city", "A", "B"}
    assert m["A"]["A"] is None and m["A"]["B"] == 50.0 and m["B"]["A"] == 70.0


def test_comparison_counts_only_selected_airlines(spark):
    h = history(
        spark,
        [
            ("A", "B", "07:00:00", "Lufthansa", 50),
            ("A", "B", "07:00:00", "Eurowings", 60),
            ("C", "D", "07:00:00", "Lufthansa", 50),
            ("C", "D", "07:00:00", "SAS", None),
            ("E", "F", "07:00:00", "easyJet", 40),
            ("E", "F", "07:00:00", "EasyJet", 40),
        ],
    )
    out = RP.compare_airlines(h, ["SAS", "Lufthansa", "easyJet"]).collect()
    assert sorted((r.route, r.airline, r.price) for r in out) == [("C - D", "Lufthansa", 50.0), ("C - D", "SAS", None)]


def test_comparison_takes_first_routes_by_code_point(spark):
    cities = ["Düsseldorf", "Dresden", "Bonn", "Aachen", "Zell"]
    rows = []
    for c in cities:
        rows += [(c, "X", "07:00:00", "SAS", 10), (c, "X", "07:00:00", "KLM", 20)]
    out = RP.compare_airlines(history(spark, rows), ["SAS", "KLM"], n=3)
    assert sorted({r.route for r in out.collect()}) == ["Aachen - X", "Bonn - X", "Dresden - X"]


def _acceptable(values, p, v, n):
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n


def test_approximate_quartiles_are_acceptable(spark, sf001):
    h = FareLake(spark, sf001).fare_history
    prices = {}
    for r in h.filter(F.col("price").isNotNull() & F.col("departure_city").isNotNull() & F.col("arrival_city").isNotNull()).collect():
        prices.setdefault((r.departure_city, r.arrival_city), []).append(float(r.price))
    out = S.approx_price_quartiles_by_route(h).collect()
    assert len(out) == len(prices)
    for r in out:
        vals = prices[(r.departure_city, r.arrival_city)]
        assert r.n == len(vals)
        for p, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _acceptable(vals, p, v, len(vals))


def test_distinct_flights_within_five_percent(spark, sf001):
    h = FareLake(spark, sf001).fare_history
    routed = h.filter(F.col("departure_city").isNotNull() & F.col("arrival_city").isNotNull())
    exact = {
        (r.departure_city, r.arrival_city): r.n
        for r in routed.filter(F.col("airline").isNotNull() & F.col("departure_date").isNotNull() & F.col("departure_time").isNotNull())
        .groupBy("departure_city", "arrival_city")
        .agg(F.count_distinct("airline", "departure_date", "departure_time").alias("n"))
        .collect()
    }
    out = S.approx_distinct_flights_per_route(h).collect()
    assert {(r.departure_city, r.arrival_city) for r in out} == set(exact)
    for r in out:
        assert abs(r.flights_estimate - exact[(r.departure_city, r.arrival_city)]) <= 0.05 * exact[(r.departure_city, r.arrival_city)]


def test_frequent_routes_bounds(spark, odd):
    raw = FareLake(spark, odd).raw_fare_rows
    routed = raw.filter(F.col("departure_city").isNotNull() & F.col("arrival_city").isNotNull())
    n = routed.count()
    counts = {(r.departure_city, r.arrival_city): r["count"] for r in routed.groupBy("departure_city", "arrival_city").count().collect()}
    got = {(r.departure_city, r.arrival_city): r.estimated_rows for r in S.frequent_routes(raw).collect()}
    for route, c in counts.items():
        if c >= 0.05 * n:
            assert route in got
        if c < 0.04 * n:
            assert route not in got
    for route, est in got.items():
        assert abs(est - counts[route]) <= 0.005 * n


def test_regression_matches_least_squares(spark, sf0001):
    h = FareLake(spark, sf0001).fare_history
    train = R.training_rows(h).select("x_lead_days", "x_stops", "x_departure_hour", "price").collect()
    x = np.array([[1.0, r.x_lead_days, r.x_stops, r.x_departure_hour] for r in train])
    y = np.array([float(r.price) for r in train])
    want = np.linalg.lstsq(x, y, rcond=None)[0]
    got = R.fit_price_regression(h)
    assert np.allclose(got, want, rtol=1e-6, atol=1e-6)
    scored = R.predict_fare_prices(h, got)
    assert scored.count() == len(train)
    resid = scored.select(F.sum("residual")).first()[0]
    assert abs(resid) < 1e-6 * len(train) * 100


def test_collinear_features_fail(spark):
    rows = [("A", "B", dt.date(2019, 10, 18), dt.date(2019, 10, 25), 7, "07:00:00", "08:00:00", "X", "1", p, T) for p in (10, 20, 30)]
    with pytest.raises(R.CollinearFeaturesError):
        R.fit_price_regression(spark.createDataFrame(rows, schemas.STORED_SCHEMA))


def test_matrix_cells_are_route_means(spark, sf0001):
    h = FareLake(spark, sf0001).fare_history
    means = {(r.departure_city, r.arrival_city): r.price for r in RP.avg_price_by_route(h).collect() if r.price is not None}
    matrix = RP.route_price_matrix(h).collect()
    cells = {}
    for row in matrix:
        d = row.asDict()
        dep = d.pop("departure_city")
        for arr, v in d.items():
            if v is not None:
                cells[(dep, arr)] = v
    assert cells == pytest.approx(means)


def test_preview_rows_come_from_the_table(spark, odd):
    from conftest import rows_of_spark
    from tarifa.plans import jobs

    table = rows_of_spark(FareLake(spark, odd).fare_history)
    preview = rows_of_spark(jobs.fare_table_preview_job(spark, odd))
    assert sum(preview.values()) == 2
    assert not (preview - table)


def test_approximate_hour_statistics(spark, sf001):
    h = FareLake(spark, sf001).fare_history
    exact = {r.departure_hour: r for r in RP.price_stats_by_hour(h).collect()}
    prices = {}
    for r in RP.hours_of(h).filter(F.col("price").isNotNull()).collect():
        prices.setdefault(r.departure_hour, []).append(float(r.price))
    for r in S.approx_hour_price_stats(h).collect():
        e, vals = exact[r.departure_hour], prices[r.departure_hour]
        assert (r["count"], r["min"], r["max"]) == (e["count"], e["min"], e["max"])
        assert r.mean == pytest.approx(e.mean)
        for p, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _acceptable(vals, p, v, len(vals))


def test_latest_price_packing_handles_extremes(spark):
    from tarifa.operators.flights import latest_price_per_flight

    def row(scrape, price):
        return ("A", "B", scrape, dt.date(2019, 10, 25), 7, "07:00:00", "08:00:00", "X", "0", price, T)

    rows = [
        row(dt.date(1969, 12, 30), 5),
        row(dt.date(1969, 12, 31), -40),
        row(dt.date(1969, 12, 31), 2147483647),
        row(dt.date(1969, 12, 31), -2147483648),
    ]
    out = latest_price_per_flight(spark.createDataFrame(rows, schemas.STORED_SCHEMA)).first()
    assert (out.latest_scrape_date, out.price, out.observations) == (dt.date(1969, 12, 31), -2147483648, 4)
