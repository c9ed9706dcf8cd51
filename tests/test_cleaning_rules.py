"""Edge cases of each cleaning rule, one made-up value at a time inside an otherwise valid row."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarifa import schemas
from tarifa.operators.cleaning import clean_fares, type_as_stored

BASE = {
    "departure_city": "Berlin",
    "arrival_city": "Dresden",
    "scrape_date": "18.10.2019",
    "departure_date": "25.10.2019",
    "departure_date_distance": "1 week",
    "departure_time": "6:30pm",
    "arrival_time": "19:40 Uhr",
    "airline": "Lufthansa",
    "stops": "1 stop",
    "price": "129.00",
}


def _rows(spark, field, values):
    rows = []
    for v in values:
        r = dict(BASE)
        r[field] = v
        rows.append(tuple(r[c] for c in schemas.RAW_COLUMNS))
    return spark.createDataFrame(rows, schemas.RAW_SCHEMA)


def _clean_one(spark, field, value, column, **options):
    out = clean_fares(_rows(spark, field, [value]), **options).collect()
    return out[0][column] if out else "dropped"


@pytest.mark.parametrize(
    "value, expected",
    [
        ("25.10.2019", dt.date(2019, 10, 25)),
        ("01.02.2020", dt.date(2020, 2, 1)),
        ("5.1.2020", dt.date(2020, 1, 5)),
        (" 5.1.2020 ", dt.date(2020, 1, 5)),
        ("29.02.2020", dt.date(2020, 2, 29)),
        ("31.02.2020", None),
        ("31.11.2019", None),
        ("2019-12-01", None),
        ("", dt.date(1900, 1, 1)),
        (None, None),
    ],
)
def test_dates(spark, value, expected):
    assert _clean_one(spark, "scrape_date", value, "scrape_date") == expected


@pytest.mark.parametrize(
    "value, expected",
    [
        ("1 week", 7),
        ("2weeks", 14),
        ("1 month", 30),
        ("12 months", 360),
        ("2 Weeks", 14),
        ("3 days", 0),
        ("1.5 weeks", 0),
        (" 1 week", 0),
        ("week", 0),
        ("14", "dropped"),
        ("", "dropped"),
        (None, "dropped"),
    ],
)
def test_lead_time(spark, value, expected):
    assert _clean_one(spark, "departure_date_distance", value, "departure_date_distance") == expected


@pytest.mark.parametrize(
    "value, expected",
    [("direct", 0), ("(1 Stopp)", 1), ("10 stops", 1), ("", 0), (None, "dropped")],
)
def test_stops(spark, value, expected):
    assert _clean_one(spark, "stops", value, "stops") == expected


@pytest.mark.parametrize(
    "value, expected",
    [
        ("129.00", 129.0),
        (" 99.9 ", 99.9),
        ("1e2", 100.0),
        ("1,234.00", None),
        ("89,50", None),
        ("€99", None),
        ("NaN", None),
        ("12f", None),
        ("0x1p3", None),
        ("1e999", None),
        ("", 0.0),
        ("auf Anfrage", None),
        (None, None),
    ],
)
def test_price(spark, value, expected):
    assert _clean_one(spark, "price", value, "price") == expected


@pytest.mark.parametrize(
    "value, expected, corrected",
    [
        ("6:30am", "06:30", "06:30"),
        ("6:30pm", "18:30", "18:30"),
        ("11:59 PM", "23:59", "23:59"),
        ("12:15pm", "12:15", "12:15"),
        ("12:15am", "12:15", "00:15"),
        ("18:05 Uhr", "18:05", "18:05"),
        ("00:10 Uhr", "00:10", "00:10"),
        ("6:30pm ", "06:30", "06:30"),
        ("13:00pm", "01:00", "01:00"),
        ("06:30:45", "06:30", "06:30"),
        ("6pm", None, None),
        ("25:00", None, None),
        ("n/a", "n/a", "n/a"),
        (None, None, None),
    ],
)
def test_departure_clock(spark, value, expected, corrected):
    assert _clean_one(spark, "departure_time", value, "cleaned_departure_time") == expected
    got = _clean_one(spark, "departure_time", value, "cleaned_departure_time", fix_midnight=True, arrival_fallback=False)
    assert got == corrected


def test_arrival_fallback_takes_raw_departure(spark):
    rows = []
    for dep, arr in [("6:30pm", None), ("6:30pm", "n/a"), ("12:15am", None), (None, None), ("6:30pm", "7:45pm")]:
        r = dict(BASE, departure_time=dep, arrival_time=arr)
        rows.append(tuple(r[c] for c in schemas.RAW_COLUMNS))
    raw = spark.createDataFrame(rows, schemas.RAW_SCHEMA)
    got = [r.cleaned_arrival_time for r in clean_fares(raw).collect()]
    assert got == ["6:30pm", "6:30pm", "12:15am", None, "19:45"]
    corrected = [r.cleaned_arrival_time for r in clean_fares(raw, fix_midnight=True, arrival_fallback=False).collect()]
    assert corrected == [None, None, None, None, "19:45"]


@pytest.mark.parametrize(
    "cleaned, stored",
    [
        ("18:30", "18:30:00"),
        ("6:30pm", "18:30:00"),
        ("6:30 PM", "18:30:00"),
        ("12:15am", "00:15:00"),
        ("12:15pm", "12:15:00"),
        ("06:30:45", "06:30:45"),
        ("18:05 Uhr", None),
        ("13:00pm", None),
        ("n/a", None),
        (None, None),
    ],
)
def test_stored_clock(spark, cleaned, stored):
    clean = spark.createDataFrame(
        [("A", "B", None, None, 7, cleaned, cleaned, "X", 1, 99.5)], schemas.CLEAN_SCHEMA
    )
    row = type_as_stored(clean).first()
    assert row.cleaned_departure_time == stored
    assert row.price == 99
    assert row.stops == "1"


def test_over_long_airline_is_rejected(spark):
    clean = spark.createDataFrame(
        [("A", "B", None, None, 7, "18:30", "19:30", "X" * 31, 1, 99.0), ("A", "B", None, None, 7, "18:30", "19:30", "X" * 30, 1, 99.0)],
        schemas.CLEAN_SCHEMA,
    )
    assert [r.rejected for r in type_as_stored(clean).collect()] == [True, False]


def test_corrected_cleaning_differs_only_in_clocks(spark, sf0001):
    from tarifa.sources.tables import FareLake

    raw = FareLake(spark, sf0001).raw_fare_rows
    base = clean_fares(raw)
    fixed = clean_fares(raw, fix_midnight=True, arrival_fallback=False)
    assert base.count() == fixed.count()
    others = [c for c in schemas.CLEAN_COLUMNS if not c.startswith("cleaned_")]
    assert base.select(*others).exceptAll(fixed.select(*others)).isEmpty()


def test_cleaning_is_independent_of_partitioning(spark, sf0001):
    from tarifa.sources.tables import FareLake

    raw = FareLake(spark, sf0001).raw_fare_rows
    one = clean_fares(raw.coalesce(1))
    many = clean_fares(raw.repartition(7))
    assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_price_column_is_finite(spark, odd):
    from tarifa.sources.tables import FareLake

    out = clean_fares(FareLake(spark, odd).raw_fare_rows)
    assert out.filter(F.isnan("price") | (F.abs("price") == float("inf"))).isEmpty()


@pytest.mark.parametrize(
    "field, value",
    [("scrape_date", "31.02.2020"), ("departure_date", "2019-12-01"), ("departure_time", "25:00"), ("arrival_time", "6pm")],
)
def test_strict_mode_fails_on_unreadable_text(spark, field, value):
    raw = _rows(spark, field, [value])
    assert clean_fares(raw).count() == 1
    with pytest.raises(Exception, match="unreadable"):
        clean_fares(raw, on_error="raise").collect()


def test_strict_mode_accepts_readable_and_empty_text(spark):
    raw = _rows(spark, "scrape_date", ["", None, "5.1.2020"])
    assert clean_fares(raw, on_error="raise").count() == 3
