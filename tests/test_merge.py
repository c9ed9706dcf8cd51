"""Loading the same made-up batch twice into an empty history, and the merge's failure rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarifa import schemas
from tarifa.operators.merge import AmbiguousMatchError, merge_batch, merge_batch_idempotent, merge_summary
from tarifa.plans.loading import empty_history

T1 = dt.datetime(2020, 1, 1)
T2 = dt.datetime(2020, 1, 2)


def clean_row(dep="6:30pm", arr="19:40", price=99.0, **over):
    row = {
        "departure_city": "Berlin",
        "arrival_city": "Dresden",
        "scrape_date": dt.date(2019, 10, 18),
        "departure_date": dt.date(2019, 10, 25),
        "departure_date_distance": 7,
        "cleaned_departure_time": dep,
        "cleaned_arrival_time": arr,
        "airline": "Lufthansa",
        "stops": 1,
        "price": price,
    }
    row.update(over)
    return tuple(row[c] for c in schemas.CLEAN_COLUMNS)


def twice(spark, rows, idempotent=False):
    merge = merge_batch_idempotent if idempotent else merge_batch
    batch = spark.createDataFrame(rows, schemas.CLEAN_SCHEMA)
    first = merge(empty_history(spark), batch, T1).checkpoint()
    second = merge(first, batch, T2).checkpoint()
    return first, second


def stamps(df):
    return sorted(r.last_update for r in df.collect())


def test_one_row_is_refreshed(spark):
    first, second = twice(spark, [clean_row()])
    assert first.count() == 1 and stamps(second) == [T2]


def test_copies_collapse_to_one(spark):
    first, second = twice(spark, [clean_row()] * 3)
    assert first.count() == 1 and stamps(second) == [T2]


def test_clock_spellings_of_one_time(spark):
    first, second = twice(spark, [clean_row(dep="18:30", arr="19:40"), clean_row(dep="18:30", arr="19:40")])
    assert first.count() == 1 and stamps(second) == [T2]


def test_two_prices_are_two_rows(spark):
    first, second = twice(spark, [clean_row(price=99.0), clean_row(price=105.0)])
    assert first.count() == 2 and stamps(second) == [T2, T2]


def test_null_price_is_inserted_again(spark):
    first, second = twice(spark, [clean_row(price=None), clean_row(price=None)])
    assert first.count() == 1 and stamps(second) == [T1, T2]


def test_fractional_price_never_matches(spark):
    first, second = twice(spark, [clean_row(price=99.5)])
    assert [r.price for r in first.collect()] == [99]
    assert stamps(second) == [T1, T2]


def test_two_fractions_truncating_to_one_price(spark):
    first, second = twice(spark, [clean_row(price=99.2), clean_row(price=99.7)])
    assert [r.price for r in first.collect()] == [99, 99]
    assert second.count() == 4


def test_whole_and_fractional_price(spark):
    first, second = twice(spark, [clean_row(price=99.0), clean_row(price=99.5)])
    assert first.count() == 2
    assert stamps(second) == [T2, T2, T2]


def test_two_source_rows_matching_one_history_row_fail(spark):
    # Same departure; one arrival fell back to the departure text, the other is its 24-hour form.
    rows = [clean_row(dep="18:30", arr="6:30pm"), clean_row(dep="18:30", arr="18:30")]
    batch = spark.createDataFrame(rows, schemas.CLEAN_SCHEMA)
    first = merge_batch(empty_history(spark), batch, T1).checkpoint()
    assert first.count() == 2
    with pytest.raises(AmbiguousMatchError):
        merge_batch(first, batch, T2)


def test_untouched_rows_keep_their_stamp(spark):
    old = spark.createDataFrame(
        [("Köln", "Hamburg", dt.date(2019, 10, 18), dt.date(2019, 10, 25), 7, "06:30:00", "07:40:00", "SAS", "0", 80, T1)],
        schemas.STORED_SCHEMA,
    )
    batch = spark.createDataFrame([clean_row()], schemas.CLEAN_SCHEMA)
    after = merge_batch(old, batch, T2)
    got = {r.departure_city: r.last_update for r in after.collect()}
    assert got == {"Köln": T1, "Berlin": T2}


@pytest.mark.parametrize(
    "rows",
    [
        [clean_row(price=None), clean_row(price=None)],
        [clean_row(price=99.5)],
        [clean_row(price=99.2), clean_row(price=99.7)],
        [clean_row(dep="18:30", arr="6:30pm"), clean_row(dep="18:30", arr="18:30")],
    ],
)
def test_idempotent_reload_adds_no_rows(spark, rows):
    first, second = twice(spark, rows, idempotent=True)
    assert first.count() == second.count()
    assert set(stamps(second)) == {T2}


def test_summary_counts_match_a_real_merge(spark):
    rows = [clean_row(price=99.0), clean_row(price=99.5), clean_row(price=None), clean_row(dep="7:00am")]
    batch = spark.createDataFrame(rows, schemas.CLEAN_SCHEMA)
    history = merge_batch(empty_history(spark), batch.limit(2), T1).checkpoint()
    summary = merge_summary(history, batch.withColumn("batch_id", F.lit(7))).first()
    after = merge_batch(history, batch, T2)
    refreshed = after.filter(F.col("last_update") == F.lit(T2)).count() - summary.inserted
    assert summary.source_rows == 4
    assert refreshed == summary.refreshed
    assert after.count() == history.count() + summary.inserted
    assert summary.ambiguous is False


def test_summary_deals_source_rows_by_key_once(spark):
    rows = [clean_row(price=99.0), clean_row(price=99.5), clean_row(price=float("nan")), clean_row(price=3e9)]
    batch = spark.createDataFrame(rows, schemas.CLEAN_SCHEMA)
    history = merge_batch(empty_history(spark), batch.limit(1), T1).checkpoint()
    summary = merge_summary(history, batch.withColumn("batch_id", F.lit(7)))
    assert [tuple(r) for r in summary.collect()] == [(7, 4, 1, 3, False)]
    plan = summary._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi, (m_" not in plan and plan.count("RepartitionByExpression") == 1


def test_duplicate_numbering_matches_a_window(spark, sf0001):
    from pyspark.sql import Window

    from tarifa.operators.cleaning import clean_fares
    from tarifa.operators.dedupe import number_duplicates
    from tarifa.sources.tables import FareLake

    clean = clean_fares(FareLake(spark, sf0001).raw_fare_rows).repartition(5)
    keys = list(schemas.CLEAN_COLUMNS)
    got = number_duplicates(clean, keys)
    w = Window.partitionBy(*keys).orderBy(F.col("scrape_date").desc_nulls_last())
    want = clean.withColumn("row_num", F.row_number().over(w))
    from conftest import rows_of_spark

    assert rows_of_spark(got) == rows_of_spark(want)
    hot = spark.createDataFrame([clean_row()] * 40 + [clean_row(price=None)] * 3, schemas.CLEAN_SCHEMA).repartition(6)
    numbered = number_duplicates(hot, ["departure_city", "price"])
    counts = {(r.price, r.row_num) for r in numbered.collect()}
    assert counts == {(99.0, n) for n in range(1, 41)} | {(None, n) for n in range(1, 4)}


def test_ambiguous_history_rows_are_found(spark):
    from tarifa.operators.merge import ambiguous_matches

    stored = merge_batch(empty_history(spark), spark.createDataFrame([clean_row(dep="18:30", arr="18:30")], schemas.CLEAN_SCHEMA), T1)
    stored = stored.unionByName(stored).checkpoint()
    # Made-up batch 9: one arrival fell back to the departure text, the other is the same clock.
    rows = [clean_row(dep="18:30", arr="6:30pm"), clean_row(dep="18:30", arr="18:30"), clean_row(dep="7:00am")]
    batch = spark.createDataFrame(rows, schemas.CLEAN_SCHEMA).withColumn("batch_id", F.lit(9))
    found = ambiguous_matches(stored, batch).collect()
    assert [(r.batch_id, r.arrival_time, r.source_matches) for r in found] == [(9, "18:30:00", 2)]
    summary = merge_summary(stored, batch).first()
    assert summary.ambiguous is True and summary.refreshed == 2 and summary.inserted == 1
