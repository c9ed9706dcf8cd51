"""Properties of deduplication and merging over generated batches (all values generated for the test)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import rows_of_spark
from tarifa import schemas
from tarifa.operators.dedupe import deduplicate_fares
from tarifa.operators.merge import AmbiguousMatchError, merge_batch, merge_batch_idempotent
from tarifa.plans.loading import empty_history

T1 = dt.datetime(2020, 1, 1)
T2 = dt.datetime(2020, 1, 2)

clean_rows = st.lists(
    st.tuples(
        st.sampled_from(["Berlin", "Köln", None]),
        st.sampled_from(["Dresden", "Bonn"]),
        st.sampled_from([dt.date(2019, 10, 18), dt.date(2019, 10, 19), None]),
        st.just(dt.date(2019, 10, 25)),
        st.sampled_from([7, 14, 0]),
        st.sampled_from(["18:30", "6:30pm", "07:05", "n/a", None]),
        st.sampled_from(["19:40", "7:40pm", None]),
        st.sampled_from(["Aerlinde", "easyFlug"]),
        st.sampled_from([0, 1]),
        st.sampled_from([99.0, 99.5, 120.0, None]),
    ),
    min_size=0,
    max_size=12,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=clean_rows)
def test_deduplication_is_idempotent_and_complete(spark, rows):
    df = spark.createDataFrame(rows, schemas.CLEAN_SCHEMA)
    once = deduplicate_fares(df)
    twice = deduplicate_fares(once)
    got = rows_of_spark(once)
    assert got == rows_of_spark(twice)
    assert all(v == 1 for v in got.values())
    assert set(got) == set(rows_of_spark(df))


@SETTINGS
@given(first=clean_rows, second=clean_rows)
def test_merge_never_loses_a_history_row(spark, first, second):
    history = merge_batch(empty_history(spark), spark.createDataFrame(first, schemas.CLEAN_SCHEMA), T1)
    history = history.checkpoint()
    try:
        after = merge_batch(history, spark.createDataFrame(second, schemas.CLEAN_SCHEMA), T2)
    except AmbiguousMatchError:
        return
    before = rows_of_spark(history.select(*schemas.BUSINESS_COLUMNS))
    kept = rows_of_spark(after.select(*schemas.BUSINESS_COLUMNS))
    assert not (before - kept)
    assert after.filter(F.col("last_update") == F.lit(T1)).count() <= history.count()


@SETTINGS
@given(rows=clean_rows)
def test_idempotent_reload_changes_only_stamps(spark, rows):
    batch = spark.createDataFrame(rows, schemas.CLEAN_SCHEMA)
    first = merge_batch_idempotent(empty_history(spark), batch, T1).checkpoint()
    second = merge_batch_idempotent(first, batch, T2)
    assert rows_of_spark(first.select(*schemas.BUSINESS_COLUMNS)) == rows_of_spark(
        second.select(*schemas.BUSINESS_COLUMNS)
    )
