"""Withdrawing deliveries from the fare history."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import rows_of_spark
from tarifa.operators.batches import batch_raw_rows, committed_batches
from tarifa.operators.cleaning import clean_fares
from tarifa.operators.merge import typed_distinct_source
from tarifa.operators.withdrawal import withdraw_batches
from tarifa.session import materialize
from tarifa.sources.tables import FareLake


def test_only_rows_of_the_withdrawn_batch_go(spark, sf0001):
    lake = FareLake(spark, sf0001)
    first, second = sorted(r.batch_id for r in committed_batches(lake.load_log).collect())[:2]
    rows = batch_raw_rows(lake.scrape_batches, lake.raw_fare_rows, lake.scrape_file_lines)
    clean = clean_fares(rows.where(F.col("batch_id") == first))
    # Made up for the test: these fares are dealt to two batches by route, and some routes to both.
    route = F.pmod(F.hash("departure_city", "arrival_city"), F.lit(3))
    dealt = F.when(route == 0, F.array(F.lit(first))).when(route == 1, F.array(F.lit(second))).otherwise(F.array(F.lit(first), F.lit(second)))
    clean = materialize(clean.withColumn("batch_id", F.explode(dealt)))
    stored = typed_distinct_source(clean)
    before, after = (stored.withColumn("last_update", F.lit(t).cast("timestamp_ntz")) for t in ("2000-01-01", "2030-01-01"))
    history = materialize(before.unionByName(after))

    def left(*withdrawn):
        return rows_of_spark(withdraw_batches(history, lake.scrape_batches, lake.load_log, clean, withdrawn))

    kept = typed_distinct_source(clean.where(F.col("batch_id") == second)).withColumn("last_update", F.lit("2030-01-01").cast("timestamp_ntz"))
    assert left(first) == rows_of_spark(before.unionByName(kept)) != rows_of_spark(history)
    assert left(first, second) == rows_of_spark(before)
    assert left() == rows_of_spark(history)
