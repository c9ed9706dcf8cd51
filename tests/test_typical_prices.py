"""Rolling typical prices keep their error bounds, and stored summaries follow the loads."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from conftest import data_dir, duck, rows_of_spark
from tarifa.operators.typical_prices import price_summaries, rolling_typical_prices
from tarifa.plans import jobs
from tarifa.plans import loading as L
from tarifa.plans.storage import DailyTable, PartitionedFareHistory, unique_name
from tarifa.session import new_work_dir
from tarifa.sources.tables import FareLake

# Per window: the exact number of rows and flights, and its sorted prices.
WINDOWS_SQL = """
WITH priced AS (
    SELECT * FROM {history} WHERE departure_city IS NOT NULL AND arrival_city IS NOT NULL
        AND scrape_date IS NOT NULL AND price IS NOT NULL
)
SELECT d.*, list_sort(list(p.price)), count(DISTINCT CASE WHEN airline IS NOT NULL AND departure_date IS NOT NULL
       AND departure_time IS NOT NULL THEN (airline, departure_date, departure_time) END)
FROM (SELECT DISTINCT departure_city, arrival_city, scrape_date FROM priced) d
JOIN priced p ON p.departure_city = d.departure_city AND p.arrival_city = d.arrival_city
    AND p.scrape_date BETWEEN d.scrape_date - 27 AND d.scrape_date
GROUP BY ALL
"""


def assert_within_bounds(found, windows):
    found = {(r.departure_city, r.arrival_city, r.scrape_date): r for r in found}
    assert len(found) == len(windows) > 0
    for *key, prices, flights in windows:
        r = found[tuple(key)]
        assert r.n == len(prices)
        for share, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert value in prices
            assert sum(p < value for p in prices) <= (share + 0.01) * r.n
            assert sum(p <= value for p in prices) >= (share - 0.01) * r.n
        assert abs(r.flights - flights) <= 0.05 * flights


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_windows_of_the_history(spark, table_set):
    folder = data_dir(table_set)
    found = jobs.rolling_typical_prices_job(spark, folder).collect()
    assert_within_bounds(found, duck(folder).execute(WINDOWS_SQL.format(history="fare_history")).fetchall())


def test_large_windows(spark, tmp_path):
    # Made-up fares: one busy route, whose windows hold more prices and flights than a sketch keeps exactly.
    day, number = "date_add(DATE'2020-01-01', cast(id % 40 as int))", "cast(pmod(hash(id), 50000) as int)"
    rows = spark.range(120_000).selectExpr(
        "'A' as departure_city", "'B' as arrival_city", f"{day} as scrape_date", f"{number} as price",
        f"concat('air', {number}) as airline", "DATE'2020-06-01' as departure_date", "'10:00:00' as departure_time",
    )
    rows.write.parquet(f"{tmp_path}/fares")
    windows = duck(str(tmp_path)).execute(WINDOWS_SQL.format(history=f"'{tmp_path}/fares/*.parquet'")).fetchall()
    some = [w for w in windows if w[2] in (date(2020, 1, 1), date(2020, 1, 20), date(2020, 2, 9))]
    found = rolling_typical_prices(price_summaries(rows)).collect()
    assert len(found) == 40
    assert_within_bounds([r for r in found if r.scrape_date in {w[2] for w in some}], some)


def test_load_renews_summaries_of_its_days(spark, sf0001):
    lake = FareLake(spark, sf0001)
    store = PartitionedFareHistory(spark, unique_name("fares"), new_work_dir(spark, "fares"))
    store.create(lake.fare_history)
    stored = DailyTable(spark, unique_name("summaries"), new_work_dir(spark, "summaries"))
    stored.create(price_summaries(store.read()))
    batch, stamp = jobs.next_pending_batch(lake)
    clean = L.LandedBatches(lake.scrape_batches, lake.raw_fare_rows, lake.scrape_file_lines).clean_rows_of(batch)
    before = rows_of_spark(rolling_typical_prices(stored.read()).select("scrape_date", "n"))
    counts = L.load_batch_with_totals(store, stored, clean, stamp + timedelta(days=1), price_summaries)
    assert isinstance(stamp, datetime) and counts.inserted > 0
    after = rows_of_spark(rolling_typical_prices(stored.read()))
    assert after == rows_of_spark(rolling_typical_prices(price_summaries(store.read())))
    assert rows_of_spark(rolling_typical_prices(stored.read()).select("scrape_date", "n")) != before
