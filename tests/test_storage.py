"""Table creation, descriptions and atomic publication of table versions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarifa import schemas
from tarifa.plans.storage import VersionedTable, append_fares, create_fares_table, require_stamps, set_table_description, unique_name
from tarifa.session import new_work_dir


def test_fares_table_stamps_rows_by_default(spark):
    name = unique_name("fares")
    create_fares_table(spark, name, f"{new_work_dir(spark, 'fares')}/t")
    spark.sql(
        f"INSERT INTO {name} (departure_city, arrival_city, scrape_date, departure_date, departure_date_distance, "
        "departure_time, arrival_time, airline, stops, price) VALUES ('A', 'B', DATE'2019-10-18', DATE'2019-10-25', "
        "7, '06:30:00', '07:40:00', 'X', '0', 99)"
    )
    row = spark.table(name).first()
    assert row.last_update is not None and row.price == 99
    set_table_description(spark, name, "Ticket prices on domestic connections, one row per price seen")
    assert spark.catalog.getTable(name).description.startswith("Ticket prices")


def test_failed_publish_leaves_the_table_intact(spark):
    table = VersionedTable(spark, unique_name("history"), f"{new_work_dir(spark, 'history')}/h")
    row = ("A", "B", dt.date(2019, 10, 18), dt.date(2019, 10, 25), 7, "06:30:00", "07:40:00", "X", "0", 99, dt.datetime(2020, 1, 1))
    table.create(spark.createDataFrame([row], schemas.STORED_SCHEMA))
    broken = table.read().withColumn("last_update", F.lit(None).cast("timestamp_ntz"))
    with pytest.raises(Exception):
        table.publish(require_stamps(broken))
    assert table.read().collect()[0].last_update == dt.datetime(2020, 1, 1)
    table.publish(table.read().withColumn("price", F.lit(100)))
    assert table.read().first().price == 100


def test_readers_never_miss_a_table_that_is_replaced(spark):
    from threading import Event, Thread

    table = VersionedTable(spark, unique_name("report"), new_work_dir(spark, "report"))
    table.create(spark.range(3))
    done, seen = Event(), []

    def watch() -> None:
        while not done.is_set():
            seen.append(spark.catalog.tableExists(table.name))

    watcher = Thread(target=watch)
    watcher.start()
    for size in range(4, 9):
        table.create(spark.range(size))
        assert table.read().count() == size
    done.set()
    watcher.join()
    assert len(seen) > 20 and all(seen)
    table.create(spark.range(2).selectExpr("id", "'x' AS name"))
    assert table.read().columns == ["id", "name"] and table.read().count() == 2


def test_replace_table_and_scans(spark, sf0001):
    from tarifa.operators.batches import batch_row_count
    from tarifa.plans.storage import replace_table
    from tarifa.sources.tables import FareLake, scan_fares

    lake = FareLake(spark, sf0001)
    history = scan_fares(lake.fare_history)
    assert history.columns == schemas.BUSINESS_COLUMNS
    name = unique_name("replaced")
    replace_table(spark, history.limit(3), name, f"{new_work_dir(spark, 'replace')}/v1")
    replace_table(spark, history.limit(5), name, f"{new_work_dir(spark, 'replace')}/v2")
    assert batch_row_count(spark.table(name)).first().row_count == 5


def test_production_table_takes_what_fits(spark, odd):
    from tarifa.plans import jobs

    table = jobs.create_fares_table_job(spark, odd)
    history = spark.read.parquet(f"{odd}/fare_history.parquet")
    assert table.count() + spark.table(jobs.FARES_REJECTS_TABLE).count() == history.count()
    with pytest.raises(Exception, match="last_update must not be NULL"):
        append_fares(jobs.FARES_TABLE, history.limit(1).withColumn("last_update", F.lit(None).cast("timestamp_ntz")))
    before = table.count()
    append_fares(jobs.FARES_TABLE, history.limit(1).drop("last_update"))
    assert spark.table(jobs.FARES_TABLE).count() == before + 1


def test_publishing_reports_twice_gives_the_same_tables(spark, sf0001):
    from conftest import rows_of_spark
    from tarifa.plans import jobs

    first = rows_of_spark(jobs.publish_price_reports_job(spark, sf0001))
    assert first == rows_of_spark(jobs.publish_price_reports_job(spark, sf0001))
    assert {row[0] for row in first} == set(jobs.REPORTS) - {"route_price_matrix"}
    assert spark.table("route_price_matrix").count() > 0
