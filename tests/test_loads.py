"""Laws of multi-batch loads and of the streaming jobs, on the smallest table set."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import rows_of_spark
from tarifa import schemas
from tarifa.operators import batches as B
from tarifa.operators.merge import AmbiguousMatchError
from tarifa.plans import jobs
from tarifa.plans import loading as L
from tarifa.plans.storage import PartitionedFareHistory, VersionedTable, unique_name
from tarifa.session import new_work_dir
from tarifa.sources.tables import FareLake
from tarifa.streaming import jobs as streams


def _copy(spark, lake, label):
    table = VersionedTable(spark, unique_name(label), f"{new_work_dir(spark, label)}/fare_history")
    table.create(lake.fare_history.select(*schemas.STORED_COLUMNS))
    return table


def _log_copy(spark, lake):
    log = L.LoadLog(spark, f"{new_work_dir(spark, 'log')}/load_log")
    lake.load_log.select(*L.LOG_SCHEMA.fieldNames()).write.parquet(log.path)
    return log


def test_resume_twice_changes_nothing(spark, sf0001):
    lake = FareLake(spark, sf0001)
    table, log = _copy(spark, lake, "resume"), _log_copy(spark, lake)
    stamp = jobs.latest_arrival(lake)
    first = L.resume_loads(table, jobs._landed(lake), log, stamp)
    assert first and all(v in ("committed", "failed", "empty") for v in first.values())
    statuses = {r.batch_id: r.status for r in log.read().filter("status <> 'running'").collect()}
    assert all(statuses[b] == ("failed" if v == "failed" else "committed") for b, v in first.items())
    before = rows_of_spark(table.read())
    pending = [b for b, v in first.items() if v == "failed"]
    again = L.resume_loads(table, jobs._landed(lake), log, stamp)
    assert sorted(again) == sorted(pending)
    assert rows_of_spark(table.read()) == before


def _folders(store):
    """Each day's folder, as the catalog has it."""
    days = [r["partition"] for r in store.spark.sql(f"SHOW PARTITIONS {store.name}").collect()]
    files = store.spark.table(store.name).select("scrape_date", F.input_file_name().alias("file")).distinct().collect()
    folders = {r["scrape_date"]: os.path.dirname(r["file"]) for r in files}
    assert len(days) == len(folders)
    return folders


def test_load_writes_only_the_days_of_the_batch(spark, sf0001):
    lake = FareLake(spark, sf0001)
    work = new_work_dir(spark, "partitioned")
    store = PartitionedFareHistory(spark, unique_name("by_day"), work)
    store.create(lake.fare_history)
    before, size = _folders(store), store.read().count()
    batch_id, arrived = jobs.next_pending_batch(lake)
    clean = jobs._landed(lake).clean_rows_of(batch_id)
    dates = {r.scrape_date for r in clean.select("scrape_date").distinct().collect()}
    counts = L.load_batch_by_day(store, clean, arrived)
    after = _folders(store)
    assert dates == {d for d in after if after[d] != before.get(d)} and set(before) - dates
    whole = _copy(spark, lake, "whole")
    L.load_batch_into(whole, clean, arrived)
    assert rows_of_spark(store.read()) == rows_of_spark(whole.read())
    assert counts.cleaned == clean.count() and counts.inserted == store.read().count() - size > 0
    assert spark.catalog.getTable(store.name).description.startswith("Prices of domestic flights")
    types = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE {store.name}").collect()}
    assert (types["airline"], types["stops"], types["scrape_date"]) == ("varchar(30)", "varchar(2)", "date")


def test_empty_batch_changes_no_day(spark, sf0001):
    lake = FareLake(spark, sf0001)
    store = PartitionedFareHistory(spark, unique_name("by_day"), new_work_dir(spark, "empty"))
    store.create(lake.fare_history)
    before = _folders(store)
    clean = jobs._landed(lake).clean_rows_of(-1)
    for idempotent in (False, True):
        assert L.load_batch_by_day(store, clean, jobs.latest_arrival(lake), idempotent) == L.LoadCounts(0)
    assert _folders(store) == before


def test_batch_that_cannot_be_stored_is_counted(spark):
    landed = _made_up_lake(spark)
    store = PartitionedFareHistory(spark, unique_name("by_day"), new_work_dir(spark, "rejected"))
    store.create(L.empty_history(spark))
    clean = landed.clean_rows_of(3).withColumn("airline", F.lit("x" * 31))
    for idempotent in (False, True):
        assert L.load_batch_by_day(store, clean, jobs.datetime(2020, 2, 1), idempotent) == L.LoadCounts(3, 3)
    assert store.read().isEmpty()


def test_switch_that_stopped_halfway_is_finished_by_the_next_load(spark, sf0001):
    lake = FareLake(spark, sf0001)
    store = PartitionedFareHistory(spark, unique_name("by_day"), new_work_dir(spark, "halfway"))
    store.create(lake.fare_history)
    raised = store.read().withColumn("price", F.col("price") + 1)
    expected = rows_of_spark(raised)
    path = store.write_days(raised)
    spark.sql(f"ALTER TABLE {store.name} SET TBLPROPERTIES ('switching_to' = '{path}')")
    assert rows_of_spark(store.read()) != expected
    store.read_days([])
    assert rows_of_spark(store.read()) == expected
    assert spark.sql(f"SHOW TBLPROPERTIES {store.name}").where("key = 'switching_to'").isEmpty()


def test_reports_from_totals_equal_reports_from_the_history(spark, odd):
    from tarifa.operators import reports as RP

    history = FareLake(spark, odd).fare_history
    totals = RP.price_totals(history)
    for name in jobs.MEAN_PRICE_REPORTS:
        assert rows_of_spark(jobs.REPORTS[name](totals)) == rows_of_spark(jobs.REPORTS[name](history)), name


def test_strict_load_refuses_what_it_cannot_convert(spark):
    landed, stamp = _made_up_lake(spark), jobs.datetime(2020, 2, 1)
    good = landed.raw_rows.where("batch_id = 3").limit(1)
    # Made-up damage: one text per row that the plain load stores as NULL or rejects.
    damage = {
        "scrape_date": "31.11.2019",
        "departure_date": "soon",
        "departure_time": "tba",
        "arrival_time": "25:00",
        "airline": "x" * 31,
    }
    landed.raw_rows = landed.raw_rows.where("batch_id in (1, 3)")
    for column, text in damage.items():
        landed.raw_rows = landed.raw_rows.unionByName(good.withColumn(column, F.lit(text)))
    landed.raw_rows = landed.raw_rows.unionByName(good.withColumn("price", F.lit("much")).withColumn("batch_id", F.lit(1).cast("long")))
    loaded = {}
    for on_error in ("reject", "fail"):
        store = PartitionedFareHistory(spark, unique_name("strict"), new_work_dir(spark, "strict"))
        store.create(L.empty_history(spark))
        log = L.LoadLog(spark, f"{new_work_dir(spark, 'log')}/load_log")
        spark.createDataFrame([], L.LOG_SCHEMA).write.parquet(log.path)
        refused = L.load_strictly(store, landed, log, stamp, on_error)
        reasons = sorted(reason for r in refused.collect() for reason in r["reasons"])
        assert reasons == ["airline_too_long", "bad_arrival_time", "bad_departure_date", "bad_departure_time", "bad_scrape_date"]
        loaded[on_error] = store.read().count()
        states = {r.batch_id: r.status for r in log.read().collect()}
        assert states == {1: "committed", 2: "committed", 3: "committed" if on_error == "reject" else "failed", 4: "committed"}
        again = rows_of_spark(store.read())
        L.load_strictly(store, landed, log, stamp, on_error)
        assert rows_of_spark(store.read()) == again
    assert loaded == {"reject": 4, "fail": 3}


def test_strict_loads_equal_one_batch_after_another(spark, sf0001):
    from tarifa.operators.quality import clean_strictly
    from tarifa.plans.storage import fits_fares_table

    lake = FareLake(spark, sf0001)
    table = VersionedTable(spark, unique_name("one_by_one"), new_work_dir(spark, "one-by-one"))
    table.create(lake.fare_history.select(*schemas.STORED_COLUMNS).where(fits_fares_table()))
    pending = lake.scrape_batches.join(B.committed_batches(lake.load_log), "batch_id", "left_anti")
    for batch_id in L.ordered_batch_ids(pending):
        rows = clean_strictly(jobs._landed(lake).raw_rows_of(batch_id))
        try:
            L.load_batch_into(table, rows.where(F.size("reasons") == 0), jobs.latest_arrival(lake))
        except AmbiguousMatchError:
            pass
    assert rows_of_spark(jobs.load_production_fares_job(spark, sf0001)) == rows_of_spark(table.read())
    assert not spark.table(jobs.LOAD_REJECTS_TABLE).isEmpty()


def test_stream_loads_equal_sequential_loads(spark, sf0001):
    lake = FareLake(spark, sf0001)
    streamed = streams.stream_fare_loads_job(spark, sf0001)
    table = _copy(spark, lake, "sequential")
    arrivals = lake.scrape_batches.join(lake.raw_fare_rows.select("batch_id").distinct(), "batch_id", "left_semi")
    landed = L.LandedBatches(lake.scrape_batches, lake.raw_fare_rows, lake.scrape_file_lines.limit(0))
    for r in arrivals.orderBy("received_at", "batch_id").collect():
        try:
            L.load_batch_into(table, landed.clean_rows_of(r.batch_id), r.received_at)
        except AmbiguousMatchError:
            pass
    assert rows_of_spark(streamed) == rows_of_spark(table.read())


def test_replay_does_not_depend_on_storage(spark, sf0001):
    lake = FareLake(spark, sf0001)
    plain = jobs.replay_all_batches_job(spark, sf0001)
    work = new_work_dir(spark, "replay-partitioned")
    store = PartitionedFareHistory(spark, unique_name("by_day"), work)
    store.create(L.empty_history(spark))
    stamp = jobs.latest_arrival(lake)
    landed = jobs._landed(lake)
    for batch_id in L.ordered_batch_ids(lake.scrape_batches):
        try:
            L.load_batch_by_day(store, landed.clean_rows_of(batch_id), stamp)
        except AmbiguousMatchError:
            pass
    assert rows_of_spark(store.read()) == rows_of_spark(plain)
    assert {r.last_update for r in plain.select("last_update").distinct().collect()} == {stamp}


def test_committed_batches_are_not_pending(spark, odd):
    lake = FareLake(spark, odd)
    pending = {r.batch_id for r in B.pending_batches(lake.scrape_batches, lake.load_log).collect()}
    committed = {r.batch_id for r in B.committed_batches(lake.load_log).collect()}
    assert not pending & committed
    assert pending | committed == {r.batch_id for r in lake.scrape_batches.collect()}


def _made_up_lake(spark):
    """Four made-up batches; batches 2 and 4 hold two spellings of one stored clock, so they cannot merge."""
    import datetime as dt

    batches = spark.createDataFrame(
        [(b, f"landing/f{b}.parquet", "s", "parquet", dt.datetime(2020, 1, b), None) for b in (1, 2, 3, 4)],
        "batch_id BIGINT, source_file STRING, scraper STRING, file_format STRING, received_at TIMESTAMP_NTZ, declared_rows INT",
    )

    def raw(batch, dep, arr, price="99.00", airline="Aerlinde"):
        return ("Berlin", "Dresden", "18.10.2019", "25.10.2019", "1 week", dep, arr, airline, "direct", price, batch)

    rows = [
        raw(1, "18:30", "18:30"),
        raw(1, "7:00am", "8:00am", "55.50"),
        raw(2, "6:30pm", None),
        raw(2, "18:30", "18:30"),
        raw(2, "9:00am", "10:00am", "70.00"),
        raw(3, "18:30", "18:30"),
        raw(3, "7:00am", "8:00am", "55.00"),
        raw(3, "7:00am", "8:00am", "55.50"),
        raw(4, "6:30pm", None),
        raw(4, "18:30", "18:30"),
    ]
    raw_rows = spark.createDataFrame(rows, schemas.RAW_ROWS_SCHEMA)
    lines = spark.createDataFrame([], "batch_id BIGINT, line_no INT, line STRING")
    return L.LandedBatches(batches, raw_rows, lines)


def test_one_pass_load_equals_one_after_another(spark):
    import datetime as dt

    landed = _made_up_lake(spark)
    stamp = dt.datetime(2020, 2, 1)
    one_by_one = VersionedTable(spark, unique_name("seq"), new_work_dir(spark, "seq"))
    one_pass = VersionedTable(spark, unique_name("pass"), new_work_dir(spark, "pass"))
    one_by_one.create(L.empty_history(spark))
    one_pass.create(L.empty_history(spark))
    first = L.load_in_order(one_by_one, landed, [1, 2, 3, 4], stamp)
    log = L.LoadLog(spark, f"{new_work_dir(spark, 'log')}/load_log")
    second = L.load_all_in_order(one_pass, landed, [1, 2, 3, 4], stamp, log)
    assert first == second == {1: "committed", 2: "failed", 3: "committed", 4: "failed"}
    assert rows_of_spark(one_by_one.read()) == rows_of_spark(one_pass.read())
    finals = sorted((r.batch_id, r.status) for r in log.read().filter("status <> 'running'").collect())
    assert finals == [(1, "committed"), (2, "failed"), (3, "committed"), (4, "failed")]


def test_report_counts_each_attempt_against_the_history_it_found(spark):
    import datetime as dt

    landed, stamp = _made_up_lake(spark), dt.datetime(2020, 2, 1)
    table = VersionedTable(spark, unique_name("reported"), new_work_dir(spark, "reported"))
    table.create(L.empty_history(spark))
    first, second = [], []
    L.load_all_in_order(table, landed, [1, 2, 3, 4], stamp, report=first)
    # Batch 3 meets both rows of batch 1; its price of 55.50 equals no whole stored price.
    counts = [(r.batch_id, r.status, r.refreshed, r.inserted) for r in first]
    assert counts == [(1, "committed", 0, 2), (2, "failed", 0, 0), (3, "committed", 2, 1), (4, "failed", 0, 0)]
    assert [r.table_version is None for r in first] == [False, True, False, True]
    assert table.read().count() == 3
    L.load_all_in_order(table, landed, [1, 3], stamp, report=second)
    # The price of 55.00 now meets three stored rows, one of them just inserted by batch 1.
    assert [(r.batch_id, r.refreshed, r.inserted) for r in second] == [(1, 1, 1), (3, 4, 1)]
    assert table.read().count() == 5


def test_report_adds_up_to_the_growth_of_the_history(spark, sf0001):
    lake = FareLake(spark, sf0001)
    report = jobs.load_run_report_job(spark, sf0001)
    grown = jobs.resume_fare_loads_job(spark, sf0001).count() - lake.fare_history.count()
    pending = {r.batch_id for r in jobs.pending_batches_job(spark, sf0001).collect()}
    rows = report.collect()
    assert {r.batch_id for r in rows} == pending and len(rows) == len(pending)
    assert sum(r.inserted for r in rows) == grown > 0


def test_stop_between_publishing_and_logging_loads_nothing_twice(spark):
    import datetime as dt

    class StoppingLog(L.LoadLog):
        def append(self, attempts):
            if any(a[-1] != "running" for a in attempts):
                raise InterruptedError("stopped before the end was logged")
            super().append(attempts)

    landed = _made_up_lake(spark)
    landed.raw_rows = landed.raw_rows.where("batch_id in (1, 3)").withColumn("price", F.lit("99.50"))
    stamp = dt.datetime(2020, 2, 1)
    table = VersionedTable(spark, unique_name("stopped"), new_work_dir(spark, "stopped"))
    table.create(L.empty_history(spark))
    path = f"{new_work_dir(spark, 'log')}/load_log"
    spark.createDataFrame([], L.LOG_SCHEMA).write.parquet(path)
    with pytest.raises(InterruptedError):
        L.resume_loads(table, landed, StoppingLog(spark, path), stamp)
    published = rows_of_spark(table.read())
    log = L.LoadLog(spark, path)
    assert L.resume_loads(table, landed, log, stamp) == {}
    assert published and rows_of_spark(table.read()) == published
    assert sorted((r.batch_id, r.status) for r in log.read().collect()) == [(b, "committed") for b in (1, 2, 3, 4)]


def test_daily_refresh_reports_match_the_loaded_history(spark, sf0001):
    from tarifa.operators import reports as RP

    lake = FareLake(spark, sf0001)
    summary = {r.report: r for r in jobs.daily_fare_refresh_job(spark, sf0001).collect()}
    resumed = jobs.resume_fare_loads_job(spark, sf0001)
    assert summary["avg_price_by_route"].row_count == RP.avg_price_by_route(resumed).count()
    written = spark.table("price_stats_by_hour")
    assert rows_of_spark(written) == rows_of_spark(RP.price_stats_by_hour(resumed))
    assert lake.fare_history.count() <= resumed.count()


def _load_all(spark, how, landed, stamp):
    """Load the made-up batches into an empty history in one of the loaders' ways; returns the history."""
    root = new_work_dir(spark, "one-merge")
    table = VersionedTable(spark, unique_name("one_merge"), root)
    log = L.LoadLog(spark, f"{new_work_dir(spark, 'log')}/load_log")
    spark.createDataFrame([], L.LOG_SCHEMA).write.parquet(log.path)
    if how == "strict":
        table = PartitionedFareHistory(spark, table.name, root)
    table.create(L.empty_history(spark))
    if how == "strict":
        L.load_strictly(table, landed, log, stamp)
    elif how == "replay":
        L.load_all_in_order(table, landed, [1, 2, 3, 4], stamp)
    else:
        L.resume_loads(table, landed, log, stamp, report=[] if how == "report" else None)
    return table.read()


@pytest.mark.parametrize(
    "how",
    [
        "refresh",
        "report",
        "replay",
        "resume",
        "strict",
    ],
)
def test_failing_batches_cost_no_further_merge(spark, monkeypatch, how):
    import datetime as dt

    merges = []
    merge = L.merge_in_order
    monkeypatch.setattr(L, "merge_in_order", lambda *tables: merges.append(1) or merge(*tables))
    # Batches 2 and 4 fail.
    assert _load_all(spark, how, _made_up_lake(spark), dt.datetime(2020, 2, 1)).count() == 3
    assert len(merges) == 1


def test_a_failed_batch_does_not_make_later_ones_fail(spark):
    import datetime as dt

    # Batches 2 and 4 load if no earlier batch has stored their common key.
    landed, stamp = _made_up_lake(spark), dt.datetime(2020, 2, 1)
    for order in ([2, 4, 1, 3], [4, 3, 2, 1], [3, 2, 4, 1], [2, 3, 4, 1]):
        tables = [VersionedTable(spark, unique_name("order"), new_work_dir(spark, "order")) for _ in range(2)]
        for table in tables:
            table.create(L.empty_history(spark))
        outcomes = L.load_in_order(tables[0], landed, order, stamp)
        assert L.load_all_in_order(tables[1], landed, order, stamp) == outcomes
        assert rows_of_spark(tables[0].read()) == rows_of_spark(tables[1].read())


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_daily_scrape_counts_job,
        streams.stream_dedupe_fares_job,
        streams.stream_fare_loads_job,
        streams.stream_price_drops_job,
        streams.stream_late_rows_job,
        streams.stream_quarantine_raw_fares_job,
        streams.stream_route_mean_prices_job,
    ],
)
def test_waiting_batches_share_a_trigger(spark, sf0001, monkeypatch, job):
    works = []
    monkeypatch.setattr(streams, "new_work_dir", lambda *args: works.append(new_work_dir(*args)) or works[-1])
    job(spark, sf0001)
    commits = os.listdir(f"{works[0]}/checkpoint/commits".replace("file:", ""))
    assert [name for name in commits if name.isdigit()] == ["0"]
    assert FareLake(spark, sf0001).raw_fare_rows.select("batch_id").distinct().count() > 1


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_dedupe_fares_job,
        streams.stream_fare_loads_job,
        streams.stream_price_drops_job,
        streams.stream_late_rows_job,
        streams.stream_quarantine_raw_fares_job,
        streams.stream_route_mean_prices_job,
    ],
)
def test_small_batches_share_a_landed_file(spark, sf0001, monkeypatch, job):
    works = []
    monkeypatch.setattr(streams, "new_work_dir", lambda *args: works.append(new_work_dir(*args)) or works[-1])
    job(spark, sf0001)
    landed = os.listdir(f"{works[0]}/landing".replace("file:", ""))
    assert len([name for name in landed if name.endswith(".parquet") and not name.startswith(".")]) == 1
    assert FareLake(spark, sf0001).raw_fare_rows.select("batch_id").distinct().count() > 1
