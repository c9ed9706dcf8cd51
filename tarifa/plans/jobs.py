"""Runnable jobs: each takes a session and a lake folder and returns a DataFrame.

A lake folder holds the landed tables (``scrape_batches``, ``raw_fare_rows``,
``scrape_file_lines``, ``fare_history``, ``load_log``) as Parquet.  Jobs that
write (loads, snapshots, quarantine tables) write under a fresh work folder
in the session's shared checkpoint folder and never into the lake folder,
then return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import astuple
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifa import schemas
from tarifa.operators import batches as B
from tarifa.operators import cleaning as C
from tarifa.operators import dedupe as D
from tarifa.operators import flights as FL
from tarifa.operators import merge as M
from tarifa.operators import quality as Q
from tarifa.operators import regression as R
from tarifa.operators import reports as RP
from tarifa.operators import sketches as S
from tarifa.operators import trips as TR
from tarifa.operators import typical_prices as TP
from tarifa.operators.names import conform_names, conform_names_sql
from tarifa.operators.price_index import fare_price_index
from tarifa.operators.scrapers import compare_scrapers
from tarifa.operators.withdrawal import withdraw_batches, withdraw_batches_sql
from tarifa.plans import loading as L
from tarifa.plans.storage import (
    DailyTable,
    PartitionedFareHistory,
    VersionedTable,
    append_fares,
    create_fares_table,
    fits_fares_table,
    set_table_description,
    unique_name,
)
from tarifa.session import new_work_dir
from tarifa.sources import csv_files as CSV
from tarifa.sources.tables import FareLake, table_path

# Catalog names of the typed snapshot and of the rows it rejects; each run replaces both.
SNAPSHOT_TABLE = "fare_snapshot"
SNAPSHOT_REJECTS_TABLE = "fare_snapshot_rejects"

# Catalog names of the production fare table and of the history rows that do not fit it.
FARES_TABLE = "fares"
FARES_REJECTS_TABLE = "fares_rejects"

# Catalog name of the landed rows that a strict load refused.
LOAD_REJECTS_TABLE = "fare_load_rejects"

# Carriers the airline comparison chart shows unless told otherwise.
COMPARED_AIRLINES = ["Aerlinde", "easyFlug", "Falkenair"]


def _lake(spark: SparkSession, tables_dir: str) -> FareLake:
    return FareLake(spark, tables_dir)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _lake(spark, tables_dir).fare_history


def _landed(lake: FareLake) -> L.LandedBatches:
    return L.LandedBatches(lake.scrape_batches, lake.raw_fare_rows, lake.scrape_file_lines)


def _clean_with_batch(lake: FareLake) -> DataFrame:
    rows = B.batch_raw_rows(lake.scrape_batches, lake.raw_fare_rows, lake.scrape_file_lines)
    return C.clean_fares(rows, keep=("batch_id",))


def _clean_landed(lake: FareLake) -> DataFrame:
    """All landed rows, of listed batches or not, cleaned, with their ``batch_id``."""
    rows = [df.select(*schemas.RAW_COLUMNS, "batch_id") for df in (lake.raw_fare_rows, CSV.ingest_scrape_files(lake.scrape_file_lines))]
    return C.clean_fares(rows[0].unionByName(rows[1]), keep=("batch_id",))


# --- Cleaning and raw-data quality -------------------------------------------


def clean_fares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned fare rows of every landed Parquet row."""
    return C.clean_fares(_lake(spark, tables_dir).raw_fare_rows)


def clean_fares_corrected_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned fare rows with 12 o'clock am read as 00 and no arrival fallback."""
    return C.clean_fares(_lake(spark, tables_dir).raw_fare_rows, fix_midnight=True, arrival_fallback=False)


def write_fare_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every cleaned row, typed as stored, to a snapshot table; over-long rows to a reject table.

    Both tables are dropped and recreated over the new files on each run.  The typed rows are written once, split by the reject flag into two
    folders, and the snapshot and reject tables are created over them: one
    pass over the raw rows, no cache.
    """
    work = new_work_dir(spark, "snapshot")
    typed = C.type_as_stored(C.clean_fares(_lake(spark, tables_dir).raw_fare_rows))
    typed.write.partitionBy("rejected").parquet(f"{work}/typed")
    schema = ", ".join(f.simpleString().replace(":", " ", 1) for f in typed.drop("rejected").schema.fields)
    snapshot = VersionedTable(spark, SNAPSHOT_TABLE, f"{work}/snapshot")
    rejects = VersionedTable(spark, SNAPSHOT_REJECTS_TABLE, f"{work}/rejects")
    snapshot.create_at(f"{work}/typed/rejected=false", schema)
    rejects.create_at(f"{work}/typed/rejected=true", schema)
    return snapshot.read()


def fare_snapshot_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows of all landed data that no snapshot or load can store, with the reasons."""
    rejects = C.storage_rejects(_clean_landed(_lake(spark, tables_dir)))
    return rejects.select("batch_id", *schemas.CLEAN_COLUMNS, "reasons")


def conform_fare_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned fares with one spelling per city and airline, so that variants do not split reports."""
    return conform_names(C.clean_fares(_lake(spark, tables_dir).raw_fare_rows))


def deduplicate_fares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cleaned fare rows over all landed Parquet rows."""
    return D.deduplicate_fares(C.clean_fares(_lake(spark, tables_dir).raw_fare_rows))


def number_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned fare row with its number among its copies; a load keeps number 1."""
    clean = C.clean_fares(_lake(spark, tables_dir).raw_fare_rows).select(*schemas.CLEAN_COLUMNS)
    return D.number_duplicates(clean, schemas.CLEAN_COLUMNS)


def duplicate_fare_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned fare rows occurring more than once, with their copies."""
    return D.duplicate_fare_groups(C.clean_fares(_lake(spark, tables_dir).raw_fare_rows))


def ingest_scrape_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse landed CSV lines into raw fare rows; malformed lines go to a quarantine table.

    Lines are classified once and written split by kind: the parsed rows and
    the quarantined lines come from one pass over the landed lines.
    """
    work = new_work_dir(spark, "csv-ingest")
    classified = CSV.classify_lines(_lake(spark, tables_dir).scrape_file_lines)
    kept = classified.filter(F.col("kind").isin("row", "malformed"))
    kept.select("batch_id", "line_no", "line", "fields", "kind").write.partitionBy("kind").parquet(work)
    schema = "batch_id BIGINT, line_no INT, line STRING, fields ARRAY<STRING>, kind STRING"
    landed = spark.read.schema(schema).parquet(work)
    quarantine = CSV.quarantined_lines(landed)
    table = VersionedTable(spark, unique_name("csv_quarantine"), f"{work}-quarantine")
    table.create(quarantine)
    return CSV.bind_by_position(landed)


def validate_raw_fares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows breaking a cleaning rule, with reasons, written to a quarantine table."""
    failing = Q.validate_raw_fares(_lake(spark, tables_dir).raw_fare_rows)
    table = VersionedTable(spark, unique_name("raw_fare_quarantine"), f"{new_work_dir(spark, 'quarantine')}/rows")
    table.create(failing)
    return table.read()


def profile_raw_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw column: nulls, blanks, distinct texts and longest value, to see what scrapers send."""
    return Q.profile_raw_columns(_lake(spark, tables_dir).raw_fare_rows)


def unparsed_price_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw price texts the cleaning cannot read, with counts, to decide on new price formats."""
    return Q.unparsed_price_values(_lake(spark, tables_dir).raw_fare_rows)


def lead_unit_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead-time units as the cleaning reads them, with the days each counts for and row counts."""
    return Q.lead_unit_counts(_lake(spark, tables_dir).raw_fare_rows)


def value_shape_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text shapes (digits masked) per raw column, to spot every date, time, lead, stops and price format."""
    return Q.value_shape_counts(_lake(spark, tables_dir).raw_fare_rows)


def frequent_routes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter routes of the landed raw rows (at least 4.5% of rows with both cities), with counts."""
    return S.frequent_routes(_lake(spark, tables_dir).raw_fare_rows)


# --- Reports over the history -------------------------------------------------


def avg_price_by_route_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stored price per departure and arrival city."""
    return RP.avg_price_by_route(_history(spark, tables_dir))


def avg_price_by_lead_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stored price per booking lead time in days."""
    return RP.avg_price_by_lead_time(_history(spark, tables_dir))


def avg_price_by_route_airline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stored price per route and airline."""
    return RP.avg_price_by_route_airline(_history(spark, tables_dir))


def avg_price_by_stops_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stored price and row count per stops text."""
    return RP.avg_price_by_stops(_history(spark, tables_dir))


def route_price_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per route and scrape week, with its change from the week before."""
    return RP.route_price_trend(_history(spark, tables_dir))


def avg_price_by_route_lead_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price and row count per route and lead time: how a route's price moves as departure nears."""
    return RP.avg_price_by_route_lead_time(_history(spark, tables_dir))


def avg_price_by_days_ahead_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price and row count by the exact days between scrape and departure dates."""
    return RP.avg_price_by_days_ahead(_history(spark, tables_dir))


def avg_price_by_departure_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily series of mean price, rows and distinct routes per departure date."""
    return RP.avg_price_by_departure_date(_history(spark, tables_dir))


def avg_price_by_airline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stored price per airline text, unsorted (the ranking job orders it)."""
    return RP.avg_price_by_airline(_history(spark, tables_dir))


def avg_price_by_departure_weekday_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stored price per weekday of departure."""
    return RP.avg_price_by_departure_weekday(_history(spark, tables_dir))


def route_price_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean prices pivoted to departure × arrival cities, the data of the route heatmap."""
    return RP.route_price_matrix(_history(spark, tables_dir))


def price_stats_by_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price distribution per departure hour: count, mean, sample deviation, min, exact quartiles, max."""
    return RP.price_stats_by_hour(_history(spark, tables_dir))


def price_quartiles_by_route_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact price quartiles per route, to compare spreads between routes."""
    return RP.price_quartiles_by_route(_history(spark, tables_dir))


def rank_airlines_by_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airlines by mean price, dearest first, numbered 1, 2, ...: the data of the airline bar chart."""
    return RP.rank_airlines_by_price(_history(spark, tables_dir))


def compare_airlines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per compared airline on the first 15 routes two of them serve: the grouped chart's data."""
    return RP.compare_airlines(_history(spark, tables_dir), COMPARED_AIRLINES, min_airlines=2, n=15)


def airlines_per_route_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct airlines per route, showing where carriers compete."""
    return RP.airlines_per_route(_history(spark, tables_dir))


def cheapest_airline_per_route_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route, the airline(s) with the lowest mean price."""
    return RP.cheapest_airline_per_route(_history(spark, tables_dir))


def flag_price_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored prices more than three sample deviations from their route's mean, likely scraping errors."""
    return RP.flag_price_outliers(_history(spark, tables_dir), k=3.0)


def missing_scrape_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days without observations between a route's first and last scrape, to spot scraper outages."""
    return RP.missing_scrape_days(_history(spark, tables_dir))


def history_load_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per load stamp, to audit what each load touched."""
    return RP.history_load_audit(_history(spark, tables_dir))


def fare_table_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two rows of the history, for a quick look after a load."""
    return RP.fare_table_preview(_history(spark, tables_dir))


def latest_price_per_flight_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flight's most recent scrape day and lowest price seen that day."""
    return FL.latest_price_per_flight(_history(spark, tables_dir))


def price_changes_per_flight_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per change of a flight's lowest daily price between scrape days."""
    return FL.price_changes_per_flight(_history(spark, tables_dir))


def cheapest_connections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city pair and day, the cheapest trip with one change beside the cheapest direct flight."""
    return TR.cheapest_connections(_history(spark, tables_dir))


def savings_from_waiting_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route and days before departure, how often and by how much fares fell later: when to book."""
    return TR.savings_from_waiting(_history(spark, tables_dir))


def cheapest_round_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest trip there and back per city pair and outbound day, and when to return."""
    return TR.cheapest_round_trips(_history(spark, tables_dir))


def fare_price_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly price index over like-for-like fares."""
    return fare_price_index(_history(spark, tables_dir))


def rolling_typical_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of each route's prices over the last four weeks, for every scrape day.

    The summaries per day are stored first. Loads can renew them for their own
    days with ``load_batch_with_totals``.
    """
    stored = DailyTable(spark, unique_name("price_summaries"), f"{new_work_dir(spark, 'price-summaries')}/days")
    stored.create(TP.price_summaries(_history(spark, tables_dir)))
    return TP.rolling_typical_prices(stored.read())


def compare_scrapers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the prices of each two scrapers differ on the offers that both saw."""
    lake = _lake(spark, tables_dir)
    return compare_scrapers(_clean_landed(lake), lake.scrape_batches)


def history_duplicate_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business values stored more than once, left behind by non-idempotent reloads."""
    return D.history_duplicate_rows(_history(spark, tables_dir))


def approx_price_quartiles_by_route_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles per route within 0.1% rank error, for large histories."""
    return S.approx_price_quartiles_by_route(_history(spark, tables_dir))


def approx_hour_price_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per departure hour: exact count, mean, min, max and approximate quartiles."""
    return S.approx_hour_price_stats(_history(spark, tables_dir))


def approx_distinct_flights_per_route_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct flights per route (HyperLogLog++, 1% deviation) and exact row counts."""
    return S.approx_distinct_flights_per_route(_history(spark, tables_dir))


def fit_price_regression_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coefficients of price on lead days, stops and departure hour."""
    return R.coefficients_frame(spark, R.fit_price_regression(_history(spark, tables_dir)))


def predict_fare_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training row scored with the fitted price model: prediction and residual."""
    history = _history(spark, tables_dir)
    return R.predict_fare_prices(history, R.fit_price_regression(history))


# --- Batches ------------------------------------------------------------------


def pending_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches without a committed load, their attempts and last attempt, in load order."""
    lake = _lake(spark, tables_dir)
    return B.pending_batches(lake.scrape_batches, lake.load_log)


def find_redelivered_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scrape files delivered under more than one batch, so their rows are not counted twice."""
    return B.find_redelivered_files(_lake(spark, tables_dir).scrape_batches)


def find_resent_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches whose whole content was delivered before, also under another file name."""
    lake = _lake(spark, tables_dir)
    return B.find_resent_batches(lake.scrape_batches, lake.raw_fare_rows, lake.scrape_file_lines)


def validate_batch_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared against landed rows per batch, to catch truncated or padded deliveries."""
    lake = _lake(spark, tables_dir)
    return B.validate_batch_counts(lake.scrape_batches, lake.raw_fare_rows, lake.scrape_file_lines)


def batch_arrival_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days each batch landed after its newest scrape, to size watermarks and spot stalls."""
    lake = _lake(spark, tables_dir)
    return B.batch_arrival_lag(lake.scrape_batches, lake.raw_fare_rows, lake.scrape_file_lines)


def merge_batch_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed batch, what its load would refresh and insert against the current history."""
    lake = _lake(spark, tables_dir)
    summary = M.merge_summary(lake.fare_history, _clean_with_batch(lake))
    return lake.scrape_batches.select("batch_id").join(summary, "batch_id", "left").select(
        "batch_id",
        F.coalesce(F.col("source_rows"), F.lit(0)).cast("long").alias("source_rows"),
        F.coalesce(F.col("refreshed"), F.lit(0)).cast("long").alias("refreshed"),
        F.coalesce(F.col("inserted"), F.lit(0)).cast("long").alias("inserted"),
        F.coalesce(F.col("ambiguous"), F.lit(False)).alias("ambiguous"),
    )


def detect_ambiguous_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, history values that two source rows would match, the condition that fails a load."""
    lake = _lake(spark, tables_dir)
    return M.ambiguous_matches(lake.fare_history, _clean_with_batch(lake))


def reconcile_committed_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed batches and how many of their typed rows the history lacks."""
    lake = _lake(spark, tables_dir)
    committed = B.committed_batches(lake.load_log)
    rows = B.batch_raw_rows(lake.scrape_batches, lake.raw_fare_rows, lake.scrape_file_lines).join(
        committed, "batch_id", "left_semi"
    )
    counts = M.missing_from_history(lake.fare_history, C.clean_fares(rows, keep=("batch_id",)))
    return committed.join(counts, "batch_id", "left").select(
        "batch_id",
        F.coalesce(F.col("source_rows"), F.lit(0)).cast("long").alias("source_rows"),
        F.coalesce(F.col("missing_rows"), F.lit(0)).cast("long").alias("missing_rows"),
        (F.coalesce(F.col("missing_rows"), F.lit(0)) == 0).alias("complete"),
    )


# --- Loads --------------------------------------------------------------------


def next_pending_batch(lake: FareLake) -> tuple[int, datetime] | None:
    """The first batch without a committed load, in arrival order, with its arrival time."""
    pending = lake.scrape_batches.join(B.committed_batches(lake.load_log), "batch_id", "left_anti")
    first = pending.orderBy("received_at", "batch_id").select("batch_id", "received_at").first()
    return None if first is None else (first.batch_id, first.received_at)


def _history_table(spark: SparkSession, lake: FareLake, label: str) -> VersionedTable:
    """A table that starts with the lake's own history files; its new versions go to a work folder."""
    table = VersionedTable(spark, unique_name(label), f"{new_work_dir(spark, label)}/fare_history")
    table.create_at(table_path(lake.root, "fare_history"))
    return table


def _daily_history(spark: SparkSession, history: DataFrame, label: str) -> PartitionedFareHistory:
    """A production table of its own, partitioned by scrape date and filled with ``history``."""
    store = PartitionedFareHistory(spark, unique_name(label), f"{new_work_dir(spark, label)}/fare_history")
    store.create(history)
    return store


def load_next_batch(
    spark: SparkSession, tables_dir: str, idempotent: bool = False, batch_id: int | None = None,
    stamp: datetime | None = None,
) -> DataFrame:
    """Load one batch (by default the next pending one, stamped with its arrival time); only the days it holds are rewritten."""
    lake = _lake(spark, tables_dir)
    if batch_id is None:
        nxt = next_pending_batch(lake)
        if nxt is None:
            return lake.fare_history
        batch_id, arrived = nxt
        stamp = stamp or arrived
    store = _daily_history(spark, lake.fare_history, "fare_history_load")
    L.load_batch_by_day(store, _landed(lake).clean_rows_of(batch_id), stamp, idempotent=idempotent)
    return store.read()


def load_fare_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the next pending batch into the history, stamped with its arrival time."""
    return load_next_batch(spark, tables_dir, idempotent=False)


def load_fare_batch_idempotent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the next pending batch with the idempotent rule: typed, deduplicated, NULL-safe matching."""
    return load_next_batch(spark, tables_dir, idempotent=True)


def maintain_price_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the next pending batch and bring the price totals up to date for the days it holds.

    The four mean price reports are then replaced from the totals, without
    reading the history. A batch that cannot be merged changes nothing.
    """
    lake = _lake(spark, tables_dir)
    store = _daily_history(spark, lake.fare_history, "fare_history_totals")
    totals = DailyTable(spark, unique_name("price_totals"), f"{new_work_dir(spark, 'price-totals')}/totals")
    totals.create(RP.price_totals(store.read()))
    nxt = next_pending_batch(lake)
    if nxt is not None:
        try:
            L.load_batch_with_totals(store, totals, _landed(lake).clean_rows_of(nxt[0]), nxt[1])
        except M.AmbiguousMatchError:
            pass
    publish_reports(spark, totals.read(), MEAN_PRICE_REPORTS)
    return totals.read().select("scrape_date", *RP.TOTAL_KEYS, "row_count", "priced_rows", "price_sum")


def latest_arrival(lake: FareLake) -> datetime:
    """The newest arrival time among landed batches, the default stamp of multi-batch loads."""
    return lake.scrape_batches.agg(F.max("received_at")).first()[0]


def _load_pending(
    spark: SparkSession, tables_dir: str, label: str, report: list[L.AttemptReport] | None = None
) -> VersionedTable:
    """The history after loading every uncommitted batch in arrival order, each attempt logged."""
    lake = _lake(spark, tables_dir)
    table = _history_table(spark, lake, label)
    log = L.LoadLog(spark, f"{new_work_dir(spark, 'load_log')}/load_log")
    lake.load_log.select(*L.LOG_SCHEMA.fieldNames()).write.parquet(log.path)
    L.resume_loads(table, _landed(lake), log, latest_arrival(lake), report=report)
    return table


def resume_fare_loads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart the loader: load every uncommitted batch in arrival order, logging each attempt."""
    return _load_pending(spark, tables_dir, "fare_history_resume").read()


def load_run_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart the loader and report what each attempt did: rows refreshed, rows inserted and the version holding them."""
    report: list[L.AttemptReport] = []
    _load_pending(spark, tables_dir, "fare_history_report", report)
    return spark.createDataFrame([astuple(r) for r in report], L.REPORT_SCHEMA)


def replay_all_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the history from nothing by loading every landed batch in arrival order."""
    lake = _lake(spark, tables_dir)
    table = VersionedTable(spark, unique_name("fare_history_replay"), f"{new_work_dir(spark, 'replay')}/fare_history")
    table.create(L.empty_history(spark))
    ids = L.ordered_batch_ids(lake.scrape_batches)
    L.load_all_in_order(table, _landed(lake), ids, latest_arrival(lake))
    return table.read()


def compact_fare_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the history with one row per business value, keeping the latest stamp."""
    lake = _lake(spark, tables_dir)
    table = _history_table(spark, lake, "fare_history_compact")
    table.publish(D.compact_history(table.read()))
    return table.read()


def withdraw_batches_job(spark: SparkSession, tables_dir: str, withdrawn: Iterable[int] | None = None) -> DataFrame:
    """Take deliveries back out of the history: by default those with another number of rows than declared."""
    lake = _lake(spark, tables_dir)
    if withdrawn is None:
        # One small number per faulty delivery.
        faulty = B.validate_batch_counts(lake.scrape_batches, lake.raw_fare_rows, lake.scrape_file_lines).where("not matches")
        withdrawn = [r["batch_id"] for r in faulty.select("batch_id").collect()]
    table = _history_table(spark, lake, "fare_history_withdrawn")
    table.publish(withdraw_batches(table.read(), lake.scrape_batches, lake.load_log, _clean_with_batch(lake), withdrawn))
    return table.read()


def create_fares_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the production fare table anew and move the history into it; rows that do not fit go to a reject table."""
    work = new_work_dir(spark, "fares")
    history = _lake(spark, tables_dir).fare_history.select(*schemas.STORED_COLUMNS)
    spark.sql(f"DROP TABLE IF EXISTS {FARES_TABLE}")
    create_fares_table(spark, FARES_TABLE, f"{work}/fares")
    set_table_description(spark, FARES_TABLE, "Prices of domestic flights, one row per price seen")
    append_fares(FARES_TABLE, history.where(fits_fares_table()))
    VersionedTable(spark, FARES_REJECTS_TABLE, f"{work}/rejects").create(history.where(~fits_fares_table()))
    return spark.table(FARES_TABLE)


def load_production_fares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the production table from the history and load all pending batches into it, converting strictly.

    Rows that do not convert go to a reject table with their batch and the reasons.
    """
    lake = _lake(spark, tables_dir)
    history = lake.fare_history.select(*schemas.STORED_COLUMNS)
    store = _daily_history(spark, history.where(fits_fares_table()), "production_fares")
    work = new_work_dir(spark, "production-fares")
    VersionedTable(spark, FARES_REJECTS_TABLE, f"{work}/history-rejects").create(history.where(~fits_fares_table()))
    log = L.LoadLog(spark, f"{work}/load_log")
    lake.load_log.select(*L.LOG_SCHEMA.fieldNames()).write.parquet(log.path)
    refused = L.load_strictly(store, _landed(lake), log, latest_arrival(lake))
    VersionedTable(spark, LOAD_REJECTS_TABLE, f"{work}/load-rejects").create(refused)
    return store.read()


def _route_price_table(history: DataFrame) -> DataFrame:
    """The route matrix with a map of arrival cities, so that new cities do not change the table's columns."""
    means = RP.avg_price_by_route(history).where("price is not null")
    prices = F.map_from_entries(F.collect_list(F.struct("arrival_city", "price")))
    return means.groupBy("departure_city").agg(prices.alias("prices"))


# Report tables by catalog name; publishing replaces each of them.
REPORTS = {
    "avg_price_by_route": RP.avg_price_by_route,
    "price_stats_by_hour": RP.price_stats_by_hour,
    "avg_price_by_lead_time": RP.avg_price_by_lead_time,
    "rank_airlines_by_price": RP.rank_airlines_by_price,
    "avg_price_by_route_airline": RP.avg_price_by_route_airline,
    "compare_airlines": lambda history: RP.compare_airlines(history, COMPARED_AIRLINES, min_airlines=2, n=15),
    "route_price_matrix": _route_price_table,
}


# Reports that need no more than price totals.
MEAN_PRICE_REPORTS = ("avg_price_by_route", "avg_price_by_lead_time", "avg_price_by_route_airline", "rank_airlines_by_price")


def publish_reports(spark: SparkSession, history: DataFrame, names: Iterable[str] = REPORTS) -> None:
    """Replace the named report tables by their reports on ``history``, or on its price totals where these suffice."""
    work = new_work_dir(spark, "reports")
    for name in names:
        VersionedTable(spark, name, f"{work}/{name}").create(REPORTS[name](history))


def publish_price_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the report tables from the current history, and list their prices in one table."""
    publish_reports(spark, _history(spark, tables_dir))
    keys = {
        "departure_city": "string",
        "arrival_city": "string",
        "airline": "string",
        "departure_hour": "int",
        "departure_date_distance": "int",
    }
    stacked = []
    for name in REPORTS:
        table = spark.table(name)
        if name != "route_price_matrix":
            copied = [F.col(k) if k in table.columns else F.lit(None).cast(kind).alias(k) for k, kind in keys.items()]
            price = F.col("mean" if name == "price_stats_by_hour" else "price").alias("price")
            stacked.append(table.select(F.lit(name).alias("report"), *copied, price))
    return reduce(DataFrame.unionByName, stacked)


def daily_fare_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled run: load all pending batches, then replace the report tables from the new history.

    Returns one row per report table, with its name, location and row count.
    """
    publish_reports(spark, _load_pending(spark, tables_dir, "fare_history_daily").read())
    written = []
    for name in REPORTS:
        location = VersionedTable(spark, name, "").location()
        counted = spark.table(name).agg(F.count("*").alias("row_count"))
        written.append(counted.select(F.lit(name).alias("report"), F.lit(location).alias("location"), "row_count"))
    return reduce(DataFrame.unionByName, written)


# --- The same results in DuckDB SQL over views of the lake tables. ------------

_NEXT_PENDING_SQL = (
    "(SELECT batch_id FROM scrape_batches WHERE batch_id NOT IN (SELECT batch_id FROM load_log "
    "WHERE status = 'committed' AND target_table = 'fare_history') ORDER BY received_at, batch_id LIMIT 1)"
)
_NEXT_STAMP_SQL = f"(SELECT received_at FROM scrape_batches WHERE batch_id = {_NEXT_PENDING_SQL})"
_NEXT_BATCH_CLEAN_SQL = C.clean_fares_sql(
    f"(SELECT * FROM ({B.BATCH_RAW_ROWS_SQL}) WHERE batch_id = {_NEXT_PENDING_SQL}) AS next_batch", with_batch=True
)
_ALL_BATCHES_CLEAN_SQL = C.clean_fares_sql(f"({B.BATCH_RAW_ROWS_SQL}) AS landed", with_batch=True)

# The history after loading the next pending batch, stamped with its arrival time.
LOAD_FARE_BATCH_SQL = M.load_batch_sql(_NEXT_BATCH_CLEAN_SQL, _NEXT_STAMP_SQL)
WITHDRAW_BATCHES_SQL = withdraw_batches_sql(
    _ALL_BATCHES_CLEAN_SQL, f"SELECT batch_id FROM ({B.VALIDATE_BATCH_COUNTS_SQL}) WHERE NOT matches"
)
LOAD_FARE_BATCH_IDEMPOTENT_SQL = M.load_batch_idempotent_sql(_NEXT_BATCH_CLEAN_SQL, _NEXT_STAMP_SQL)
MAINTAIN_PRICE_TOTALS_SQL = f"WITH loaded AS ({LOAD_FARE_BATCH_SQL}) {RP.PRICE_TOTALS_SQL.replace('FROM fare_history', 'FROM loaded')}"
MERGE_BATCH_SUMMARY_SQL = M.merge_summary_sql(_ALL_BATCHES_CLEAN_SQL)
DETECT_AMBIGUOUS_MATCHES_SQL = M.ambiguous_matches_sql(_ALL_BATCHES_CLEAN_SQL)
RECONCILE_COMMITTED_BATCHES_SQL = M.reconcile_sql(_ALL_BATCHES_CLEAN_SQL)
CONFORM_FARE_NAMES_SQL = conform_names_sql(C.CLEAN_FARES_SQL)
FARE_SNAPSHOT_REJECTS_SQL = C.storage_rejects_sql(
    C.clean_fares_sql(
        f"(SELECT * FROM raw_fare_rows UNION ALL BY NAME SELECT * EXCLUDE (line_no) FROM ({CSV.INGEST_SCRAPE_FILES_SQL})) AS landed",
        with_batch=True,
    )
)
