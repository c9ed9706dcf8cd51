"""Each job against its DuckDB statement of the same result, on the small and the odd table sets."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from tarifa.operators import batches as B
from tarifa.operators import cleaning as C
from tarifa.operators import dedupe as D
from tarifa.operators import flights as FL
from tarifa.operators import quality as Q
from tarifa.operators import reports as RP
from tarifa.operators import trips as TR
from tarifa.operators.price_index import FARE_PRICE_INDEX_SQL
from tarifa.operators.scrapers import COMPARE_SCRAPERS_SQL
from tarifa.plans import jobs
from tarifa.sources import csv_files as CSV
from tarifa.streaming import jobs as streams

CASES = {
    "clean_fares": (jobs.clean_fares_job, C.CLEAN_FARES_SQL),
    "clean_fares_corrected": (jobs.clean_fares_corrected_job, C.CLEAN_FARES_CORRECTED_SQL),
    "write_fare_snapshot": (jobs.write_fare_snapshot_job, C.WRITE_FARE_SNAPSHOT_SQL),
    "deduplicate_fares": (jobs.deduplicate_fares_job, D.deduplicate_fares_sql(C.CLEAN_FARES_SQL)),
    "duplicate_fare_groups": (jobs.duplicate_fare_groups_job, D.duplicate_fare_groups_sql(C.CLEAN_FARES_SQL)),
    "ingest_scrape_files": (jobs.ingest_scrape_files_job, CSV.INGEST_SCRAPE_FILES_SQL),
    "validate_raw_fares": (jobs.validate_raw_fares_job, Q.VALIDATE_RAW_FARES_SQL),
    "profile_raw_columns": (jobs.profile_raw_columns_job, Q.PROFILE_RAW_COLUMNS_SQL),
    "unparsed_price_values": (jobs.unparsed_price_values_job, Q.UNPARSED_PRICE_VALUES_SQL),
    "lead_unit_counts": (jobs.lead_unit_counts_job, Q.LEAD_UNIT_COUNTS_SQL),
    "value_shape_counts": (jobs.value_shape_counts_job, Q.VALUE_SHAPE_COUNTS_SQL),
    "avg_price_by_route": (jobs.avg_price_by_route_job, RP.AVG_PRICE_BY_ROUTE_SQL),
    "avg_price_by_lead_time": (jobs.avg_price_by_lead_time_job, RP.AVG_PRICE_BY_LEAD_TIME_SQL),
    "avg_price_by_route_airline": (jobs.avg_price_by_route_airline_job, RP.AVG_PRICE_BY_ROUTE_AIRLINE_SQL),
    "avg_price_by_stops": (jobs.avg_price_by_stops_job, RP.AVG_PRICE_BY_STOPS_SQL),
    "avg_price_by_route_lead_time": (jobs.avg_price_by_route_lead_time_job, RP.AVG_PRICE_BY_ROUTE_LEAD_TIME_SQL),
    "avg_price_by_days_ahead": (jobs.avg_price_by_days_ahead_job, RP.AVG_PRICE_BY_DAYS_AHEAD_SQL),
    "avg_price_by_departure_date": (jobs.avg_price_by_departure_date_job, RP.AVG_PRICE_BY_DEPARTURE_DATE_SQL),
    "avg_price_by_airline": (jobs.avg_price_by_airline_job, RP.AVG_PRICE_BY_AIRLINE_SQL),
    "avg_price_by_departure_weekday": (jobs.avg_price_by_departure_weekday_job, RP.AVG_PRICE_BY_DEPARTURE_WEEKDAY_SQL),
    "price_stats_by_hour": (jobs.price_stats_by_hour_job, RP.PRICE_STATS_BY_HOUR_SQL),
    "price_quartiles_by_route": (jobs.price_quartiles_by_route_job, RP.PRICE_QUARTILES_BY_ROUTE_SQL),
    "rank_airlines_by_price": (jobs.rank_airlines_by_price_job, RP.RANK_AIRLINES_BY_PRICE_SQL),
    "compare_airlines": (jobs.compare_airlines_job, RP.COMPARE_AIRLINES_SQL),
    "airlines_per_route": (jobs.airlines_per_route_job, RP.AIRLINES_PER_ROUTE_SQL),
    "cheapest_airline_per_route": (jobs.cheapest_airline_per_route_job, RP.CHEAPEST_AIRLINE_PER_ROUTE_SQL),
    "flag_price_outliers": (jobs.flag_price_outliers_job, RP.FLAG_PRICE_OUTLIERS_SQL),
    "missing_scrape_days": (jobs.missing_scrape_days_job, RP.MISSING_SCRAPE_DAYS_SQL),
    "history_load_audit": (jobs.history_load_audit_job, RP.HISTORY_LOAD_AUDIT_SQL),
    "latest_price_per_flight": (jobs.latest_price_per_flight_job, FL.LATEST_PRICE_PER_FLIGHT_SQL),
    "price_changes_per_flight": (jobs.price_changes_per_flight_job, FL.PRICE_CHANGES_PER_FLIGHT_SQL),
    "history_duplicate_rows": (jobs.history_duplicate_rows_job, D.HISTORY_DUPLICATE_ROWS_SQL),
    "compact_fare_history": (jobs.compact_fare_history_job, D.COMPACT_FARE_HISTORY_SQL),
    "cheapest_connections": (jobs.cheapest_connections_job, TR.CHEAPEST_CONNECTIONS_SQL),
    "cheapest_round_trips": (jobs.cheapest_round_trips_job, TR.CHEAPEST_ROUND_TRIPS_SQL),
    "fare_price_index": (jobs.fare_price_index_job, FARE_PRICE_INDEX_SQL),
    "compare_scrapers": (jobs.compare_scrapers_job, COMPARE_SCRAPERS_SQL),
    "savings_from_waiting": (jobs.savings_from_waiting_job, TR.SAVINGS_FROM_WAITING_SQL),
    "conform_fare_names": (jobs.conform_fare_names_job, jobs.CONFORM_FARE_NAMES_SQL),
    "fare_snapshot_rejects": (jobs.fare_snapshot_rejects_job, jobs.FARE_SNAPSHOT_REJECTS_SQL),
    "find_resent_batches": (jobs.find_resent_batches_job, B.FIND_RESENT_BATCHES_SQL),
    "pending_batches": (jobs.pending_batches_job, B.PENDING_BATCHES_SQL),
    "find_redelivered_files": (jobs.find_redelivered_files_job, B.FIND_REDELIVERED_FILES_SQL),
    "validate_batch_counts": (jobs.validate_batch_counts_job, B.VALIDATE_BATCH_COUNTS_SQL),
    "batch_arrival_lag": (jobs.batch_arrival_lag_job, B.BATCH_ARRIVAL_LAG_SQL),
    "merge_batch_summary": (jobs.merge_batch_summary_job, jobs.MERGE_BATCH_SUMMARY_SQL),
    "detect_ambiguous_matches": (jobs.detect_ambiguous_matches_job, jobs.DETECT_AMBIGUOUS_MATCHES_SQL),
    "reconcile_committed_batches": (jobs.reconcile_committed_batches_job, jobs.RECONCILE_COMMITTED_BATCHES_SQL),
    "withdraw_batches": (jobs.withdraw_batches_job, jobs.WITHDRAW_BATCHES_SQL),
    "load_fare_batch": (jobs.load_fare_batch_job, jobs.LOAD_FARE_BATCH_SQL),
    "maintain_price_totals": (jobs.maintain_price_totals_job, jobs.MAINTAIN_PRICE_TOTALS_SQL),
    "load_fare_batch_idempotent": (jobs.load_fare_batch_idempotent_job, jobs.LOAD_FARE_BATCH_IDEMPOTENT_SQL),
    "stream_route_mean_prices": (streams.stream_route_mean_prices_job, streams.STREAM_ROUTE_MEAN_PRICES_SQL),
    "stream_dedupe_fares": (streams.stream_dedupe_fares_job, streams.STREAM_DEDUPE_FARES_SQL),
    "stream_price_drops": (streams.stream_price_drops_job, streams.STREAM_PRICE_DROPS_SQL),
    "stream_late_rows": (streams.stream_late_rows_job, streams.STREAM_LATE_ROWS_SQL),
    "stream_daily_scrape_counts": (streams.stream_daily_scrape_counts_job, streams.STREAM_DAILY_SCRAPE_COUNTS_SQL),
    "stream_quarantine_raw_fares": (
        streams.stream_quarantine_raw_fares_job,
        streams.STREAM_QUARANTINE_RAW_FARES_SQL,
    ),
}

# Statements whose columns stand in another order than the job's.
ANY_ORDER = {"cheapest_connections"}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, table_set):
    from conftest import data_dir

    folder = data_dir(table_set)
    job, sql = CASES[name]
    found = job(spark, folder)
    con = duck(folder)
    assert_same_rows(found, con, f"SELECT {', '.join(found.columns)} FROM ({sql})" if name in ANY_ORDER else sql)
