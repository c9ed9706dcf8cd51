"""Shapes of the physical plans: no shuffle in cleaning, no Python in any job, partial aggregation."""

from __future__ import annotations

import re

import pytest

from tarifa import schemas
from tarifa.operators import cleaning as C
from tarifa.operators import quality as Q
from tarifa.operators.dedupe import deduplicate_fares, duplicate_fare_groups, number_duplicates
from tarifa.operators.merge import distinct_source, merge_in_order
from tarifa.plans import jobs
from tarifa.session import small_table
from tarifa.sources.tables import FareLake


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_exchange(spark, sf0001):
    from tarifa.operators.cleaning import clean_fares
    from tarifa.sources.tables import read_table

    plan = plan_text(clean_fares(read_table(spark, sf0001, "raw_fare_rows")))
    assert "Exchange" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


@pytest.mark.parametrize(
    "job",
    [
        jobs.clean_fares_job,
        jobs.deduplicate_fares_job,
        jobs.validate_raw_fares_job,
        jobs.ingest_scrape_files_job,
        jobs.avg_price_by_route_job,
        jobs.price_stats_by_hour_job,
        jobs.rank_airlines_by_price_job,
        jobs.compare_airlines_job,
        jobs.latest_price_per_flight_job,
        jobs.merge_batch_summary_job,
        jobs.load_fare_batch_job,
    ],
)
def test_no_python_in_plans(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_reports_aggregate_before_the_shuffle(spark, sf0001):
    df = jobs.avg_price_by_route_job(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") >= 2


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = jobs.avg_price_by_route_job(spark, sf0001)
    plan = plan_text(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line][0]
    assert "last_update" not in scan and "airline" not in scan


def test_latest_price_uses_hash_aggregation(spark, sf0001):
    df = jobs.latest_price_per_flight_job(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_typing_stays_in_one_compiled_method(spark, sf0001):
    """The JVM interprets methods above 8,000 bytes, which makes typing several times slower."""
    typed = C.type_as_stored(C.clean_fares(FareLake(spark, sf0001).raw_fare_rows))
    code = spark._jvm.PythonSQLUtils.explainString(typed._jdf.queryExecution(), "codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000


def test_merging_many_batches_shuffles_no_match_keys(spark, sf0001):
    lake = FareLake(spark, sf0001)
    clean = C.clean_fares(lake.raw_fare_rows).selectExpr("*", "1 AS seq", "TIMESTAMP_NTZ'2020-01-01' AS stamp")
    merged, _, effects = merge_in_order(lake.fare_history, clean)
    for df in (merged, effects):
        dealt_by = re.findall(r"hashpartitioning\((\w+)#", plan_text(df))
        assert "hash1" in dealt_by and not [column for column in dealt_by if column.startswith("m_")]


def test_rules_are_checked_once_for_both_outputs(spark, sf0001):
    for part in Q.split_by_rules(FareLake(spark, sf0001).raw_fare_rows):
        assert "RLIKE" not in plan_text(part)


def test_numbering_does_not_shuffle_rows_for_the_counts_of_earlier_partitions(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(number_duplicates(C.clean_fares(FareLake(spark, sf0001).raw_fare_rows), schemas.CLEAN_COLUMNS))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_merging_many_batches_deals_whole_rows_by_match_key_once(spark, sf0001):
    lake = FareLake(spark, sf0001)
    clean = C.clean_fares(lake.raw_fare_rows).selectExpr("*", "1 AS seq", "TIMESTAMP_NTZ'2020-01-01' AS stamp")
    merged, _, _ = merge_in_order(lake.fare_history, clean)
    assert plan_text(merged).count("hashpartitioning(hash1#") == 1


@pytest.mark.parametrize("group", [deduplicate_fares, duplicate_fare_groups, distinct_source])
def test_fares_are_dealt_before_copies_are_grouped(spark, sf0001, group):
    """Grouping the rows of an input file first would hold nearly all of them in one task's memory."""
    plan = plan_text(group(C.clean_fares(FareLake(spark, sf0001).raw_fare_rows)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "HashAggregate" not in plan.partition("Exchange hashpartitioning")[2]


def test_small_tables_are_part_of_the_plan(spark):
    rows = [(1, None), (2, "b")]
    table = small_table(spark, rows, "batch_id BIGINT, landed_file STRING")
    assert [tuple(r) for r in table.collect()] == rows
    assert "LocalTableScan" in plan_text(table) and "Scan ExistingRDD" not in plan_text(table)
