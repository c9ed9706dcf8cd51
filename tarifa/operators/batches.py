"""Batch bookkeeping: what landed, what is loaded, what still needs loading.

A batch's rows come from ``raw_fare_rows`` when the batch is Parquet, or
from its parsed CSV lines when it is CSV.  Every job here aggregates per
batch before joining to the batch table, so joins move one row per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifa import schemas
from tarifa.operators.cleaning import clean_fares, clean_fares_sql
from tarifa.operators.ranking import global_row_number
from tarifa.sources.csv_files import (
    CLASSIFIED_LINES_SQL,
    INGEST_SCRAPE_FILES_SQL,
    classify_lines,
    ingest_scrape_files,
)
from tarifa.session import materialize

HISTORY_TABLE = "fare_history"


def batch_raw_rows(batches: DataFrame, raw_rows: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Raw fare rows of every batch with ``batch_id``: Parquet rows, or parsed lines of CSV batches."""
    fmt = batches.select("batch_id", "file_format")
    parquet_ids = fmt.filter(F.col("file_format") == "parquet").select("batch_id")
    csv_ids = fmt.filter(F.col("file_format") == "csv").select("batch_id")
    from_parquet = raw_rows.join(parquet_ids, "batch_id", "left_semi").select(*schemas.RAW_COLUMNS, "batch_id")
    from_csv = (
        ingest_scrape_files(file_lines).join(csv_ids, "batch_id", "left_semi").select(*schemas.RAW_COLUMNS, "batch_id")
    )
    return from_parquet.unionByName(from_csv)


def batch_row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows of a batch; loads only need ``df.isEmpty()``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def committed_batches(load_log: DataFrame, target_table: str = HISTORY_TABLE) -> DataFrame:
    """Distinct batch ids with a committed load into ``target_table``."""
    return (
        load_log.filter((F.col("status") == "committed") & (F.col("target_table") == target_table))
        .select("batch_id")
        .distinct()
    )


def pending_batches(batches: DataFrame, load_log: DataFrame, target_table: str = HISTORY_TABLE) -> DataFrame:
    """Batches with no committed load, their attempts and last attempt, numbered in load order.

    The load order is arrival time, then batch id.
    """
    attempts = (
        load_log.filter(F.col("target_table") == target_table)
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max(F.struct("started_at", "run_id", "status")).alias("last"),
        )
    )
    pending = batches.join(committed_batches(load_log, target_table), "batch_id", "left_anti")
    joined = pending.join(attempts, "batch_id", "left").select(
        "batch_id",
        "received_at",
        "file_format",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        F.col("last.status").alias("last_status"),
        F.col("last.started_at").alias("last_started_at"),
    )
    return global_row_number(joined, [F.col("received_at"), F.col("batch_id")], "load_order")


def find_redelivered_files(batches: DataFrame) -> DataFrame:
    """Source files delivered under two or more batches, with their batch ids in arrival order."""
    ordered = F.struct("received_at", "batch_id")
    return (
        batches.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min(ordered).alias("first"),
            F.max("received_at").alias("last_received_at"),
            F.array_sort(F.collect_list(ordered)).alias("ordered"),
        )
        .filter(F.col("deliveries") >= 2)
        .select(
            "source_file",
            "deliveries",
            F.col("first.batch_id").alias("first_batch_id"),
            "last_received_at",
            F.col("ordered.batch_id").alias("batch_ids"),
        )
    )


def find_resent_batches(batches: DataFrame, raw_rows: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Batches whose whole content an earlier batch already brought, whatever their file name or row order.

    A batch's content is told by its row count and the sums of two 64-bit hashes
    over its rows, so batches of any size compare as one small row each. Empty
    text counts as NULL.
    """
    rows = batch_raw_rows(batches, raw_rows, file_lines)
    # Spark's hashes skip NULLs, so each value gets a mark and NULL another one.
    marked = [F.when(F.coalesce(F.col(c), F.lit("")) == "", "-").otherwise(F.concat(F.lit("="), c)) for c in schemas.RAW_COLUMNS]
    sums = [F.sum(F.xxhash64(F.lit(seed), *marked).cast("decimal(38,0)")).alias(f"sum{seed}") for seed in (1, 2)]
    content = ["row_count", "sum1", "sum2"]
    told = rows.groupBy("batch_id").agg(F.count("*").alias("row_count"), *sums)
    told = materialize(told.join(batches.select("batch_id", "received_at", "source_file"), "batch_id"), "batch-contents")
    first = told.groupBy(*content).agg(F.min(F.struct("received_at", "batch_id", "source_file")).alias("first"))
    return (
        told.join(first, content)
        .where(F.col("batch_id") != F.col("first.batch_id"))
        .select(
            "batch_id",
            F.col("first.batch_id").alias("first_batch_id"),
            "row_count",
            (F.col("source_file") != F.col("first.source_file")).alias("renamed"),
        )
    )


def validate_batch_counts(batches: DataFrame, raw_rows: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Declared against landed row counts per batch: Parquet rows, or CSV data lines well- or ill-formed."""
    parquet_counts = raw_rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("parquet_rows"))
    csv_counts = (
        classify_lines(file_lines)
        .filter(F.col("kind").isin("row", "malformed"))
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("csv_rows"))
    )
    joined = batches.join(parquet_counts, "batch_id", "left").join(csv_counts, "batch_id", "left")
    actual = F.coalesce(
        F.when(F.col("file_format") == "parquet", F.col("parquet_rows")).otherwise(F.col("csv_rows")), F.lit(0)
    ).cast("long")
    difference = actual - F.col("declared_rows").cast("long")
    return joined.select(
        "batch_id",
        "file_format",
        "declared_rows",
        actual.alias("actual_rows"),
        difference.alias("difference"),
        (difference == 0).alias("matches"),
    )


def batch_arrival_lag(batches: DataFrame, raw_rows: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Per batch: oldest and newest cleaned scrape date, and days from the newest to arrival."""
    rows = clean_fares(batch_raw_rows(batches, raw_rows, file_lines), keep=("batch_id",))
    spans = rows.groupBy("batch_id").agg(
        F.min("scrape_date").alias("oldest_scrape_date"), F.max("scrape_date").alias("newest_scrape_date")
    )
    return batches.join(spans, "batch_id", "left").select(
        "batch_id",
        "received_at",
        "oldest_scrape_date",
        "newest_scrape_date",
        F.datediff(F.to_date("received_at"), F.col("newest_scrape_date")).cast("int").alias("lag_days"),
    )


# --- DuckDB SQL over views named scrape_batches, load_log, raw_fare_rows, scrape_file_lines.

PENDING_BATCHES_SQL = (
    "WITH c AS (SELECT DISTINCT batch_id FROM load_log WHERE status = 'committed' "
    "AND target_table = 'fare_history'), a AS (SELECT batch_id, count(*) AS attempts, "
    "arg_max(status, (started_at, run_id)) AS last_status, max(started_at) AS last_started_at FROM load_log "
    "WHERE target_table = 'fare_history' GROUP BY batch_id) "
    "SELECT b.batch_id, b.received_at, b.file_format, coalesce(a.attempts, 0) AS attempts, a.last_status, "
    "a.last_started_at, CAST(row_number() OVER (ORDER BY b.received_at, b.batch_id) AS INTEGER) AS load_order "
    "FROM scrape_batches b LEFT JOIN a USING (batch_id) WHERE b.batch_id NOT IN (SELECT batch_id FROM c)"
)

FIND_REDELIVERED_FILES_SQL = (
    "SELECT source_file, count(*) AS deliveries, arg_min(batch_id, (received_at, batch_id)) AS first_batch_id, "
    "max(received_at) AS last_received_at, list(batch_id ORDER BY received_at, batch_id) AS batch_ids "
    "FROM scrape_batches GROUP BY source_file HAVING count(*) >= 2"
)

# Raw rows of every batch from the source its format names: Parquet rows or parsed CSV lines.
BATCH_RAW_ROWS_SQL = (
    "SELECT r.departure_city, r.arrival_city, r.scrape_date, r.departure_date, r.departure_date_distance, "
    "r.departure_time, r.arrival_time, r.airline, r.stops, r.price, r.batch_id FROM raw_fare_rows r "
    "JOIN scrape_batches b USING (batch_id) WHERE b.file_format = 'parquet' UNION ALL "
    "SELECT i.departure_city, i.arrival_city, i.scrape_date, i.departure_date, i.departure_date_distance, "
    "i.departure_time, i.arrival_time, i.airline, i.stops, i.price, i.batch_id FROM ("
    + INGEST_SCRAPE_FILES_SQL
    + ") i JOIN scrape_batches b USING (batch_id) WHERE b.file_format = 'csv'"
)

_CLASSIFIED_COUNTS_SQL = (
    f"SELECT batch_id, count(*) AS n FROM ({CLASSIFIED_LINES_SQL}) WHERE kind IN ('row', 'malformed') GROUP BY batch_id"
)
VALIDATE_BATCH_COUNTS_SQL = (
    "SELECT b.batch_id, b.file_format, b.declared_rows, "
    "CAST(coalesce(CASE WHEN b.file_format = 'parquet' THEN p.n ELSE c.n END, 0) AS BIGINT) AS actual_rows, "
    "CAST(coalesce(CASE WHEN b.file_format = 'parquet' THEN p.n ELSE c.n END, 0) - b.declared_rows AS BIGINT) "
    "AS difference, coalesce(CASE WHEN b.file_format = 'parquet' THEN p.n ELSE c.n END, 0) = b.declared_rows "
    "AS matches FROM scrape_batches b "
    "LEFT JOIN (SELECT batch_id, count(*) AS n FROM raw_fare_rows GROUP BY batch_id) p USING (batch_id) "
    f"LEFT JOIN ({_CLASSIFIED_COUNTS_SQL}) c USING (batch_id)"
)

BATCH_ARRIVAL_LAG_SQL = (
    f"WITH br AS ({BATCH_RAW_ROWS_SQL}), c AS ({clean_fares_sql('br', with_batch=True)}) "
    "SELECT b.batch_id, b.received_at, min(c.scrape_date) AS oldest_scrape_date, "
    "max(c.scrape_date) AS newest_scrape_date, "
    "CAST(CAST(b.received_at AS DATE) - max(c.scrape_date) AS INTEGER) AS lag_days "
    "FROM scrape_batches b LEFT JOIN c USING (batch_id) GROUP BY b.batch_id, b.received_at"
)

FIND_RESENT_BATCHES_SQL = (
    f"WITH r AS ({BATCH_RAW_ROWS_SQL}), c AS (SELECT batch_id, count(*) AS row_count, list_sort(list(["
    + ", ".join(f"coalesce(nullif({c}, ''), '')" for c in schemas.RAW_COLUMNS)
    + "])) AS content FROM r GROUP BY batch_id), f AS (SELECT b.batch_id, b.source_file, c.row_count, "
    "first_value(b.batch_id) OVER w AS first_batch_id, first_value(b.source_file) OVER w AS first_file "
    "FROM c JOIN scrape_batches b USING (batch_id) "
    "WINDOW w AS (PARTITION BY c.content ORDER BY b.received_at, b.batch_id)) "
    "SELECT batch_id, first_batch_id, row_count, source_file <> first_file AS renamed FROM f WHERE batch_id <> first_batch_id"
)
