"""Loading landed batches into the fare history.

One load: read the batch's raw rows (Parquet rows, or parsed CSV lines),
clean them, skip the write when nothing remains, merge into the current
history, and publish the result as a new table version.  A load that finds
two source rows matching one history row raises before writing, so the
table is left exactly as it was.

Loads of several batches behave as if run one after another in arrival
order, each starting from the table the previous one published, and every
attempt is appended to the load log (running, then committed or failed).  A
restart therefore loads exactly the batches the log does not show as
committed.  ``load_all_in_order`` computes that sequence in one pass instead
of one merge per batch, so a replay of thousands of batches writes the history
once, however many of them fail.
``load_in_order`` is the literal one-after-another form; the tests check
the one-pass loader against it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarifa import schemas
from tarifa.operators import batches as B
from tarifa.operators.cleaning import clean_fares, does_not_fit
from tarifa.operators.merge import (
    AmbiguousMatchError,
    merge_batch,
    merge_batch_idempotent,
    merge_in_order,
    merge_prepared,
    merge_typed,
    prepared_source,
    typed_distinct_source,
)
from tarifa.operators.quality import clean_strictly
from tarifa.operators.reports import price_totals
from tarifa.plans.storage import DailyTable, PartitionedFareHistory, VersionedTable, require_stamps
from tarifa.session import materialize, small_table

LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("target_table", T.StringType(), False),
        T.StructField("started_at", T.TimestampNTZType(), False),
        T.StructField("finished_at", T.TimestampNTZType(), True),
        T.StructField("status", T.StringType(), False),
    ]
)


@dataclass
class LandedBatches:
    """The landing tables a loader reads: batch list, Parquet rows and CSV lines."""

    batches: DataFrame
    raw_rows: DataFrame
    file_lines: DataFrame

    def raw_rows_of(self, batch_id: int) -> DataFrame:
        """Raw fare rows of one batch, from the source its file format names."""
        one = self.batches.filter(F.col("batch_id") == F.lit(batch_id))
        raw = self.raw_rows.filter(F.col("batch_id") == F.lit(batch_id))
        lines = self.file_lines.filter(F.col("batch_id") == F.lit(batch_id))
        return B.batch_raw_rows(one, raw, lines)

    def clean_rows_of(self, batch_id: int) -> DataFrame:
        return clean_fares(self.raw_rows_of(batch_id))


def load_batch_into(
    table: VersionedTable, clean: DataFrame, stamp: datetime, idempotent: bool = False
) -> bool:
    """Merge one cleaned batch into a versioned history table; False when the batch is empty."""
    if clean.isEmpty():
        return False
    merge = merge_batch_idempotent if idempotent else merge_batch
    table.publish(require_stamps(merge(table.read(), clean, stamp)))
    return True


@dataclass(frozen=True)
class LoadCounts:
    """What one load saw and did: cleaned rows, those that cannot be stored, changed history rows, and the scrape dates written."""

    cleaned: int
    rejected: int = 0
    refreshed: int = 0
    inserted: int = 0
    days: tuple[date | None, ...] = field(default=(), compare=False)


def load_batch_by_day(store: PartitionedFareHistory, clean: DataFrame, stamp: datetime, idempotent: bool = False) -> LoadCounts:
    """Merge one cleaned batch, reading and writing only the scrape dates it contains.

    The batch is cleaned once. All counts are taken while its rows and the new
    days are written, so they cost no further pass. An empty batch writes
    nothing, and an ambiguous one raises before the table changes.
    """
    read, done = Observation(), Observation()
    counts = [F.count(F.lit(1)).alias("cleaned"), F.count_if(does_not_fit()).alias("rejected")]
    counted = clean.observe(read, *counts)
    source = materialize(typed_distinct_source(counted) if idempotent else prepared_source(counted), "batch-source")
    # A batch's scrape dates are bounded by the calendar.
    days = [r["scrape_date"] for r in source.select("scrape_date").distinct().collect()]
    if not days:
        return LoadCounts(**clean.agg(*counts).first().asDict())
    merged = (merge_typed if idempotent else merge_prepared)(store.read_days(days), source, stamp)
    changes = [F.count_if(F.col("change") == change).alias(change) for change in ("refreshed", "inserted")]
    store.replace_days(merged.observe(done, *changes))
    try:
        return LoadCounts(**read.get, **done.get, days=tuple(days))
    except Py4JJavaError:
        # Spark keeps no counts of a write that it found to be empty.
        return LoadCounts(**read.get, days=tuple(days))


def load_batch_with_totals(
    store: PartitionedFareHistory,
    totals: DailyTable,
    clean: DataFrame,
    stamp: datetime,
    summarize: Callable[[DataFrame], DataFrame] = price_totals,
) -> LoadCounts:
    """Merge one cleaned batch, then renew the totals of the scrape dates it contains.

    ``totals`` holds ``summarize`` of the history, which must keep each
    scrape date apart. Only the loaded days are read again, so reports from the
    totals stay cheap however long the history is.
    """
    counts = load_batch_by_day(store, clean, stamp)
    if counts.days:
        totals.replace_days(summarize(store.read_days(list(counts.days))))
    return counts


@dataclass(frozen=True)
class AttemptReport:
    """What one load attempt did; ``table_version`` is the folder of the version that holds it, if it changed anything."""

    batch_id: int
    status: str
    refreshed: int = 0
    inserted: int = 0
    table_version: str | None = None


REPORT_SCHEMA = "batch_id BIGINT, status STRING, refreshed BIGINT, inserted BIGINT, table_version STRING"


class LoadLog:
    """A Parquet load log with one row per attempt.

    Files are only added: an attempt is written as running when it starts, and
    again with its end. ``read`` shows each attempt's latest state.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def append(self, attempts: list[tuple]) -> None:
        """Write attempts, each (run_id, batch_id, target_table, started_at, finished_at, status), in one job."""
        if attempts:
            self.spark.createDataFrame(attempts, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        written = self.spark.read.schema(LOG_SCHEMA).parquet(self.path)
        state = F.struct((F.col("status") != "running").alias("ended"), *[F.col(c) for c in LOG_SCHEMA.fieldNames()[1:]])
        latest = written.groupBy("run_id").agg(F.max(state).alias("s"))
        return latest.select("run_id", "s.*").select(*LOG_SCHEMA.fieldNames())

    def close_published(self, table: VersionedTable | PartitionedFareHistory) -> None:
        """Mark attempts as committed that ``table`` holds but whose end was not logged before a stop."""
        runs = table.published_runs()
        if runs:
            left = self.read().where((F.col("status") == "running") & F.col("run_id").between(*runs)).collect()
            self.append([(*r[:4], datetime.now(), "committed") for r in left])


def ordered_batch_ids(batch_list: DataFrame) -> list[int]:
    """Batch ids in arrival order (received_at, then batch_id).

    The list holds one id per batch, the loop's work plan, not fare rows.
    """
    return [r.batch_id for r in batch_list.orderBy("received_at", "batch_id").select("batch_id").collect()]


def load_in_order(
    table: VersionedTable,
    landed: LandedBatches,
    batch_ids: list[int],
    stamp: datetime,
    log: LoadLog | None = None,
    target: str = B.HISTORY_TABLE,
    first_run_id: int = 1,
) -> dict[int, str]:
    """Load the batches one after another; returns each batch's outcome.

    A failed batch leaves the table as it was and the next one continues
    from it.  With a log, each attempt is recorded as running, then as
    committed or failed.
    """
    outcomes: dict[int, str] = {}
    run_id = first_run_id
    for batch_id in batch_ids:
        started = datetime.now()
        if log is not None:
            log.append([(run_id, batch_id, target, started, None, "running")])
        try:
            loaded = load_batch_into(table, landed.clean_rows_of(batch_id), stamp)
            status = "committed"
            outcomes[batch_id] = "committed" if loaded else "empty"
        except AmbiguousMatchError:
            status = "failed"
            outcomes[batch_id] = "failed"
        if log is not None:
            log.append([(run_id, batch_id, target, started, datetime.now(), status)])
        run_id += 1
    return outcomes


def load_all_in_order(
    table: VersionedTable | PartitionedFareHistory,
    landed: LandedBatches,
    batch_ids: list[int],
    stamp: datetime,
    log: LoadLog | None = None,
    target: str = B.HISTORY_TABLE,
    first_run_id: int = 1,
    report: list[AttemptReport] | None = None,
    clean_rows: DataFrame | None = None,
) -> dict[int, str]:
    """Load the batches in the given order with the same result as one load after another.

    All batches are merged in one pass (``merge_in_order``) and published as
    one new version; failing batches are left out, as a sequential load would
    leave the table unchanged.  All attempts are logged as running before the
    merge, failed ones before the new version is published, and the others as
    committed after it.  A list
    given as ``report`` gets one entry per attempt.  ``clean_rows``, cleaned
    rows with ``batch_id``, take the place of the landed ones; a table stored
    by day needs them, and then only their scrape dates are read and written.
    """
    if not batch_ids:
        return {}
    runs = {batch_id: first_run_id + i for i, batch_id in enumerate(batch_ids)}
    started = datetime.now()

    def note(ids: list[int], status: str) -> None:
        ended = None if status == "running" else datetime.now()
        if log is not None:
            log.append([(runs[b], b, target, started, ended, status) for b in ids])

    note(batch_ids, "running")
    # One row per batch.
    order = F.broadcast(small_table(table.spark, [(b, i) for i, b in enumerate(batch_ids, start=1)], "batch_id BIGINT, seq INT"))
    if clean_rows is None:
        wanted = landed.batches.join(order, "batch_id", "left_semi")
        rows = B.batch_raw_rows(wanted, landed.raw_rows, landed.file_lines.join(order, "batch_id", "left_semi"))
        clean = clean_fares(rows, keep=("batch_id",)).join(order, "batch_id")
        history, publish = table.read(), table.publish
    else:
        clean = clean_rows.join(order, "batch_id")
        # Scrape dates are bounded by the calendar.
        history = table.read_days([r["scrape_date"] for r in clean.select("scrape_date").distinct().collect()])
        publish = table.replace_days
    clean = clean.withColumn("stamp", F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz")).drop("batch_id")
    merged, failing, effects = merge_in_order(history, clean, report is not None)
    failed = [batch_ids[seq - 1] for seq in failing]
    outcomes = dict.fromkeys(batch_ids, "committed") | dict.fromkeys(failed, "failed")
    done = [b for b in batch_ids if outcomes[b] == "committed"]
    # One row per batch, read before the new version replaces the history it counts.
    counts = {} if report is None else {r.seq: (r.refreshed, r.inserted) for r in effects.collect()}
    note(failed, "failed")
    if done:
        publish(require_stamps(merged), (runs[done[0]], runs[done[-1]]))
    if report is not None:
        version = table.location().rsplit("/", 1)[-1]
        for seq, batch_id in enumerate(batch_ids, start=1):
            changed = counts.get(seq, (0, 0))
            report.append(AttemptReport(batch_id, outcomes[batch_id], *changed, version if any(changed) else None))
    note(done, "committed")
    return outcomes


def load_strictly(
    store: PartitionedFareHistory, landed: LandedBatches, load_log: LoadLog, stamp: datetime, on_error: str = "reject"
) -> DataFrame:
    """Load all pending batches without turning unreadable dates or clocks into NULL; returns the refused rows.

    With ``reject``, rows that do not convert are left out and the others of
    their batch are loaded. With ``fail``, a batch with such a row changes
    nothing, is logged as failed, and the next batch follows. The refused rows
    carry ``batch_id`` and ``reasons``. Only the scrape dates of the loaded rows are rewritten.
    """
    if on_error not in ("reject", "fail"):
        raise ValueError("on_error must be 'reject' or 'fail'")
    load_log.close_published(store)
    attempts = load_log.read()
    pending = landed.batches.join(B.committed_batches(attempts), "batch_id", "left_anti")
    next_run = (attempts.agg(F.max("run_id")).first()[0] or 0) + 1
    ids = ordered_batch_ids(pending)
    rows = B.batch_raw_rows(pending, landed.raw_rows, landed.file_lines)
    rows = materialize(clean_strictly(rows), "strict-rows")
    refused, fitting = rows.where(F.size("reasons") > 0), rows.where(F.size("reasons") == 0).drop("reasons")
    if on_error == "fail":
        broken = {r["batch_id"] for r in refused.select("batch_id").distinct().collect()}
        failed = [b for b in ids if b in broken]
        now = datetime.now()
        load_log.append([(next_run + i, b, B.HISTORY_TABLE, now, now, "failed") for i, b in enumerate(failed)])
        ids, next_run = [b for b in ids if b not in broken], next_run + len(failed)
    load_all_in_order(store, landed, ids, stamp, load_log, first_run_id=next_run, clean_rows=fitting)
    return refused


def resume_loads(
    table: VersionedTable,
    landed: LandedBatches,
    load_log: LoadLog,
    stamp: datetime,
    target: str = B.HISTORY_TABLE,
    report: list[AttemptReport] | None = None,
) -> dict[int, str]:
    """Load every batch without a committed attempt in the log, in arrival order, logging each.

    If an earlier run stopped after publishing but before logging it, the
    published version tells which batches it holds, and they are not loaded again.
    """
    load_log.close_published(table)
    pending = landed.batches.join(B.committed_batches(load_log.read(), target), "batch_id", "left_anti")
    ids = ordered_batch_ids(pending)
    next_run = load_log.read().agg(F.max("run_id")).first()[0] or 0
    return load_all_in_order(table, landed, ids, stamp, load_log, target, next_run + 1, report)


def empty_history(spark: SparkSession) -> DataFrame:
    """A fare history with no rows."""
    return spark.createDataFrame([], schemas.STORED_SCHEMA)
