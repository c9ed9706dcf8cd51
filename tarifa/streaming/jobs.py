"""Structured Streaming jobs over landed raw fares.

Every job reads the landing folder as a file stream (whole landed batches, many
in a trigger), keeps its progress in a checkpoint folder, and runs with the
``availableNow`` trigger: it processes everything landed so far, in order,
and stops.  Rerun with the same checkpoint, it continues where it stopped.

Outputs written through ``foreachBatch`` go to one folder per epoch that is
overwritten when the epoch is replayed after a failure, so a restart neither
drops nor repeats rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarifa import schemas
from tarifa.operators import cleaning as C
from tarifa.operators import quality as Q
from tarifa.operators.merge import merge_in_order, null_safe_on
from tarifa.plans.storage import PartitionedFareHistory, VersionedTable, require_stamps, unique_name
from tarifa.session import materialize, new_work_dir, small_table
from tarifa.sources.tables import FareLake
from tarifa.streaming.landing import land_batches, read_landed_stream

ROUTE = ["departure_city", "arrival_city"]

# Event time is the scrape day; rows more than this many days older than the
# newest day of earlier batches are late.
WATERMARK_DAYS = 2


def _run(query_builder, checkpoint: str, state_partitions: int | None = None) -> None:
    """Run a stream over everything landed so far and wait for it.

    A stateful stream keeps the shuffle partition count it starts with for
    the life of its checkpoint; ``state_partitions`` sets it (the session
    setting is restored once the query has started).
    """
    spark = SparkSession.getActiveSession()
    previous = spark.conf.get("spark.sql.shuffle.partitions") if state_partitions else None
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        if previous is not None:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _state_partitions(spark: SparkSession, wanted: int | None) -> int:
    """State store partitions for a stateful stream: one per core unless told otherwise."""
    return wanted or spark.sparkContext.defaultParallelism


def _epoch_dir(root: str, epoch: int) -> str:
    return f"{root}/epoch={epoch:09d}"


# --- Running route means ---------------------------------------------------------


def route_mean_prices(clean: DataFrame) -> DataFrame:
    """Per route (both cities non-NULL): rows, priced rows and mean price."""
    routed = clean.filter(F.col("departure_city").isNotNull() & F.col("arrival_city").isNotNull())
    return routed.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("price").alias("priced_rows"),
        F.avg("price").alias("price"),
    )


def stream_route_mean_prices(
    spark: SparkSession, landing_dir: str, work: str, state_partitions: int | None = None
) -> DataFrame:
    """Maintain per-route means while raw fares stream in; returns the final table."""
    result = f"{work}/route_means"

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    means = route_mean_prices(C.clean_fares(read_landed_stream(spark, landing_dir)))
    _run(
        means.writeStream.outputMode("complete").foreachBatch(write),
        f"{work}/checkpoint",
        _state_partitions(spark, state_partitions),
    )
    return spark.read.parquet(result)


# --- Deduplication across the whole stream ----------------------------------------


def stream_dedupe_fares(
    spark: SparkSession, landing_dir: str, work: str, state_partitions: int | None = None
) -> DataFrame:
    """Emit each distinct cleaned row once, with the batch that first brought it.

    The rows emitted by earlier triggers are the stream's memory: a trigger takes the
    distinct rows of its batches and leaves out those. ``state_partitions`` limits
    the number of files a trigger adds.
    """
    out = f"{work}/distinct_fares"

    def write(batch: DataFrame, epoch: int) -> None:
        # One row per landed batch.
        landed = batch.groupBy("landed_file", "batch_id").agg(F.min("landed_at").alias("landed_at"))
        landed = landed.orderBy("landed_at", "landed_file", "batch_id").collect()
        places = [(place, r["landed_file"], r["batch_id"]) for place, r in enumerate(landed)]
        order = F.broadcast(small_table(spark, places, "place INT, landed_file STRING, first_batch_id BIGINT"))
        clean = C.clean_fares(batch, keep=("landed_file", "batch_id"))
        placed = clean.join(order, (clean["landed_file"] == order["landed_file"]) & clean["batch_id"].eqNullSafe(order["first_batch_id"]))
        fresh = placed.groupBy(*schemas.CLEAN_COLUMNS).agg(F.min("place").alias("place"))
        if _exists(spark, out):
            seen = spark.read.schema(schema).parquet(out).where(F.col("epoch") < epoch)
            fresh = fresh.join(seen, null_safe_on(fresh, seen, schemas.CLEAN_COLUMNS), "left_anti")
        fresh = fresh.join(order, "place").select(*schemas.CLEAN_COLUMNS, "first_batch_id")
        fresh = fresh.coalesce(state_partitions) if state_partitions else fresh
        fresh.write.mode("overwrite").parquet(_epoch_dir(out, epoch))

    schema = C_SCHEMA_WITH_EPOCH.replace("epoch INT", "first_batch_id BIGINT, epoch INT")
    _run(read_landed_stream(spark, landing_dir).writeStream.foreachBatch(write), f"{work}/checkpoint")
    return _read_or_empty(spark, out, schema).drop("epoch")


# --- Price drops ----------------------------------------------------------------------

FLIGHT = ["departure_city", "arrival_city", "airline", "departure_date", "cleaned_departure_time"]

PRICE_DROP_SCHEMA = (
    "batch_id BIGINT, departure_city STRING, arrival_city STRING, airline STRING, departure_date DATE, "
    "cleaned_departure_time STRING, scrape_date DATE, previous_price DOUBLE, price DOUBLE"
)


def remembered_prices(sightings: DataFrame) -> DataFrame:
    """The sightings that replace a flight's remembered price, each with the ``previous_price``.

    ``sightings`` holds a flight's lowest price per batch and scrape date, and
    with a NULL ``received_at`` the one remembered before. A batch's newest date
    counts, and only if it is later than all before.
    """
    arrival = Window.partitionBy(*FLIGHT).orderBy("received_at", "batch_id", F.desc("scrape_date"))
    first_of_batch = ~F.lag("batch_id").over(arrival).eqNullSafe(F.col("batch_id")) | F.col("batch_id").isNull()
    newest = sightings.withColumn("newest", first_of_batch).where("newest")
    before = F.max("scrape_date").over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    later = newest.withColumn("before", before).where("before IS NULL OR scrape_date > before")
    return later.withColumn("previous_price", F.lag("price").over(arrival))


def stream_price_drops(
    spark: SparkSession, landing_dir: str, arrivals: DataFrame, work: str, state_partitions: int | None = None
) -> DataFrame:
    """Emit an alert whenever a flight's newest price is lower than the one remembered for it.

    Of each batch, a flight's lowest price on its newest scrape date counts. It is
    remembered if that date is later than the remembered one, so late and re-sent
    rows raise no alert. Rows lacking a part of the flight, a scrape date or a
    price above 0 are left out. ``arrivals`` holds each batch's ``received_at``,
    which orders batches that share a trigger. Each trigger adds the prices it
    remembers to a folder of its own, dealt by flight to ``state_partitions`` if given.
    """
    out = f"{work}/remembered_prices"
    schema = PRICE_DROP_SCHEMA + ", epoch INT"
    received = F.broadcast(arrivals.select("batch_id", "received_at"))

    def write(batch: DataFrame, epoch: int) -> None:
        clean = C.clean_fares(batch, keep=("batch_id",))
        priced = clean.dropna(subset=[*FLIGHT, "scrape_date"]).where("price > 0").join(received, "batch_id")
        seen = priced.groupBy(*FLIGHT, "received_at", "batch_id", "scrape_date").agg(F.min("price").alias("price"))
        if _exists(spark, out):
            earlier = spark.read.schema(schema).parquet(out).where(F.col("epoch") < epoch)
            last = earlier.groupBy(*FLIGHT).agg(F.max(F.struct("scrape_date", "price")).alias("last"))
            seen = seen.unionByName(last.select(*FLIGHT, "last.*"), allowMissingColumns=True)
        dealt = seen.repartition(state_partitions, *FLIGHT) if state_partitions else seen.repartition(*FLIGHT)
        changes = remembered_prices(dealt).where("batch_id IS NOT NULL")
        changes.select("batch_id", *FLIGHT, "scrape_date", "previous_price", "price").write.mode("overwrite").parquet(
            _epoch_dir(out, epoch)
        )

    _run(read_landed_stream(spark, landing_dir).writeStream.foreachBatch(write), f"{work}/checkpoint")
    return _read_or_empty(spark, out, schema).drop("epoch").where("price < previous_price")


# --- Watermarks on scrape date ------------------------------------------------------


def _with_watermarks(spark: SparkSession, counts: DataFrame, epoch: int, maxima: str) -> DataFrame:
    """Add each landed file's ``watermark`` to ``counts``, which hold its scrape dates; NULL for none.

    The watermark is the newest scrape date of all files landed earlier minus two
    days.  Spark's own watermark filters late rows against the value of one
    trigger earlier and is the same for all files of a trigger, so the jobs
    below keep each epoch's newest date themselves.
    """
    newest = None
    if _exists(spark, maxima):
        newest = spark.read.parquet(maxima).filter(F.col("epoch") < epoch).agg(F.max("max_scrape_date")).first()[0]
    # One row per landed file.
    files = counts.groupBy("landed_file").agg(F.min("landed_at").alias("landed_at"), F.max("scrape_date").alias("newest"))
    watermarks = []
    for r in files.orderBy("landed_at", "landed_file").collect():
        watermarks.append((r["landed_file"], newest and newest - timedelta(days=WATERMARK_DAYS)))
        newest = max(filter(None, (newest, r["newest"])), default=None)
    small_table(spark, [(newest,)], "max_scrape_date DATE").coalesce(1).write.mode("overwrite").parquet(
        _epoch_dir(maxima, epoch)
    )
    return counts.join(F.broadcast(small_table(spark, watermarks, "landed_file STRING, watermark DATE")), "landed_file")


def _counts_by_file(batch: DataFrame, *keys: str) -> DataFrame:
    """How many cleaned rows each landed file holds per scrape date and ``keys``."""
    clean = C.clean_fares(batch, keep=("batch_id", "landed_at", "landed_file"))
    return materialize(
        clean.groupBy("landed_at", "landed_file", "scrape_date", *keys).agg(F.count(F.lit(1)).alias("row_count")), "stream-counts"
    )


def stream_late_rows(spark: SparkSession, landing_dir: str, work: str) -> DataFrame:
    """Rows later than a two-day watermark on scrape date, per batch and scrape date."""
    maxima = f"{work}/epoch_max"
    late = f"{work}/late_rows"

    def write(batch: DataFrame, epoch: int) -> None:
        counts = _with_watermarks(spark, _counts_by_file(batch, "batch_id"), epoch, maxima)
        counts.filter(F.col("scrape_date") < F.col("watermark")).select(
            "batch_id", "scrape_date", "watermark", F.col("row_count").alias("late_rows")
        ).write.mode("overwrite").parquet(_epoch_dir(late, epoch))

    _run(read_landed_stream(spark, landing_dir).writeStream.foreachBatch(write), f"{work}/checkpoint")
    schema = "batch_id BIGINT, scrape_date DATE, watermark DATE, late_rows BIGINT, epoch INT"
    return _read_or_empty(spark, late, schema).drop("epoch")


def _exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _hadoop_fs(spark, path)
    return fs.exists(jpath)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _hadoop_fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def stream_daily_scrape_counts(spark: SparkSession, landing_dir: str, work: str) -> DataFrame:
    """Rows per route and scrape day, dropping rows later than a two-day watermark.

    Each epoch writes the on-time counts of its own rows per day and route;
    the result sums them, so a day's count grows while its rows are on time.
    """
    maxima = f"{work}/epoch_max"
    partial = f"{work}/day_counts"

    def write(batch: DataFrame, epoch: int) -> None:
        counts = _with_watermarks(spark, _counts_by_file(batch, *ROUTE), epoch, maxima)
        on_time = counts.dropna(subset=["scrape_date", *ROUTE]).filter("watermark IS NULL OR scrape_date >= watermark")
        on_time.groupBy("scrape_date", *ROUTE).agg(F.sum("row_count").alias("row_count")).write.mode("overwrite").parquet(
            _epoch_dir(partial, epoch)
        )

    _run(read_landed_stream(spark, landing_dir).writeStream.foreachBatch(write), f"{work}/checkpoint")
    schema = "scrape_date DATE, departure_city STRING, arrival_city STRING, row_count BIGINT, epoch INT"
    counts = _read_or_empty(spark, partial, schema)
    return counts.groupBy("scrape_date", *ROUTE).agg(F.sum("row_count").cast("long").alias("row_count"))


# --- Quarantine -----------------------------------------------------------------------


def stream_quarantine_raw_fares(spark: SparkSession, landing_dir: str, work: str) -> DataFrame:
    """Route rule-breaking rows (with reasons) to a quarantine sink and pass the rest on cleaned."""
    quarantine = f"{work}/quarantine"
    cleaned = f"{work}/clean_fares"

    def write(batch: DataFrame, epoch: int) -> None:
        good, bad = Q.split_by_rules(batch)
        bad.select("batch_id", *schemas.RAW_COLUMNS, "reasons").write.mode("overwrite").parquet(
            _epoch_dir(quarantine, epoch)
        )
        C.clean_fares(good).write.mode("overwrite").parquet(_epoch_dir(cleaned, epoch))

    _run(read_landed_stream(spark, landing_dir).writeStream.foreachBatch(write), f"{work}/checkpoint")
    return spark.read.schema(C_SCHEMA_WITH_EPOCH).parquet(cleaned).drop("epoch")


C_SCHEMA_WITH_EPOCH = (
    "departure_city STRING, arrival_city STRING, scrape_date DATE, departure_date DATE, "
    "departure_date_distance INT, cleaned_departure_time STRING, cleaned_arrival_time STRING, "
    "airline STRING, stops INT, price DOUBLE, epoch INT"
)


# --- Continuous loads -----------------------------------------------------------------


def _in_arrival_order(batch: DataFrame, arrivals: DataFrame) -> DataFrame:
    """A trigger's cleaned rows with ``seq``, the place of their batch in arrival order, and its arrival as ``stamp``."""
    # One row per batch.
    ordered = arrivals.join(batch.select("batch_id").distinct(), "batch_id", "left_semi").orderBy("received_at", "batch_id").collect()
    places = [(r["batch_id"], seq, r["received_at"]) for seq, r in enumerate(ordered, start=1)]
    order = small_table(batch.sparkSession, places, "batch_id BIGINT, seq INT, stamp TIMESTAMP_NTZ")
    clean = C.clean_fares(batch, keep=("batch_id",)).join(F.broadcast(order), "batch_id").drop("batch_id")
    return materialize(clean, "stream-rows")


def stream_fare_loads(
    spark: SparkSession, landing_dir: str, table: VersionedTable, arrivals: DataFrame, work: str
) -> None:
    """Merge each landed batch into ``table`` once, in arrival order, stamped with its arrival time.

    Each epoch publishes a table version whose folder name carries the epoch;
    a replayed epoch finds its version already published and skips the load,
    so a restart neither repeats nor skips a batch.  Batches inside one epoch
    are never split, and change the table as if loaded one after another.
    """

    def load(batch: DataFrame, epoch: int) -> None:
        marker = f"epoch-{epoch:09d}"
        if _current_location(spark, table.name).rstrip("/").endswith(marker):
            return
        clean = _in_arrival_order(batch, arrivals)
        if clean.isEmpty():
            return
        merged, _, _ = merge_in_order(table.read(), clean)
        path = f"{table.root}/{marker}"
        require_stamps(merged).write.mode("overwrite").parquet(path)
        spark.sql(f"ALTER TABLE {table.name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table.name)

    _run(read_landed_stream(spark, landing_dir).writeStream.foreachBatch(load), f"{work}/checkpoint")


def stream_fare_loads_partitioned(
    spark: SparkSession, landing_dir: str, store: PartitionedFareHistory, arrivals: DataFrame, work: str
) -> None:
    """Merge each landed batch into a scrape-date-partitioned history, rewriting only the days it holds.

    Each epoch first stages the new contents of the partitions its batches
    touch (as if loaded one after another in arrival order, each stamped with its
    arrival time), then marks the staged folder ready, then replaces those
    partitions from it.  A replayed epoch with a ready stage only re-applies
    the same stage, so a restart neither repeats nor skips a batch.
    """

    def load(batch: DataFrame, epoch: int) -> None:
        stage = f"{work}/stages/epoch={epoch:09d}"
        ready, fs = _hadoop_fs(spark, f"{stage}/_READY")
        if not fs.exists(ready):
            clean = _in_arrival_order(batch, arrivals)
            # An epoch's scrape dates are bounded by the calendar.
            days = [r["scrape_date"] for r in clean.select("scrape_date").distinct().collect()]
            if not days:
                return
            merged, _, _ = merge_in_order(store.read_days(days), clean)
            store.write_days(merged, stage)
            fs.create(ready, True).close()
        store.switch_to(stage)

    _run(read_landed_stream(spark, landing_dir).writeStream.foreachBatch(load), f"{work}/checkpoint")


def _current_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r.col_name == "Location":
            return r.data_type
    return ""


# --- Jobs over a lake folder --------------------------------------------------------------


def _landed(spark: SparkSession, tables_dir: str, label: str) -> tuple[FareLake, str, str]:
    lake = FareLake(spark, tables_dir)
    work = new_work_dir(spark, label)
    landing = f"{work}/landing"
    land_batches(spark, lake.raw_fare_rows, lake.scrape_batches, landing)
    return lake, landing, work


def stream_route_mean_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the landed Parquet batches as a stream and keep running mean prices per route."""
    _, landing, work = _landed(spark, tables_dir, "stream-route-means")
    return stream_route_mean_prices(spark, landing, work)


def stream_dedupe_fares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the landed batches as a stream and emit each distinct cleaned row once, with its first batch."""
    _, landing, work = _landed(spark, tables_dir, "stream-dedupe")
    return stream_dedupe_fares(spark, landing, work)


def stream_price_drops_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the landed batches as a stream and list every drop of a flight's newest price, to alert travellers."""
    lake, landing, work = _landed(spark, tables_dir, "stream-price-drops")
    return stream_price_drops(spark, landing, lake.scrape_batches, work)


def stream_late_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the landed batches as a stream and report rows later than the two-day scrape-date watermark."""
    _, landing, work = _landed(spark, tables_dir, "stream-late-rows")
    return stream_late_rows(spark, landing, work)


def stream_daily_scrape_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the landed batches as a stream and count on-time rows per route and scrape day."""
    _, landing, work = _landed(spark, tables_dir, "stream-daily-counts")
    return stream_daily_scrape_counts(spark, landing, work)


def stream_quarantine_raw_fares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the landed batches as a stream, quarantining rule-breaking rows and cleaning the rest."""
    _, landing, work = _landed(spark, tables_dir, "stream-quarantine")
    return stream_quarantine_raw_fares(spark, landing, work)


def stream_fare_loads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuously load landed batches into a copy of the history partitioned by scrape date."""
    lake, landing, work = _landed(spark, tables_dir, "stream-loads")
    store = PartitionedFareHistory(spark, unique_name("fare_history_stream"), f"{work}/fare_history")
    store.create(lake.fare_history)
    stream_fare_loads_partitioned(spark, landing, store, lake.scrape_batches.select("batch_id", "received_at"), work)
    return store.read()



# --- The final results in DuckDB SQL over views named raw_fare_rows and scrape_batches.

_CLEAN_WITH_BATCH_SQL = C.clean_fares_sql(with_batch=True)
_ARRIVAL_SQL = (
    "SELECT batch_id, received_at, row_number() OVER (ORDER BY received_at, batch_id) AS seq FROM scrape_batches "
    "WHERE batch_id IN (SELECT batch_id FROM raw_fare_rows)"
)
_WATERMARK_SQL = (
    f"WITH c AS ({_CLEAN_WITH_BATCH_SQL}), a AS ({_ARRIVAL_SQL}), "
    "bm AS (SELECT a.seq, a.batch_id, max(c.scrape_date) AS m FROM a LEFT JOIN c USING (batch_id) "
    "GROUP BY a.seq, a.batch_id), "
    "wm AS (SELECT batch_id, CAST(max(m) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) "
    "- INTERVAL 2 DAY AS DATE) AS watermark FROM bm) "
)

STREAM_ROUTE_MEAN_PRICES_SQL = (
    f"SELECT departure_city, arrival_city, count(*) AS row_count, count(price) AS priced_rows, "
    f"avg(price) AS price FROM ({C.CLEAN_FARES_SQL}) WHERE departure_city IS NOT NULL "
    "AND arrival_city IS NOT NULL GROUP BY ALL"
)

STREAM_DEDUPE_FARES_SQL = (
    f"WITH c AS ({_CLEAN_WITH_BATCH_SQL}), a AS ({_ARRIVAL_SQL}) "
    f"SELECT {', '.join(schemas.CLEAN_COLUMNS)}, arg_min(batch_id, seq) AS first_batch_id "
    f"FROM c JOIN a USING (batch_id) GROUP BY {', '.join(schemas.CLEAN_COLUMNS)}"
)

_FLIGHT_SQL = ", ".join(FLIGHT)
# A batch's sighting replaces the remembered one if its date is later than all before; then prices are compared.
STREAM_PRICE_DROPS_SQL = (
    f"WITH c AS ({_CLEAN_WITH_BATCH_SQL}), a AS ({_ARRIVAL_SQL}), "
    f"days AS (SELECT seq, batch_id, {_FLIGHT_SQL}, scrape_date, min(price) AS price FROM c JOIN a USING (batch_id) "
    f"WHERE price > 0 AND scrape_date IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in FLIGHT)} GROUP BY ALL), "
    f"newest AS (SELECT * FROM days QUALIFY row_number() OVER (PARTITION BY {_FLIGHT_SQL}, seq ORDER BY scrape_date DESC) = 1), "
    f"kept AS (SELECT * FROM newest QUALIFY coalesce(scrape_date > max(scrape_date) OVER (PARTITION BY {_FLIGHT_SQL} "
    "ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)), "
    f"steps AS (SELECT *, lag(price) OVER (PARTITION BY {_FLIGHT_SQL} ORDER BY seq) AS previous_price FROM kept) "
    f"SELECT batch_id, {_FLIGHT_SQL}, scrape_date, previous_price, price FROM steps WHERE price < previous_price"
)

STREAM_LATE_ROWS_SQL = (
    _WATERMARK_SQL + "SELECT c.batch_id, c.scrape_date, wm.watermark, count(*) AS late_rows "
    "FROM c JOIN wm USING (batch_id) WHERE c.scrape_date < wm.watermark GROUP BY ALL"
)

STREAM_DAILY_SCRAPE_COUNTS_SQL = (
    _WATERMARK_SQL + "SELECT c.scrape_date, c.departure_city, c.arrival_city, count(*) AS row_count "
    "FROM c JOIN wm USING (batch_id) WHERE c.scrape_date IS NOT NULL AND c.departure_city IS NOT NULL "
    "AND c.arrival_city IS NOT NULL AND (wm.watermark IS NULL OR c.scrape_date >= wm.watermark) GROUP BY ALL"
)

STREAM_QUARANTINE_RAW_FARES_SQL = (
    "WITH good AS (SELECT * EXCLUDE (reasons) FROM (" + Q.VALIDATE_RAW_FARES_SQL.replace(
        "WHERE len(reasons) > 0", "WHERE len(reasons) = 0") + ")) "
    + C.clean_fares_sql(source="good")
)
