"""Merging a cleaned batch into the stored fare history.

Matching rule (the production load): a source row matches a history row when
all ten business columns are equal, with cities, dates, lead days and airline
as stored, clocks compared after typing to ``HH:mm:ss``, stops compared as
numbers, and the stored INT price compared with the *untruncated* source
price.  Any NULL matches nothing.  Matched history rows get the new stamp,
unmatched source rows are inserted typed as stored, other rows keep theirs.
A history row matched by two source rows makes the load fail.

The idempotent option types and deduplicates the batch first and matches
the typed values with NULL-safe equality, so reloading changes only stamps.

Scale: the match is one equi-join on the ten keys.  Only history rows whose
scrape date occurs in the batch can match (the date is part of the key), so
the history is split by a semi join against the batch's distinct dates, a
set bounded by the calendar, and only those candidate rows are joined; every
other row passes through without a shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarifa import schemas
from tarifa.operators.cleaning import as_business_columns, type_as_stored
from tarifa.operators.dedupe import distinct_rows
from tarifa.session import materialize

KEYS = [f"m_{c}" for c in schemas.BUSINESS_COLUMNS]
KEY_HASHES = ["hash1", "hash2"]


class AmbiguousMatchError(RuntimeError):
    """Two source rows of one batch match the same history row; the load must not proceed."""


def _key_columns(exprs: dict[str, Column]) -> list[Column]:
    return [exprs[c].alias(f"m_{c}") for c in schemas.BUSINESS_COLUMNS]


def history_match_keys() -> list[Column]:
    """Match-key columns of stored history rows."""
    exprs = {c: F.col(c) for c in schemas.BUSINESS_COLUMNS}
    exprs["stops"] = F.col("stops").try_cast("int")
    exprs["price"] = F.col("price").cast("double")
    return _key_columns(exprs)


def _all_keys_present() -> Column:
    cond = F.lit(True)
    for k in KEYS:
        cond = cond & F.col(k).isNotNull()
    return cond


def _key_hashes(price: Column) -> list[Column]:
    """Two independent hashes of a match key without NULLs, with ``price`` as an INT."""
    return [F.xxhash64(F.lit(seed), *KEYS[:-1], price).alias(name) for seed, name in enumerate(KEY_HASHES)]


def distinct_source(clean: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct cleaned row (per ``keep`` group, such as a batch)."""
    return distinct_rows(clean.select(*keep, *schemas.CLEAN_COLUMNS), schemas.CLEAN_COLUMNS)


def source_key_counts(prepared: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per match key (and ``keep`` group): how many distinct source rows carry it; NULL keys left out."""
    return prepared.filter(_all_keys_present()).groupBy(*keep, *KEYS).agg(F.count(F.lit(1)).alias("source_matches"))


def keyed_history(history: DataFrame) -> DataFrame:
    """History rows with their match keys."""
    return history.select(*schemas.STORED_COLUMNS, *history_match_keys())


def split_candidates(history: DataFrame, dates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose scrape date is among ``dates``, all other rows, NULL dates included)."""
    # A batch's distinct scrape dates are bounded by the calendar, so broadcasting them is safe.
    small = F.broadcast(dates.select("scrape_date").filter(F.col("scrape_date").isNotNull()).distinct())
    return history.join(small, "scrape_date", "left_semi"), history.join(small, "scrape_date", "left_anti")


def _stamp(stamp: datetime | Column) -> Column:
    """A load stamp as a zone-free timestamp; parsed from text so no time zone shifts it."""
    return stamp if isinstance(stamp, Column) else F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz")


def ambiguous_keys(history: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Source keys carried by two or more source rows that some history row has."""
    multi = key_counts.filter(F.col("source_matches") >= 2)
    return multi.join(keyed_history(history).select(*KEYS), KEYS, "left_semi")


def prepared_source(clean: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct cleaned rows (per ``keep`` group), typed as stored, with their match keys.

    Clocks in the key are the typed clocks and the price is the untruncated
    one, so typing and keying share one projection.
    """
    source = distinct_source(clean, keep).withColumn("source_price", F.col("price").cast("double"))
    typed = as_business_columns(type_as_stored(source, keep=(*keep, "source_price")))
    keys = {c: F.col(c) for c in schemas.BUSINESS_COLUMNS}
    keys["stops"] = F.col("stops").cast("int")
    keys["price"] = F.col("source_price")
    return typed.select("*", *_key_columns(keys))


def merge_batch(history: DataFrame, clean: DataFrame, stamp: datetime | Column) -> DataFrame:
    """The history after merging the distinct cleaned rows of one batch (production rule).

    Raises ``AmbiguousMatchError`` before anything is written when two source
    rows match one history row.  Callers skip the write when the batch is empty.
    """
    return merge_prepared(history, materialize(prepared_source(clean), "batch-source"), stamp).drop("change")


def merge_prepared(history: DataFrame, source: DataFrame, stamp: datetime | Column) -> DataFrame:
    """``merge_batch`` for a written ``prepared_source``; ``change`` marks rows as refreshed or inserted."""
    counts = source_key_counts(source)
    candidates, untouched = split_candidates(history, source)
    if not ambiguous_keys(candidates, counts).isEmpty():
        raise AmbiguousMatchError("two source rows of the batch match the same history row")
    matched_keys = counts.select(*KEYS, F.lit(True).alias("matched"))
    flagged = keyed_history(candidates).join(matched_keys, KEYS, "left")
    refreshed = flagged.select(
        *schemas.BUSINESS_COLUMNS,
        F.when(F.col("matched"), _stamp(stamp)).otherwise(F.col("last_update")).alias("last_update"),
        F.when(F.col("matched"), "refreshed").alias("change"),
    )
    # Keys of the batch that the history holds: bounded by the batch, never by the history.
    matched = keyed_history(candidates).select(*KEYS).join(counts.select(*KEYS), KEYS, "left_semi").distinct()
    inserts = (
        source.join(matched, KEYS, "left_anti")
        .filter(~F.col("rejected"))
        .select(*schemas.BUSINESS_COLUMNS, _stamp(stamp).alias("last_update"), F.lit("inserted").alias("change"))
    )
    same = untouched.select(*schemas.STORED_COLUMNS, F.lit(None).cast("string").alias("change"))
    return same.unionByName(refreshed).unionByName(inserts)


def typed_distinct_source(clean: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned rows typed as stored, over-long rows rejected, then deduplicated (idempotent load)."""
    typed = as_business_columns(type_as_stored(clean, keep=keep)).filter(~F.col("rejected"))
    return typed.select(*keep, *schemas.BUSINESS_COLUMNS).dropDuplicates()


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Join condition: every column equal, NULLs equal."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def merge_batch_idempotent(history: DataFrame, clean: DataFrame, stamp: datetime | Column) -> DataFrame:
    """The history after an idempotent merge: typed, deduplicated, NULL-safe matching.

    Distinct typed rows can each match only their own equal history rows, so
    this merge cannot be ambiguous.
    """
    return merge_typed(history, materialize(typed_distinct_source(clean), "typed-batch"), stamp).drop("change")


def merge_typed(history: DataFrame, typed: DataFrame, stamp: datetime | Column) -> DataFrame:
    """``merge_batch_idempotent`` for a written ``typed_distinct_source``; ``change`` as in ``merge_prepared``."""
    candidates, untouched = split_candidates(history, typed)
    # NULL scrape dates match NULL-safely, so they are candidates too.
    null_dated = untouched.filter(F.col("scrape_date").isNull())
    candidates = candidates.unionByName(null_dated)
    untouched = untouched.filter(F.col("scrape_date").isNotNull())
    right = typed.select(*[F.col(c).alias(f"s_{c}") for c in schemas.BUSINESS_COLUMNS], F.lit(True).alias("matched"))
    cond = F.lit(True)
    for c in schemas.BUSINESS_COLUMNS:
        cond = cond & candidates[c].eqNullSafe(right[f"s_{c}"])
    flagged = candidates.join(right, cond, "left")
    refreshed = flagged.select(
        *[candidates[c] for c in schemas.BUSINESS_COLUMNS],
        F.when(F.col("matched"), _stamp(stamp)).otherwise(candidates["last_update"]).alias("last_update"),
        F.when(F.col("matched"), "refreshed").alias("change"),
    )
    existing = candidates.select(*schemas.BUSINESS_COLUMNS)
    inserts = typed.join(existing, null_safe_on(typed, existing, schemas.BUSINESS_COLUMNS), "left_anti").select(
        *schemas.BUSINESS_COLUMNS, _stamp(stamp).alias("last_update"), F.lit("inserted").alias("change")
    )
    same = untouched.select(*schemas.STORED_COLUMNS, F.lit(None).cast("string").alias("change"))
    return same.unionByName(refreshed).unionByName(inserts)


def merge_summary(history: DataFrame, clean_with_batch: DataFrame) -> DataFrame:
    """Per batch, judged alone against ``history``: source rows, refreshed, inserted, ambiguous.

    Only history rows on the batches' scrape dates are counted. Source rows are
    dealt by match key once, for counting them and for meeting the history.
    """
    source = materialize(prepared_source(clean_with_batch, keep=("batch_id",)), "batch-sources")
    source_rows = source.groupBy("batch_id").agg(F.count(F.lit(1)).alias("source_rows"))
    # Two 64-bit hashes stand for a key, so that its ten columns are not shuffled. Stored prices are
    # whole numbers, so only whole source prices can match.
    whole = F.col("m_price").try_cast("int")
    asking = source.filter(_all_keys_present() & (whole == F.col("m_price"))).select("batch_id", *_key_hashes(whole))
    counts = asking.repartition(*KEY_HASHES).groupBy("batch_id", *KEY_HASHES).agg(F.count(F.lit(1)).alias("source_matches"))
    candidates, _ = split_candidates(history, source)
    stored = keyed_history(candidates).filter(_all_keys_present()).select(*_key_hashes(F.col("price")))
    history_counts = stored.groupBy(*KEY_HASHES).agg(F.count(F.lit(1)).alias("history_rows"))
    matched = counts.join(history_counts, KEY_HASHES).groupBy("batch_id").agg(
        F.sum("history_rows").alias("refreshed"),
        F.sum("source_matches").alias("matched_sources"),
        F.max(F.col("source_matches") >= 2).alias("ambiguous"),
    )
    return source_rows.join(matched, "batch_id", "left").select(
        "batch_id",
        "source_rows",
        F.coalesce(F.col("refreshed"), F.lit(0)).cast("long").alias("refreshed"),
        (F.col("source_rows") - F.coalesce(F.col("matched_sources"), F.lit(0))).cast("long").alias("inserted"),
        F.coalesce(F.col("ambiguous"), F.lit(False)).alias("ambiguous"),
    )


def ambiguous_matches(history: DataFrame, clean_with_batch: DataFrame) -> DataFrame:
    """Per batch, the distinct history business values that two or more source rows match."""
    source = materialize(prepared_source(clean_with_batch, keep=("batch_id",)), "batch-sources")
    multi = source_key_counts(source, keep=("batch_id",)).filter(F.col("source_matches") >= 2)
    # Only history rows whose key two source rows share can be ambiguous; keep those before
    # taking distinct values, so the history is filtered, not deduplicated as a whole.
    values = (
        keyed_history(history)
        .join(multi.select(*KEYS), KEYS, "left_semi")
        .select(*schemas.BUSINESS_COLUMNS, *KEYS)
        .distinct()
    )
    return multi.join(values, KEYS).select("batch_id", *schemas.BUSINESS_COLUMNS, "source_matches")


def missing_from_history(history: DataFrame, clean_with_batch: DataFrame) -> DataFrame:
    """Per batch: distinct typed source rows, and how many equal no history row (NULLs equal)."""
    typed = materialize(typed_distinct_source(clean_with_batch, keep=("batch_id",)), "typed-batches")
    stored = history.select(*schemas.BUSINESS_COLUMNS)
    missing = typed.join(stored, null_safe_on(typed, stored, schemas.BUSINESS_COLUMNS), "left_anti")
    total = typed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("source_rows"))
    lost = missing.groupBy("batch_id").agg(F.count(F.lit(1)).alias("missing_rows"))
    return total.join(lost, "batch_id", "left").select(
        "batch_id",
        "source_rows",
        F.coalesce(F.col("missing_rows"), F.lit(0)).cast("long").alias("missing_rows"),
    )


# --- Row-level statements of the same rules in DuckDB SQL. -------------------------
# ``source`` is a relation of cleaned rows with batch_id; the statements read
# fare_history and judge every batch alone against it.

_B = schemas.BUSINESS_COLUMNS
_MATCH_SQL = (
    "s.departure_city = h.departure_city AND s.arrival_city = h.arrival_city AND s.scrape_date = h.scrape_date "
    "AND s.departure_date = h.departure_date AND s.departure_date_distance = h.departure_date_distance "
    "AND s.cleaned_departure_time = h.departure_time AND s.cleaned_arrival_time = h.arrival_time "
    "AND s.airline = h.airline AND s.source_stops = TRY_CAST(h.stops AS INTEGER) AND s.source_price = h.price"
)


def typed_source_sql(clean_sql: str) -> str:
    """DuckDB: distinct cleaned rows per batch, typed as stored, with the untruncated price and numeric stops."""
    from tarifa.operators.cleaning import sql_type_as_stored

    distinct = f"(SELECT DISTINCT * FROM ({clean_sql}))"
    return sql_type_as_stored(distinct, extra=", price AS source_price, stops AS source_stops, batch_id")


def load_batch_sql(clean_sql: str, stamp_sql: str) -> str:
    """DuckDB: the history after merging the cleaned rows of ``clean_sql`` (one batch) at ``stamp_sql``."""
    typed = typed_source_sql(clean_sql)
    refreshed = (
        f"SELECT {', '.join('h.' + c for c in _B)}, CASE WHEN EXISTS (SELECT 1 FROM st s WHERE {_MATCH_SQL}) "
        f"THEN {stamp_sql} ELSE h.last_update END AS last_update FROM fare_history h"
    )
    inserted = (
        "SELECT s.departure_city, s.arrival_city, s.scrape_date, s.departure_date, s.departure_date_distance, "
        "s.cleaned_departure_time, s.cleaned_arrival_time, s.airline, s.stops, s.price, "
        f"{stamp_sql} FROM st s WHERE NOT s.rejected AND NOT EXISTS (SELECT 1 FROM fare_history h WHERE {_MATCH_SQL})"
    )
    return f"WITH st AS ({typed}) {refreshed} UNION ALL {inserted}"


def load_batch_idempotent_sql(clean_sql: str, stamp_sql: str) -> str:
    """DuckDB: the history after an idempotent merge of ``clean_sql`` (one batch) at ``stamp_sql``."""
    from tarifa.operators.cleaning import sql_type_as_stored

    typed = sql_type_as_stored(f"({clean_sql})")
    same = " AND ".join(
        f"s.{'cleaned_' + c if c in ('departure_time', 'arrival_time') else c} IS NOT DISTINCT FROM h.{c}" for c in _B
    )
    distinct = (
        "SELECT DISTINCT departure_city, arrival_city, scrape_date, departure_date, departure_date_distance, "
        f"cleaned_departure_time, cleaned_arrival_time, airline, stops, price FROM ({typed}) WHERE NOT rejected"
    )
    return (
        f"WITH st AS ({distinct}) SELECT {', '.join('h.' + c for c in _B)}, CASE WHEN EXISTS "
        f"(SELECT 1 FROM st s WHERE {same}) THEN {stamp_sql} ELSE h.last_update END AS last_update "
        f"FROM fare_history h UNION ALL SELECT s.*, {stamp_sql} FROM st s "
        f"WHERE NOT EXISTS (SELECT 1 FROM fare_history h WHERE {same})"
    )


def merge_summary_sql(clean_sql: str) -> str:
    """DuckDB: per batch, distinct source rows, history rows refreshed, rows inserted, ambiguity."""
    typed = typed_source_sql(clean_sql)
    return (
        f"WITH st AS (SELECT *, row_number() OVER () AS sid FROM ({typed})), "
        "hk AS (SELECT *, row_number() OVER () AS hid FROM fare_history), "
        f"pairs AS (SELECT s.batch_id, s.sid, h.hid FROM st s JOIN hk h ON {_MATCH_SQL}), "
        "per_h AS (SELECT batch_id, hid, count(DISTINCT sid) AS n FROM pairs GROUP BY ALL), "
        "agg AS (SELECT batch_id, count(*) AS refreshed, bool_or(n >= 2) AS ambiguous FROM per_h GROUP BY batch_id), "
        "src AS (SELECT batch_id, count(*) AS source_rows, "
        "count(*) FILTER (WHERE sid NOT IN (SELECT sid FROM pairs)) AS inserted FROM st GROUP BY batch_id) "
        "SELECT b.batch_id, CAST(coalesce(src.source_rows, 0) AS BIGINT) AS source_rows, "
        "CAST(coalesce(agg.refreshed, 0) AS BIGINT) AS refreshed, CAST(coalesce(src.inserted, 0) AS BIGINT) AS inserted, "
        "coalesce(agg.ambiguous, false) AS ambiguous FROM scrape_batches b LEFT JOIN src USING (batch_id) "
        "LEFT JOIN agg USING (batch_id)"
    )


def ambiguous_matches_sql(clean_sql: str) -> str:
    """DuckDB: per batch, distinct history values matched by two or more distinct source rows."""
    typed = typed_source_sql(clean_sql)
    cols = ", ".join("h." + c for c in _B)
    return (
        f"WITH st AS (SELECT *, row_number() OVER () AS sid FROM ({typed})), "
        "hv AS (SELECT DISTINCT " + ", ".join(_B) + " FROM fare_history) "
        f"SELECT s.batch_id, {cols}, count(DISTINCT s.sid) AS source_matches FROM st s "
        f"JOIN hv h ON {_MATCH_SQL} GROUP BY s.batch_id, {cols} HAVING count(DISTINCT s.sid) >= 2"
    )


def reconcile_sql(clean_sql: str) -> str:
    """DuckDB: committed batches with their typed distinct rows and how many the history lacks."""
    from tarifa.operators.cleaning import sql_type_as_stored

    typed = sql_type_as_stored(f"({clean_sql})", extra=", batch_id")
    same = " AND ".join(
        f"s.{'cleaned_' + c if c in ('departure_time', 'arrival_time') else c} IS NOT DISTINCT FROM h.{c}" for c in _B
    )
    return (
        "WITH cb AS (SELECT DISTINCT batch_id FROM load_log WHERE status = 'committed' "
        "AND target_table = 'fare_history'), "
        "st AS (SELECT DISTINCT batch_id, departure_city, arrival_city, scrape_date, departure_date, "
        "departure_date_distance, cleaned_departure_time, cleaned_arrival_time, airline, stops, price "
        f"FROM ({typed}) WHERE NOT rejected), "
        "m AS (SELECT s.batch_id, count(*) AS source_rows, count(*) FILTER (WHERE NOT EXISTS "
        f"(SELECT 1 FROM fare_history h WHERE {same})) AS missing_rows FROM st s GROUP BY s.batch_id) "
        "SELECT cb.batch_id, CAST(coalesce(m.source_rows, 0) AS BIGINT) AS source_rows, "
        "CAST(coalesce(m.missing_rows, 0) AS BIGINT) AS missing_rows, coalesce(m.missing_rows, 0) = 0 AS complete "
        "FROM cb LEFT JOIN m USING (batch_id)"
    )


def _failing_batches(history: DataFrame, source: DataFrame) -> list[int]:
    """The ``seq`` of every batch that would fail, in load order.

    A batch fails if two of its source rows share the match key of a row that
    the history or an earlier batch has stored. An earlier batch stores nothing
    if it fails itself, so batches that share such keys are settled in load
    order, from one short list per batch; all others store their rows for certain.
    """
    counts = source.filter("asks").groupBy("seq", *KEY_HASHES).agg(F.count(F.lit(1)).alias("source_matches"))
    multi = materialize(counts.filter(F.col("source_matches") >= 2).select(*KEY_HASHES, "seq"), "shared-keys")
    # One row per batch; 0 stands for the starting history and for batches that cannot fail.
    doubtful = F.broadcast(multi.select(F.col("seq").alias("earlier")).distinct().withColumn("blocker", F.col("earlier")))
    asked = multi.select(*KEY_HASHES).distinct()
    stored = source.filter("keyed AND NOT rejected").select(*KEY_HASHES, "seq").unionByName(history.select(*KEY_HASHES, "seq"))
    holding = stored.join(asked, KEY_HASHES, "left_semi").withColumnRenamed("seq", "earlier")
    holding = holding.join(doubtful, "earlier", "left").na.fill(0, ["blocker"])
    # Of the batches that store a key for certain, the first one decides.
    holders = holding.groupBy(*KEY_HASHES, "blocker").agg(F.min("earlier").alias("earlier"))
    met = multi.join(holders, KEY_HASHES).filter(F.col("earlier") < F.col("seq"))
    failing: set[int] = set()
    for row in met.groupBy("seq").agg(F.collect_set("blocker").alias("blockers")).orderBy("seq").collect():
        if any(blocker not in failing for blocker in row["blockers"]):
            failing.add(row["seq"])
    return sorted(failing)


def merge_in_order(history: DataFrame, clean: DataFrame, read_both: bool = False) -> tuple[DataFrame, list[int], DataFrame]:
    """The result of merging many batches one after another, computed in one pass.

    ``clean`` holds cleaned rows with ``seq`` (1, 2, ... in load order) and
    ``stamp`` (the load stamp of that batch).  Loading batch after batch
    under the production rule has a closed form: a source row is inserted
    unless an earlier load (or the starting history) already stored a row
    with its match key, and a stored row's final stamp is that of the last
    later batch whose rows match it.  So two numbers per match key settle the
    whole sequence: the first batch that stores it and the last one that asks for it.

    Two 64-bit hashes stand for a match key. Rows are dealt by them once, and
    only those that can meet another one: rows with a NULL in their key and
    stored rows of other scrape dates stay where they are.

    Returns the history after all batches, and the ``seq`` of those that fail
    the ambiguity rule; these change nothing.  The third
    result counts, per ``seq``, the rows ``refreshed`` and ``inserted``; batches
    without any are left out. Callers that use both tables set ``read_both``, so
    that the merged rows are written once instead of being computed twice.
    """
    prepared = prepared_source(clean, keep=("seq", "stamp"))
    # Stored prices are whole numbers, so a row asks only with a whole price. It is stored under its truncated price.
    keyed = _all_keys_present() & F.col("price").isNotNull()
    source = prepared.select(
        *schemas.BUSINESS_COLUMNS, "seq", "stamp", "rejected", *_key_hashes(F.col("price")),
        keyed.alias("keyed"), (keyed & (F.col("price") == F.col("m_price"))).alias("asks"),
    )
    source = materialize(source, "ordered-sources")
    candidates, untouched = split_candidates(history, source)
    # The starting history counts as batch 0.
    start = keyed_history(candidates).select(
        *schemas.STORED_COLUMNS, F.lit(0).alias("seq"), F.lit(False).alias("rejected"), *_key_hashes(F.col("price")),
        _all_keys_present().alias("keyed"), F.lit(False).alias("asks"),
    )
    failing = _failing_batches(start.filter("keyed").select(*KEY_HASHES, "seq"), source)
    segment = source.filter(~F.col("seq").isin(failing)) if failing else source
    # One row per batch.
    stamps = F.broadcast(segment.select(F.col("seq").alias("last_seq"), "stamp").distinct())

    rows = start.unionByName(segment.drop("stamp"), allowMissingColumns=True)
    in_order = Window.partitionBy(*KEY_HASHES).orderBy("seq")
    whole_key = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    met = rows.filter("keyed").select(
        "*",
        F.min(F.when(~F.col("rejected"), F.col("seq"))).over(whole_key).alias("first_seq"),
        F.max(F.when(F.col("asks"), F.col("seq"))).over(whole_key).alias("match_seq"),
    )
    met = met.withColumn("stored", ~F.col("rejected") & (~F.col("asks") | (F.col("first_seq") == F.col("seq"))))
    # A batch that asks twice for a stored key fails, so each row that meets stored ones is its batch's only one.
    earlier = F.count_if("stored").over(in_order.rangeBetween(Window.unboundedPreceding, -1))
    result = [*schemas.STORED_COLUMNS, "seq", "stored"]
    met = met.select(*result, F.greatest("seq", "match_seq").alias("last_seq"), F.when(F.col("asks"), earlier).otherwise(0).alias("refreshed"))
    others = rows.filter("NOT keyed AND NOT rejected").withColumn("stored", F.lit(True))
    settled = met.unionByName(others.select(*result, F.col("seq").alias("last_seq"), F.lit(0).alias("refreshed")))
    if read_both:
        settled = materialize(settled, "merged-rows")
    merged = settled.filter("stored").join(stamps, "last_seq", "left").select(
        *schemas.BUSINESS_COLUMNS, F.coalesce("stamp", "last_update").alias("last_update")
    )
    effects = settled.filter("seq > 0").groupBy("seq").agg(F.sum("refreshed").alias("refreshed"), F.count_if("stored").alias("inserted"))
    return untouched.select(*schemas.STORED_COLUMNS).unionByName(merged), failing, effects.filter("refreshed > 0 OR inserted > 0")
