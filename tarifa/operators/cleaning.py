"""Whole-table cleaning of raw fares, and typing of cleaned fares as stored.

``clean_fares`` is a single projection over a filter: it adds no shuffle, so
at any scale it runs inside the scan tasks and Catalyst fuses it into one
code-generated stage.  The SQL constants below state the same rules in
DuckDB's dialect and serve as independent checks of the DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarifa import schemas
from tarifa.functions import cleaning as fn


def filter_valid_rows(raw: DataFrame) -> DataFrame:
    """Keep rows whose lead text is non-NULL with a non-digit, and whose stops is non-NULL."""
    lead = F.col("departure_date_distance")
    return raw.filter(lead.isNotNull() & fn.has_non_digit(lead) & F.col("stops").isNotNull())


def _strict(value: Column, raw: Column, what: str) -> Column:
    """``value``, but fail the job when non-empty raw text could not be read."""
    unreadable = raw.isNotNull() & (F.trim(raw) != "") & value.isNull()
    return F.when(unreadable, F.raise_error(F.concat(F.lit(f"unreadable {what}: "), raw))).otherwise(value)


def clean_fares(
    raw: DataFrame,
    fix_midnight: bool = False,
    arrival_fallback: bool = True,
    keep: tuple[str, ...] = (),
    on_error: str = "null",
) -> DataFrame:
    """Raw fare text to cleaned fare rows, one per usable raw row, repeats kept.

    ``fix_midnight`` reads 12 o'clock am times as hour 00, and
    ``arrival_fallback=False`` leaves a missing arrival NULL instead of taking
    the departure text.  Columns named in ``keep`` (such as ``batch_id``) are
    carried through unchanged after the ten cleaned columns.  With
    ``on_error="raise"`` a date or clock text that cannot be read fails the
    job instead of becoming NULL, as a strict database conversion would.

    The clocks are computed in three projections (clock text, hour, result)
    so each regular expression runs once per row; the projections still run
    in one generated stage.
    """
    parts = filter_valid_rows(raw).select(
        F.col("departure_city"),
        F.col("arrival_city"),
        fn.day_first_date("scrape_date").alias("scrape_date"),
        fn.day_first_date("departure_date").alias("departure_date"),
        fn.lead_time_days("departure_date_distance").alias("departure_date_distance"),
        F.col("scrape_date").alias("_raw_scrape_date"),
        F.col("departure_date").alias("_raw_departure_date"),
        F.col("departure_time").alias("_dep"),
        F.col("arrival_time").alias("_arr"),
        fn.clock_text("departure_time").alias("_dep_clock"),
        fn.clock_text("arrival_time").alias("_arr_clock"),
        F.col("airline"),
        fn.stop_count("stops").alias("stops"),
        fn.price_value("price").alias("price"),
        *[F.col(c) for c in keep],
    )
    hours = parts.select(
        "*", fn.clock_hour("_dep_clock").alias("_dep_hour"), fn.clock_hour("_arr_clock").alias("_arr_hour")
    )
    arrival_missing = F.col("_arr").isNull() | ~fn.has_digit("_arr")
    fallback = F.col("_dep") if arrival_fallback else F.lit(None).cast("string")
    departure = fn.clean_clock_from("_dep", "_dep_clock", "_dep_hour", fix_midnight)
    arrival = F.when(arrival_missing, fallback).otherwise(
        fn.clean_clock_from("_arr", "_arr_clock", "_arr_hour", fix_midnight)
    )
    scrape, flown = F.col("scrape_date"), F.col("departure_date")
    if on_error == "raise":
        departure = _strict(departure, F.col("_dep"), "departure time")
        arrival = _strict(arrival, F.col("_arr"), "arrival time")
        scrape = _strict(scrape, F.col("_raw_scrape_date"), "scrape date")
        flown = _strict(flown, F.col("_raw_departure_date"), "departure date")
    elif on_error != "null":
        raise ValueError("on_error must be 'null' or 'raise'")
    return hours.select(
        "departure_city",
        "arrival_city",
        scrape.alias("scrape_date"),
        flown.alias("departure_date"),
        "departure_date_distance",
        departure.alias("cleaned_departure_time"),
        arrival.alias("cleaned_arrival_time"),
        "airline",
        "stops",
        "price",
        *keep,
    )


def stored_price(c: Column | str) -> Column:
    """Price truncated toward zero to an INT; NULL stays NULL, out-of-range gives NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast("int")


def does_not_fit() -> Column:
    """True for cleaned rows that cannot be stored: a city or airline is too wide, or the price no INT."""
    rejected = F.col("price").isNotNull() & stored_price("price").isNull()
    for c in schemas.WIDTH_LIMITED_COLUMNS:
        rejected = rejected | F.coalesce(F.length(c) > schemas.TEXT_WIDTH, F.lit(False))
    return rejected


def type_as_stored(clean: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned fares with the production types, keeping the ``cleaned_*`` names.

    Adds ``rejected``: true when a city or airline is wider than the stored
    30 characters, or a price lies outside the INT range.  Such rows cannot be
    stored; writers route them to a reject table.
    """
    return clean.select(
        "departure_city",
        "arrival_city",
        "scrape_date",
        "departure_date",
        "departure_date_distance",
        fn.stored_clock("cleaned_departure_time").alias("cleaned_departure_time"),
        fn.stored_clock("cleaned_arrival_time").alias("cleaned_arrival_time"),
        "airline",
        F.col("stops").cast("string").alias("stops"),
        stored_price("price").alias("price"),
        does_not_fit().alias("rejected"),
        *keep,
    )


def storage_reasons() -> Column:
    """The sorted reasons why a cleaned row does not fit the stored types; NULLs always fit."""
    price = F.col("price")
    reasons = [F.when(F.length(c) > schemas.TEXT_WIDTH, f"{c}_too_long") for c in schemas.WIDTH_LIMITED_COLUMNS]
    reasons.append(F.when(price.isNotNull() & stored_price(price).isNull(), "price_out_of_range"))
    return F.array_sort(F.array_compact(F.array(*reasons)))


def storage_rejects(clean: DataFrame) -> DataFrame:
    """Cleaned rows that do not fit the stored types, with their ``reasons``."""
    return clean.withColumn("reasons", storage_reasons()).where(F.size("reasons") > 0)


def as_business_columns(typed: DataFrame) -> DataFrame:
    """Rename the typed ``cleaned_*`` clocks to the history's column names."""
    return typed.withColumnRenamed("cleaned_departure_time", "departure_time").withColumnRenamed(
        "cleaned_arrival_time", "arrival_time"
    )


# --- The same rules in DuckDB SQL, over a view named raw_fare_rows. ---------

_SQL_DATE = (
    "CASE WHEN trim({c}) = '' THEN DATE '1900-01-01' "
    r"WHEN regexp_matches(trim({c}), '^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$') "
    "THEN CAST(try_strptime(trim({c}), '%d.%m.%Y') AS DATE) END"
)

_SQL_LEAD_N = (
    "(CASE WHEN regexp_extract({c}, '^([0-9]*)', 1) = '' THEN 0 "
    "ELSE TRY_CAST(regexp_extract({c}, '^([0-9]*)', 1) AS INTEGER) END)"
)
_SQL_LEAD_UNIT = "lower(trim(regexp_replace({c}, '^[0-9]+', '')))"
_SQL_LEAD = (
    "CAST(CASE WHEN {u} IN ('week', 'weeks') THEN {n} * 7 WHEN {u} IN ('month', 'months') THEN {n} * 30 "
    "ELSE 0 END AS INTEGER)"
)

_SQL_CLOCK_TEXT = "trim(regexp_extract({c}, '(?s)^(.*[0-9])', 1))"
_SQL_CLOCK_RE = "'^([0-9]{1,2}):([0-5][0-9])(:([0-5][0-9]))?$'"
_SQL_CLEAN_CLOCK = (
    "CASE WHEN {c} IS NULL THEN NULL "
    "WHEN NOT regexp_matches({c}, '[0-9]') THEN trim({c}) "
    "WHEN regexp_matches({k}, " + _SQL_CLOCK_RE + ") "
    "AND TRY_CAST(regexp_extract({k}, " + _SQL_CLOCK_RE + ", 1) AS INTEGER) <= 23 THEN "
    "lpad(CAST(CASE WHEN lower(right({c}, 2)) = 'pm' AND NOT starts_with({k}, '12') "
    "THEN (TRY_CAST(regexp_extract({k}, " + _SQL_CLOCK_RE + ", 1) AS INTEGER) + 12) % 24 "
    "{midnight}"
    "ELSE TRY_CAST(regexp_extract({k}, " + _SQL_CLOCK_RE + ", 1) AS INTEGER) END AS VARCHAR), 2, '0') "
    "|| ':' || regexp_extract({k}, " + _SQL_CLOCK_RE + ", 2) END"
)
_SQL_MIDNIGHT = "WHEN lower(right({c}, 2)) = 'am' AND starts_with({k}, '12') THEN 0 "

_SQL_STOPS = (
    "CASE WHEN regexp_extract(stops, '([0-9])', 1) = '' THEN 0 "
    "ELSE TRY_CAST(regexp_extract(stops, '([0-9])', 1) AS INTEGER) END"
)
_SQL_PRICE = (
    "CASE WHEN trim(price) = '' THEN CAST(0 AS DOUBLE) "
    "WHEN regexp_matches(trim(price), '" + fn.PRICE_PATTERN + "') "
    "AND isfinite(TRY_CAST(trim(price) AS DOUBLE)) THEN TRY_CAST(trim(price) AS DOUBLE) END"
)


def _sql_clean_clock(c: str, fix_midnight: bool) -> str:
    k = _SQL_CLOCK_TEXT.replace("{c}", c)
    midnight = _SQL_MIDNIGHT.replace("{c}", c).replace("{k}", k) if fix_midnight else ""
    return _SQL_CLEAN_CLOCK.replace("{midnight}", midnight).replace("{k}", k).replace("{c}", c)


def _sql_clean_select(fix_midnight: bool, arrival_fallback: bool, extra: str = "", source: str = "raw_fare_rows") -> str:
    lead = (
        _SQL_LEAD.replace("{u}", _SQL_LEAD_UNIT).replace("{n}", _SQL_LEAD_N).replace("{c}", "departure_date_distance")
    )
    fallback = "departure_time" if arrival_fallback else "CAST(NULL AS VARCHAR)"
    arrival = (
        f"CASE WHEN arrival_time IS NULL OR NOT regexp_matches(arrival_time, '[0-9]') THEN {fallback} "
        f"ELSE {_sql_clean_clock('arrival_time', fix_midnight)} END"
    )
    return (
        "SELECT departure_city, arrival_city, "
        f"{_SQL_DATE.replace('{c}', 'scrape_date')} AS scrape_date, "
        f"{_SQL_DATE.replace('{c}', 'departure_date')} AS departure_date, "
        f"{lead} AS departure_date_distance, "
        f"{_sql_clean_clock('departure_time', fix_midnight)} AS cleaned_departure_time, "
        f"{arrival} AS cleaned_arrival_time, "
        f"airline, {_SQL_STOPS} AS stops, {_SQL_PRICE} AS price{extra} "
        f"FROM {source} "
        "WHERE departure_date_distance IS NOT NULL AND regexp_matches(departure_date_distance, '[^0-9]') "
        "AND stops IS NOT NULL"
    )


# Cleaned fares: the ten cleaned columns of every usable raw row.
CLEAN_FARES_SQL = _sql_clean_select(fix_midnight=False, arrival_fallback=True)

# Cleaned fares with 12 o'clock am read as 00 and no arrival fallback.
CLEAN_FARES_CORRECTED_SQL = _sql_clean_select(fix_midnight=True, arrival_fallback=False)

# Cleaned fares with their batch id, for per-batch checks.
CLEAN_FARES_WITH_BATCH_SQL = _sql_clean_select(False, True, extra=", batch_id")

_SQL_STORED_CLOCK_24 = "'^([0-9]{1,2}):([0-5][0-9])(:([0-5][0-9]))?$'"
_SQL_STORED_CLOCK_12 = "'^([0-9]{1,2}):([0-5][0-9])(:([0-5][0-9]))? *([AaPp][Mm])$'"
_SQL_STORED_CLOCK = (
    "CASE WHEN regexp_matches(trim({c}), " + _SQL_STORED_CLOCK_24 + ") "
    "AND TRY_CAST(regexp_extract(trim({c}), " + _SQL_STORED_CLOCK_24 + ", 1) AS INTEGER) <= 23 THEN "
    "lpad(regexp_extract(trim({c}), " + _SQL_STORED_CLOCK_24 + ", 1), 2, '0') || ':' || "
    "regexp_extract(trim({c}), " + _SQL_STORED_CLOCK_24 + ", 2) || ':' || "
    "coalesce(nullif(regexp_extract(trim({c}), " + _SQL_STORED_CLOCK_24 + ", 4), ''), '00') "
    "WHEN regexp_matches(trim({c}), " + _SQL_STORED_CLOCK_12 + ") "
    "AND TRY_CAST(regexp_extract(trim({c}), " + _SQL_STORED_CLOCK_12 + ", 1) AS INTEGER) BETWEEN 1 AND 12 THEN "
    "lpad(CAST(TRY_CAST(regexp_extract(trim({c}), " + _SQL_STORED_CLOCK_12 + ", 1) AS INTEGER) % 12 + "
    "CASE WHEN lower(regexp_extract(trim({c}), " + _SQL_STORED_CLOCK_12 + ", 5)) = 'pm' THEN 12 ELSE 0 END "
    "AS VARCHAR), 2, '0') || ':' || regexp_extract(trim({c}), " + _SQL_STORED_CLOCK_12 + ", 2) || ':' || "
    "coalesce(nullif(regexp_extract(trim({c}), " + _SQL_STORED_CLOCK_12 + ", 4), ''), '00') END"
)


def sql_type_as_stored(source: str, extra: str = "") -> str:
    """DuckDB SELECT typing a cleaned relation ``source`` as stored, with ``rejected``."""
    return (
        "SELECT departure_city, arrival_city, scrape_date, departure_date, departure_date_distance, "
        f"{_SQL_STORED_CLOCK.replace('{c}', 'cleaned_departure_time')} AS cleaned_departure_time, "
        f"{_SQL_STORED_CLOCK.replace('{c}', 'cleaned_arrival_time')} AS cleaned_arrival_time, "
        "airline, CAST(stops AS VARCHAR) AS stops, CAST(trunc(price) AS INTEGER) AS price, "
        "(coalesce(length(departure_city) > 30, false) OR coalesce(length(arrival_city) > 30, false) "
        "OR coalesce(length(airline) > 30, false)) AS rejected"
        f"{extra} FROM {source}"
    )


# Typed snapshot rows: every cleaned row typed as stored, over-long rows left out.
WRITE_FARE_SNAPSHOT_SQL = (
    "SELECT departure_city, arrival_city, scrape_date, departure_date, departure_date_distance, "
    "cleaned_departure_time, cleaned_arrival_time, airline, stops, price FROM ("
    + sql_type_as_stored(f"({CLEAN_FARES_SQL})")
    + ") WHERE NOT rejected"
)


def sql_day_first_date(c: str) -> str:
    """DuckDB expression reading column ``c`` as a day-first date."""
    return _SQL_DATE.replace("{c}", c)


def sql_clean_clock(c: str, fix_midnight: bool = False) -> str:
    """DuckDB expression reading column ``c`` as an ``HH:mm`` clock."""
    return _sql_clean_clock(c, fix_midnight)


def sql_price_value(c: str = "price") -> str:
    """DuckDB expression reading column ``c`` as a price."""
    return _SQL_PRICE.replace("trim(price)", f"trim({c})")


def clean_fares_sql(source: str = "raw_fare_rows", with_batch: bool = False) -> str:
    """DuckDB SELECT cleaning the raw rows of relation ``source``."""
    return _sql_clean_select(False, True, extra=", batch_id" if with_batch else "", source=source)


def storage_rejects_sql(clean_sql: str) -> str:
    """DuckDB: the rows of ``clean_sql`` (with batch_id) that do not fit the stored types, with their reasons."""
    return (
        "SELECT * FROM (SELECT batch_id, * EXCLUDE (batch_id), list_filter(["
        "CASE WHEN length(airline) > 30 THEN 'airline_too_long' END, "
        "CASE WHEN length(arrival_city) > 30 THEN 'arrival_city_too_long' END, "
        "CASE WHEN length(departure_city) > 30 THEN 'departure_city_too_long' END, "
        "CASE WHEN trunc(price) NOT BETWEEN -2147483648 AND 2147483647 THEN 'price_out_of_range' END], "
        f"lambda x: x IS NOT NULL) AS reasons FROM ({clean_sql})) WHERE len(reasons) > 0"
    )
