"""Data-quality jobs over the landed raw fares.

They explain what the cleaning will do before a load: which rows it cannot
use and why, what each raw column holds, which prices and lead units it
cannot read.  Column profiles unpivot the ten texts with ``stack`` and then
aggregate, so the work is one scan plus one shuffle of partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarifa import schemas
from tarifa.functions import cleaning as fn
from tarifa.operators.cleaning import (
    clean_fares,
    filter_valid_rows,
    sql_clean_clock,
    sql_day_first_date,
    sql_price_value,
    storage_reasons,
)
from tarifa.session import materialize

REASON_CODES = [
    "bad_arrival_time",
    "bad_departure_date",
    "bad_departure_time",
    "bad_price",
    "bad_scrape_date",
    "lead_missing",
    "stops_missing",
    "too_long",
]


def _with_rule_parts(raw: DataFrame) -> DataFrame:
    """Raw rows with the cleaned values the rules compare against, each computed once."""
    parts = raw.select(
        "*",
        fn.clock_text("departure_time").alias("_dep_clock"),
        fn.clock_text("arrival_time").alias("_arr_clock"),
        fn.day_first_date("scrape_date").alias("_scrape_date"),
        fn.day_first_date("departure_date").alias("_departure_date"),
        fn.price_value("price").alias("_price"),
    )
    hours = parts.select(
        "*", fn.clock_hour("_dep_clock").alias("_dep_hour"), fn.clock_hour("_arr_clock").alias("_arr_hour")
    )
    return hours.select(
        "*",
        fn.clean_clock_from("departure_time", "_dep_clock", "_dep_hour").alias("_dep_clean"),
        fn.clean_clock_from("arrival_time", "_arr_clock", "_arr_hour").alias("_arr_clean"),
    )


def rule_breaks() -> Column:
    """The sorted distinct codes of the cleaning rules a row breaks (empty when none).

    Evaluated over ``_with_rule_parts``.  lead_missing and stops_missing are
    the rows the cleaning filter drops; the bad_* codes are texts the
    cleaning turns into NULL (a departure time with no clock counts, a
    digit-free arrival does not, since it falls back to the departure);
    too_long is a city, airline or price over 30 characters.
    """
    lead = F.col("departure_date_distance")
    dep = F.col("departure_time")
    arr = F.col("arrival_time")
    long_text = F.lit(False)
    for c in ["departure_city", "arrival_city", "airline", "price"]:
        long_text = long_text | F.coalesce(F.length(c) > schemas.TEXT_WIDTH, F.lit(False))
    checks = {
        "lead_missing": lead.isNull() | ~F.coalesce(fn.has_non_digit(lead), F.lit(False)),
        "stops_missing": F.col("stops").isNull(),
        "bad_scrape_date": F.col("scrape_date").isNotNull() & F.col("_scrape_date").isNull(),
        "bad_departure_date": F.col("departure_date").isNotNull() & F.col("_departure_date").isNull(),
        "bad_departure_time": dep.isNotNull() & (~fn.has_digit(dep) | F.col("_dep_clean").isNull()),
        "bad_arrival_time": arr.isNotNull() & fn.has_digit(arr) & F.col("_arr_clean").isNull(),
        "bad_price": F.col("price").isNotNull() & F.col("_price").isNull(),
        "too_long": long_text,
    }
    flagged = [F.when(checks[code], F.lit(code)) for code in REASON_CODES]
    return F.array_sort(F.array_compact(F.array(*flagged)))


def _marked(raw: DataFrame) -> DataFrame:
    cols = [c for c in raw.columns]
    return _with_rule_parts(raw).select(*cols, rule_breaks().alias("reasons"))


def validate_raw_fares(raw: DataFrame) -> DataFrame:
    """Raw rows breaking at least one cleaning rule, unchanged, with their reasons."""
    cols = ["batch_id"] if "batch_id" in raw.columns else []
    marked = _marked(raw)
    return marked.filter(F.size("reasons") > 0).select(*cols, *schemas.RAW_COLUMNS, "reasons")


def split_by_rules(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows breaking no rule, rows breaking some rule with ``reasons``), from one rule evaluation.

    The marked rows are written once. Otherwise Spark would move both filters below
    the steps that share the rules' parts, and work these out anew for every rule.
    """
    marked = materialize(_marked(raw), "marked-rows")
    good = marked.filter(F.size("reasons") == 0).drop("reasons")
    bad = marked.filter(F.size("reasons") > 0)
    return good, bad


# Rules whose breaking makes a strict load refuse a row: text that is no date or clock.
CONVERSION_CODES = ["bad_arrival_time", "bad_departure_date", "bad_departure_time", "bad_scrape_date"]


def clean_strictly(raw: DataFrame) -> DataFrame:
    """Cleaned rows with ``batch_id`` and the sorted ``reasons`` why a row cannot be stored without losing a value.

    Rows with a reason hold text that is no date or clock, or a value that does
    not fit the stored types. Unreadable prices are stored as NULL and no reason.
    """
    clean = clean_fares(_marked(raw), keep=("batch_id", "reasons"))
    broken = F.array_intersect("reasons", F.array(*[F.lit(code) for code in CONVERSION_CODES]))
    arrival = F.col("cleaned_arrival_time")
    lost = F.when(arrival.isNotNull() & fn.stored_clock(arrival).isNull(), F.array(F.lit("bad_arrival_time")))
    found = clean.withColumn("reasons", F.array_union(broken, F.coalesce(lost, F.array().cast("array<string>"))))
    return found.withColumn("reasons", F.array_sort(F.array_union("reasons", storage_reasons())))


def _unpivot(raw: DataFrame) -> DataFrame:
    pairs = ", ".join(f"'{c}', {c}" for c in schemas.RAW_COLUMNS)
    return raw.select(F.expr(f"stack({len(schemas.RAW_COLUMNS)}, {pairs}) AS (column_name, value)"))


def profile_raw_columns(raw: DataFrame) -> DataFrame:
    """Per raw column: row count, NULLs, blanks, exact distinct texts and longest value."""
    v = F.col("value")
    return (
        _unpivot(raw)
        .groupBy("column_name")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.when(v.isNull(), F.lit(1))).alias("nulls"),
            F.count(F.when(F.trim(v) == "", F.lit(1))).alias("blanks"),
            F.count_distinct(v).alias("distinct_values"),
            F.max(F.length(v)).cast("int").alias("max_length"),
        )
    )


def value_shape_counts(raw: DataFrame) -> DataFrame:
    """Rows per raw column and text shape (digits masked as 9; NULL is its own shape)."""
    return (
        _unpivot(raw)
        .select("column_name", fn.value_shape("value").alias("shape"))
        .groupBy("column_name", "shape")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def unparsed_price_values(raw: DataFrame) -> DataFrame:
    """Raw price texts the cleaning cannot read as a number, with their counts."""
    return (
        raw.filter(F.col("price").isNotNull() & fn.price_value("price").isNull())
        .groupBy(F.col("price").alias("price_text"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def lead_unit_counts(raw: DataFrame) -> DataFrame:
    """Lead-time units of usable rows as the cleaning reads them, with days per unit and counts."""
    unit = fn.lead_unit("departure_date_distance")
    return (
        filter_valid_rows(raw)
        .select(unit.alias("unit"))
        .groupBy("unit")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select("unit", fn.days_per_unit(F.col("unit")).alias("days_per_unit"), "row_count")
    )


# --- The same checks in DuckDB SQL over a view named raw_fare_rows. ---------

_UNPIVOT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM raw_fare_rows" for c in schemas.RAW_COLUMNS
)
PROFILE_RAW_COLUMNS_SQL = (
    "SELECT column_name, count(*) AS row_count, count(*) FILTER (WHERE value IS NULL) AS nulls, "
    "count(*) FILTER (WHERE trim(value) = '') AS blanks, count(DISTINCT value) AS distinct_values, "
    f"CAST(max(length(value)) AS INTEGER) AS max_length FROM ({_UNPIVOT_SQL}) GROUP BY column_name"
)
VALUE_SHAPE_COUNTS_SQL = (
    "SELECT column_name, regexp_replace(value, '[0-9]', '9', 'g') AS shape, count(*) AS row_count "
    f"FROM ({_UNPIVOT_SQL}) GROUP BY ALL"
)
LEAD_UNIT_COUNTS_SQL = (
    "SELECT unit, CASE WHEN unit IN ('week', 'weeks') THEN 7 WHEN unit IN ('month', 'months') THEN 30 ELSE 0 END "
    "AS days_per_unit, count(*) AS row_count FROM (SELECT lower(trim(regexp_replace(departure_date_distance, "
    "'^[0-9]+', ''))) AS unit FROM raw_fare_rows WHERE departure_date_distance IS NOT NULL "
    "AND regexp_matches(departure_date_distance, '[^0-9]') AND stops IS NOT NULL) GROUP BY unit"
)

UNPARSED_PRICE_VALUES_SQL = (
    "SELECT price AS price_text, count(*) AS row_count FROM raw_fare_rows "
    f"WHERE price IS NOT NULL AND ({sql_price_value('price')}) IS NULL GROUP BY price"
)

_LONG_SQL = " OR ".join(f"coalesce(length({c}) > 30, false)" for c in ["departure_city", "arrival_city", "airline", "price"])
_REASONS_SQL = {
    "lead_missing": "departure_date_distance IS NULL OR NOT regexp_matches(departure_date_distance, '[^0-9]')",
    "stops_missing": "stops IS NULL",
    "bad_scrape_date": f"scrape_date IS NOT NULL AND ({sql_day_first_date('scrape_date')}) IS NULL",
    "bad_departure_date": f"departure_date IS NOT NULL AND ({sql_day_first_date('departure_date')}) IS NULL",
    "bad_departure_time": "departure_time IS NOT NULL AND (NOT regexp_matches(departure_time, '[0-9]') "
    f"OR ({sql_clean_clock('departure_time')}) IS NULL)",
    "bad_arrival_time": "arrival_time IS NOT NULL AND regexp_matches(arrival_time, '[0-9]') "
    f"AND ({sql_clean_clock('arrival_time')}) IS NULL",
    "bad_price": f"price IS NOT NULL AND ({sql_price_value('price')}) IS NULL",
    "too_long": _LONG_SQL,
}
_REASON_LIST_SQL = (
    "list_sort(list_filter([" + ", ".join(f"CASE WHEN {_REASONS_SQL[c]} THEN '{c}' END" for c in REASON_CODES)
    + "], lambda x: x IS NOT NULL))"
)
# Raw rows breaking a cleaning rule, with their sorted reason codes.
VALIDATE_RAW_FARES_SQL = (
    "SELECT * FROM (SELECT batch_id, " + ", ".join(schemas.RAW_COLUMNS)
    + f", {_REASON_LIST_SQL} AS reasons FROM raw_fare_rows) WHERE len(reasons) > 0"
)
