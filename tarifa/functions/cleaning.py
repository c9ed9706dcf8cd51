"""Column expressions for reading scraped fare text.

Each function maps one raw text column to its cleaned value with built-in
Spark expressions only, so the whole cleaning runs inside the scan stage's
generated code and never leaves the JVM.  Conversions that can fail use
``try_`` forms guarded by a pattern, so ANSI mode never raises on dirty
input; rows that cannot be read get NULL and the quality jobs list them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A price text the cleaning reads as a number: optional sign, digits with an
# optional decimal point (or a leading point), optional exponent.
PRICE_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# A day-first date: day.month.year with one- or two-digit day and month.
DAY_FIRST_DATE_PATTERN = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"

# A 24-hour clock, H:mm or H:mm:ss; groups are hour, minute, seconds.
CLOCK_PATTERN = r"^([0-9]{1,2}):([0-5][0-9])(:([0-5][0-9]))?$"

# A 24-hour clock, or a 12-hour clock with its marker, with or without a space before it.
STORED_CLOCK_PATTERN = r"^[0-9]{1,2}:[0-5][0-9](:[0-5][0-9])?( *[AaPp][Mm])?\z"

# Empty date text reads as this day, as the source database converts ''.
EMPTY_DATE = _dt.date(1900, 1, 1)

# Lead-time units and the days each counts for; any other unit counts 0.
WEEK_UNITS = ["week", "weeks"]
MONTH_UNITS = ["month", "months"]
DAYS_PER_WEEK = 7
DAYS_PER_MONTH = 30

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_digit(c: Column | str) -> Column:
    """True when the text holds an ASCII digit; NULL for NULL."""
    return _col(c).rlike("[0-9]")


def has_non_digit(c: Column | str) -> Column:
    """True when the text holds any character other than an ASCII digit."""
    return _col(c).rlike("[^0-9]")


def day_first_date(c: Column | str) -> Column:
    """Trimmed ``d.M.yyyy`` text as a DATE; '' gives 1900-01-01, invalid text NULL."""
    text = F.trim(_col(c))
    return (
        F.when(text == "", F.lit(EMPTY_DATE))
        .when(text.rlike(DAY_FIRST_DATE_PATTERN), F.try_to_date(text, "d.M.yyyy"))
        .otherwise(F.lit(None).cast("date"))
    )


def lead_count(c: Column | str) -> Column:
    """The leading digits of a lead text as an integer; 0 when there are none."""
    digits = F.regexp_extract(_col(c), r"^([0-9]*)", 1)
    return F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("int"))


def lead_unit(c: Column | str) -> Column:
    """The lead text after its leading digits, trimmed and lower-cased."""
    return F.lower(F.trim(F.regexp_replace(_col(c), r"^[0-9]+", "")))


def days_per_unit(unit: Column) -> Column:
    """7 for a week unit, 30 for a month unit, 0 for anything else."""
    return (
        F.when(unit.isin(*WEEK_UNITS), F.lit(DAYS_PER_WEEK))
        .when(unit.isin(*MONTH_UNITS), F.lit(DAYS_PER_MONTH))
        .otherwise(F.lit(0))
    )


def lead_time_days(c: Column | str) -> Column:
    """Booking lead text as days: weeks count 7, months 30, other units 0."""
    per_unit = days_per_unit(lead_unit(c))
    return F.when(per_unit == 0, F.lit(0)).otherwise(F.try_multiply(lead_count(c), per_unit)).cast("int")


def stop_count(c: Column | str) -> Column:
    """The first digit of the stops text, or 0 when it has none."""
    first = F.regexp_extract(_col(c), "([0-9])", 1)
    return F.when(first == "", F.lit(0)).otherwise(first.try_cast("int"))


def price_value(c: Column | str) -> Column:
    """Price text as a finite DOUBLE; '' gives 0, anything unreadable NULL.

    Commas, currency signs, words, NaN and infinities are all unreadable.
    """
    text = F.trim(_col(c))
    value = text.try_cast("double")
    readable = text.rlike(PRICE_PATTERN) & (F.abs(value) < F.lit(_INF))
    return (
        F.when(text == "", F.lit(0.0))
        .when(readable, value)
        .otherwise(F.lit(None).cast("double"))
    )


def clock_text(raw: Column | str) -> Column:
    """The clock part of a time text: everything up to its last digit, trimmed."""
    return F.trim(F.regexp_extract(_col(raw), r"(?s)^(.*[0-9])", 1))


def ends_with_marker(raw: Column | str, marker: str) -> Column:
    """True when the raw text's last two characters are ``marker`` in any case."""
    return F.lower(F.right(_col(raw), F.lit(2))) == F.lit(marker)


def clock_hour(clock: Column | str) -> Column:
    """The hour field of a clock text as an integer; NULL when it has none."""
    return F.get(F.split(_col(clock), ":"), 0).try_cast("int")


def clean_clock_from(raw: Column | str, clock: Column | str, hour: Column | str, fix_midnight: bool = False) -> Column:
    """A scraped time as ``HH:mm`` on a 24-hour clock, from the raw text, its clock text and the clock's hour.

    When the clock text is H:mm or H:mm:ss with an hour of 0-23, twelve hours are
    added (modulo 24) if the raw text ends in pm and the clock does not start with
    12; seconds are dropped.  Without ``fix_midnight`` a 12 o'clock am time keeps
    hour 12, as the production load always did; with it, such a time gets hour 00.
    Digit-free text passes through trimmed; any other text gives NULL.

    Computing the parts once in an earlier projection keeps each regular
    expression to one evaluation per row and the generated code small.
    """
    raw, clock, hour = _col(raw), _col(clock), _col(hour)
    is_clock = clock.rlike(CLOCK_PATTERN) & (hour <= 23)
    noon_hour = clock.startswith("12")
    hour24 = F.when(ends_with_marker(raw, "pm") & ~noon_hour, (hour + 12) % 24)
    if fix_midnight:
        hour24 = hour24.when(ends_with_marker(raw, "am") & noon_hour, F.lit(0))
    hour24 = hour24.otherwise(hour)
    formatted = F.concat(F.lpad(hour24.cast("string"), 2, "0"), F.lit(":"), F.get(F.split(clock, ":"), 1))
    return (
        F.when(raw.isNull(), F.lit(None).cast("string"))
        .when(~has_digit(raw), F.trim(raw))
        .when(is_clock, formatted)
        .otherwise(F.lit(None).cast("string"))
    )


def _clock_fields(text: Column) -> Column:
    """The fields of a 24-hour or 12-hour clock: hour, minute, seconds if any, and am or pm; NULL for other text."""
    fields = F.split(F.regexp_replace(F.lower(text), "^([0-9:]+) *([ap]m)?$", "$1:$2"), ":")
    return F.when(text.rlike(STORED_CLOCK_PATTERN), fields)


def _clock_of_fields(fields: Column) -> Column:
    hour, marker = F.get(fields, F.lit(0)).cast("int"), F.element_at(fields, -1)
    hour24 = F.when(marker == "", F.when(hour <= 23, hour)).when(
        hour.between(1, 12), hour % 12 + F.when(marker == "pm", F.lit(12)).otherwise(F.lit(0))
    )
    seconds = F.when(F.size(fields) == 4, F.get(fields, F.lit(2))).otherwise("00")
    return F.concat(F.lpad(hour24.cast("string"), 2, "0"), F.lit(":"), F.get(fields, F.lit(1)), F.lit(":"), seconds)


def stored_clock(c: Column | str) -> Column:
    """A cleaned time as the stored ``HH:mm:ss`` clock.

    H:mm or H:mm:ss is a 24-hour clock (seconds kept, else :00); with an am or pm
    marker, after a space or not, it is a 12-hour clock with hour 1-12 (12am is
    00, 12pm is 12).  Any other text gives NULL.

    Nearly all cleaned times are ``HH:mm`` already.  The others are read by array
    functions, which Spark keeps out of the generated method; with them, the
    method would be too long for the JVM to compile.
    """
    text = _col(c)
    other = F.transform(F.transform(F.array(F.trim(text)), _clock_fields), _clock_of_fields)
    return F.when(text.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"), F.concat(text, F.lit(":00"))).otherwise(F.get(other, F.lit(0)))


def stored_hour(c: Column | str) -> Column:
    """Hour 0-23 of a stored ``HH:mm:ss`` text; NULL for NULL or other text."""
    text = _col(c)
    hour = F.substring(text, 1, 2).try_cast("int")
    return F.when(text.rlike(r"^[0-9]{2}:[0-5][0-9]:[0-5][0-9]$") & (hour <= 23), hour)


def value_shape(c: Column | str) -> Column:
    """The text with every ASCII digit replaced by 9; NULL stays NULL."""
    return F.regexp_replace(_col(c), "[0-9]", "9")


def route_label(departure: Column | str = "departure_city", arrival: Column | str = "arrival_city") -> Column:
    """``<departure> - <arrival>``; NULL when either city is NULL."""
    return F.concat(_col(departure), F.lit(" - "), _col(arrival))
