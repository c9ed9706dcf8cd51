"""Scrape files in CSV form: whole files, or their lines as landed rows.

Scrapers deliver CSV with a header naming the ten staging columns (the last
is ``price (€)``), so fields are bound to the staging names by position,
never by header text.  ``ingest_scrape_files`` works on the line table
(one row per file line) and splits each line with a regular expression that
respects double quotes; it runs in the scan stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifa import schemas

# One field per match: a comma, then either a double-quoted field (quotes
# doubled inside) ending at a comma or the line's end, or unquoted text.
# Matching on ',' + line makes every match consume its comma.
# Possessive repeats keep the matcher's stack flat, however long a field is.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'

BYTE_ORDER_MARK = "\ufeff"
HEADER_FIRST_FIELD = "departure_city"
FIELD_COUNT = len(schemas.RAW_COLUMNS)


def read_raw_fares(spark: SparkSession, path: str) -> DataFrame:
    """Load CSV scrape files as the ten raw text columns, bound by position.

    The schema is explicit and all-text, so nothing is inferred; spaces are
    kept and empty fields read as NULL.  Quoted fields may hold commas, doubled
    quotes and line breaks, so each file is read by one task.  A malformed file
    fails the read.
    """
    return (
        spark.read.schema(schemas.RAW_SCHEMA)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def _unquote_expr(x: Column) -> Column:
    """A field without its enclosing double quotes, ``""`` read as ``"``; empty gives NULL."""
    inner = F.regexp_replace(F.substring(x, F.lit(2), F.length(x) - F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(x == "", F.lit(None).cast("string")).when(x.rlike(r'(?s)^".*"$'), inner).otherwise(x)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each line with its cleaned text, its fields and its kind.

    ``kind`` is ``blank`` (empty line), ``header`` (first field is
    departure_city in any case), ``row`` (exactly ten fields) or
    ``malformed`` (any other field count).
    """
    text = F.col("line")
    no_bom = F.when(text.startswith(BYTE_ORDER_MARK), F.substring(text, F.lit(2), F.length(text))).otherwise(text)
    staged = lines.withColumn("text", no_bom)
    cleaned = F.when(
        F.col("text").endswith("\r"), F.substring(F.col("text"), F.lit(1), F.length("text") - F.lit(1))
    ).otherwise(F.col("text"))
    staged = staged.withColumn("text", cleaned)
    fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), F.col("text")), F.lit(FIELD_PATTERN), 1), _unquote_expr
    )
    staged = staged.withColumn("fields", fields)
    first = F.lower(F.get(F.col("fields"), 0))
    kind = (
        F.when(F.col("text") == "", F.lit("blank"))
        .when(F.coalesce(first == HEADER_FIRST_FIELD, F.lit(False)), F.lit("header"))
        .when(F.size("fields") == FIELD_COUNT, F.lit("row"))
        .otherwise(F.lit("malformed"))
    )
    return staged.withColumn("kind", kind)


def bind_by_position(classified: DataFrame) -> DataFrame:
    """Rows of ten-field lines: batch_id, line_no and the ten texts in staging order."""
    return classified.filter(F.col("kind") == "row").select(
        "batch_id",
        "line_no",
        *[F.get(F.col("fields"), i).cast("string").alias(name) for i, name in enumerate(schemas.RAW_COLUMNS)],
    )


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Lines whose field count is not ten: batch_id, line_no, the line and its field count."""
    return classified.filter(F.col("kind") == "malformed").select(
        "batch_id", "line_no", "line", F.size("fields").alias("field_count")
    )


def ingest_scrape_files(lines: DataFrame) -> DataFrame:
    """Parse landed CSV lines into the ten raw text columns with batch_id and line_no."""
    return bind_by_position(classify_lines(lines))


def ingest_with_quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed rows and quarantined lines, from one classification of the lines."""
    classified = classify_lines(lines)
    return bind_by_position(classified), quarantined_lines(classified)


# The same parse in DuckDB SQL over a view named scrape_file_lines.
_SQL_TEXT = (
    "CASE WHEN ends_with(t0, chr(13)) THEN substr(t0, 1, length(t0) - 1) ELSE t0 END"
)
_SQL_FIELDS = (
    "list_transform(regexp_extract_all(',' || text, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), "
    "lambda x: CASE WHEN x = '' THEN NULL WHEN regexp_matches(x, '(?s)^\".*\"$') "
    "THEN replace(substr(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END)"
)
CLASSIFIED_LINES_SQL = (
    "SELECT batch_id, line_no, line, text, fields, "
    "CASE WHEN text = '' THEN 'blank' WHEN coalesce(lower(fields[1]) = 'departure_city', false) THEN 'header' "
    "WHEN len(fields) = 10 THEN 'row' ELSE 'malformed' END AS kind FROM ("
    f"SELECT *, {_SQL_FIELDS} AS fields FROM ("
    f"SELECT *, {_SQL_TEXT} AS text FROM ("
    "SELECT *, CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS t0 "
    "FROM scrape_file_lines)))"
)

# Parsed CSV rows: batch_id, line_no and the ten texts bound by position.
INGEST_SCRAPE_FILES_SQL = (
    "SELECT batch_id, line_no, "
    + ", ".join(f"fields[{i + 1}] AS {name}" for i, name in enumerate(schemas.RAW_COLUMNS))
    + f" FROM ({CLASSIFIED_LINES_SQL}) WHERE kind = 'row'"
)
