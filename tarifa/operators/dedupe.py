"""Duplicate handling for cleaned batches and for the stored history.

Exact duplicates are removed with an aggregate on all value columns rather
than by numbering rows in a window and deleting numbers above 1: the
ordering column of that numbering is itself one of the compared columns, so
the copies of a group are identical and keeping one per group is the same
result.  Cleaned fares are dealt by value before they are grouped: a task that
groups the rows of its input file first holds nearly all of them in memory,
as few are copies, and a small compressed file holds many millions.  Grouping
treats NULLs as equal, which is the deduplication rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifa import schemas
from tarifa.operators.ranking import row_number_within_groups


def number_duplicates(df: DataFrame, keys: list[str], order_by: str = "scrape_date") -> DataFrame:
    """Rows numbered within groups that agree on ``keys``, newest ``order_by`` first (``row_num``).

    NULL keys group together.  The numbering spreads a large group over many
    tasks (see ``row_number_within_groups``); ``deduplicate`` is the cheaper
    way to keep one row per group.
    """
    return row_number_within_groups(df, keys, [F.col(order_by).desc_nulls_last()], "row_num")


def deduplicate(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per distinct value of ``keys`` (all columns by default), NULLs equal."""
    return df.dropDuplicates(keys) if keys else df.dropDuplicates()


def distinct_rows(df: DataFrame, deal_by: list[str]) -> DataFrame:
    """One row per distinct row, NULLs equal, for large inputs with few copies; equal rows meet by their ``deal_by`` columns."""
    return df.repartition(*deal_by).dropDuplicates()


def deduplicate_fares(clean: DataFrame) -> DataFrame:
    """One row per distinct combination of the ten cleaned columns."""
    return distinct_rows(clean.select(*schemas.CLEAN_COLUMNS), schemas.CLEAN_COLUMNS)


def duplicate_fare_groups(clean: DataFrame) -> DataFrame:
    """Cleaned rows occurring at least twice, with their number of copies."""
    return (
        clean.select(*schemas.CLEAN_COLUMNS)
        .repartition(*schemas.CLEAN_COLUMNS)
        .groupBy(*schemas.CLEAN_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def history_duplicate_rows(history: DataFrame) -> DataFrame:
    """Business values stored more than once, with copies, first and last stamps and a NULL flag."""
    has_null = F.lit(False)
    for c in schemas.BUSINESS_COLUMNS:
        has_null = has_null | F.col(c).isNull()
    return (
        history.groupBy(*schemas.BUSINESS_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("last_update").alias("first_update"),
            F.max("last_update").alias("last_update"),
        )
        .filter(F.col("copies") >= 2)
        .withColumn("has_null", has_null)
    )


def compact_history(history: DataFrame) -> DataFrame:
    """One row per business value with the latest load stamp of its copies."""
    return history.groupBy(*schemas.BUSINESS_COLUMNS).agg(F.max("last_update").alias("last_update"))


_CLEAN_COLS_SQL = ", ".join(schemas.CLEAN_COLUMNS)
_BUSINESS_SQL = ", ".join(schemas.BUSINESS_COLUMNS)


def deduplicate_fares_sql(clean_sql: str) -> str:
    """DuckDB: distinct cleaned rows of the relation ``clean_sql``."""
    return f"SELECT DISTINCT {_CLEAN_COLS_SQL} FROM ({clean_sql})"


def duplicate_fare_groups_sql(clean_sql: str) -> str:
    """DuckDB: cleaned rows occurring at least twice, with copies."""
    return (
        f"SELECT {_CLEAN_COLS_SQL}, count(*) AS copies FROM ({clean_sql}) "
        f"GROUP BY {_CLEAN_COLS_SQL} HAVING count(*) >= 2"
    )


HISTORY_DUPLICATE_ROWS_SQL = (
    f"SELECT {_BUSINESS_SQL}, count(*) AS copies, min(last_update) AS first_update, "
    "max(last_update) AS last_update, ("
    + " OR ".join(f"{c} IS NULL" for c in schemas.BUSINESS_COLUMNS)
    + f") AS has_null FROM fare_history GROUP BY {_BUSINESS_SQL} HAVING count(*) >= 2"
)

COMPACT_FARE_HISTORY_SQL = (
    f"SELECT {_BUSINESS_SQL}, max(last_update) AS last_update FROM fare_history GROUP BY {_BUSINESS_SQL}"
)
