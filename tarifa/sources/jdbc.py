"""Reading the fare table from an external relational database over JDBC.

The read is split into parallel slices on a numeric or date column: Spark
issues one query per slice, with the first slice also taking rows whose
slicing column is NULL, so no row is dropped or read twice.  The bounds are
read from the database first with one small aggregate query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarifa import schemas


def slice_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple:
    """The least and greatest value of ``column`` in the database table."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return row[0], row[1]


def read_fares_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str = "price",
    slices: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """The ten business columns of ``table``, read in ``slices`` parallel slices on ``column``."""
    props = dict(properties or {})
    lo, hi = slice_bounds(spark, url, table, column, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props).select(*schemas.BUSINESS_COLUMNS)
    df = spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lo,
        upperBound=hi,
        numPartitions=max(1, slices),
        properties=props,
    )
    return df.select(*schemas.BUSINESS_COLUMNS)
