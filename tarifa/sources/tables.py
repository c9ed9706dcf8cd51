"""Reading the landed fare tables.

A fare lake is a folder holding one Parquet dataset per table
(``<root>/<name>.parquet``).  Reads are lazy and column-pruned: each job
selects only what it uses, so the scan's ReadSchema stays narrow and filters
on plain columns reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarifa import schemas

TABLE_NAMES = ("scrape_batches", "raw_fare_rows", "scrape_file_lines", "fare_history", "load_log")


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a lake folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table as a DataFrame."""
    return spark.read.parquet(table_path(root, name))


def scan_fares(df: DataFrame) -> DataFrame:
    """Project a fare table on its ten business columns, the reporting input."""
    return df.select(*schemas.BUSINESS_COLUMNS)


class FareLake:
    """Named access to the tables of one lake folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def scrape_batches(self) -> DataFrame:
        return self.table("scrape_batches")

    @property
    def raw_fare_rows(self) -> DataFrame:
        return self.table("raw_fare_rows")

    @property
    def scrape_file_lines(self) -> DataFrame:
        return self.table("scrape_file_lines")

    @property
    def fare_history(self) -> DataFrame:
        return self.table("fare_history")

    @property
    def load_log(self) -> DataFrame:
        return self.table("load_log")
