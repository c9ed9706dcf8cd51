"""Where jobs write, and how a new table version becomes visible.

* Work folders live under the cluster's shared checkpoint folder
  (``spark.checkpoint.dir``), read from the session.  Only a local session
  with no such setting gets a temporary folder of its own.
* ``VersionedTable`` keeps a catalog table whose data is a folder of
  Parquet files.  A new version is written completely to a fresh folder and
  then published by one ``ALTER TABLE ... SET LOCATION``: readers see either
  the old or the new version, and a failed write leaves the table as it was.
  Parquet tables cannot be merged or overwritten while being read, which is
  why every version gets its own folder.
* ``DailyTable`` has one partition per scrape date, each in a folder of its own;
  ``PartitionedFareHistory`` is the production table in that form. A load writes only the days it
  touches, then points their partitions to the new folders.
"""

from __future__ import annotations

import re
import time
import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifa import schemas


def unique_name(label: str) -> str:
    """A catalog-safe unique table name."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def require_stamps(df: DataFrame) -> DataFrame:
    """Fail the write if any ``last_update`` is NULL; the column is NOT NULL in the table."""
    stamp = F.col("last_update")
    return df.withColumn(
        "last_update", F.when(stamp.isNull(), F.raise_error(F.lit("last_update must not be NULL"))).otherwise(stamp)
    )


def _runs_in(path: str) -> tuple[int, int] | None:
    found = re.search(r"-runs-(\d+)-(\d+)$", path)
    return found and (int(found[1]), int(found[2]))


class VersionedTable:
    """A catalog table whose versions are separate Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark = spark
        self.name = name
        self.root = root.rstrip("/")

    def _new_version_path(self, runs: tuple[int, int] | None = None) -> str:
        loaded = "" if runs is None else f"-runs-{runs[0]}-{runs[1]}"
        return f"{self.root}/v-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}{loaded}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def _write(self, df: DataFrame, runs: tuple[int, int] | None = None) -> str:
        path = self._new_version_path(runs)
        df.write.mode("errorifexists").parquet(path)
        return path

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``, replacing any earlier table of that name."""
        self._show(self._write(df))

    def _show(self, path: str) -> None:
        """Let the table show the files at ``path``.

        A table with the same columns is switched in one catalog change, so
        readers never miss it; any other one is dropped and created anew.
        """
        columns = self.spark.read.parquet(path).schema.simpleString()
        if self.exists() and self.read().schema.simpleString() == columns:
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(self.name)
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            self.spark.sql(f"CREATE TABLE {self.name} USING parquet LOCATION '{path}'")

    def create_at(self, path: str, schema: str | None = None) -> None:
        """Create the table over Parquet files already written at ``path`` (empty when absent)."""
        jpath = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        if not jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(jpath):
            self.spark.createDataFrame([], schema).write.parquet(path)
        self._show(path)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def location(self) -> str:
        """The folder of the current version."""
        rows = self.spark.sql(f"DESCRIBE FORMATTED {self.name}").where("col_name = 'Location'")
        return rows.first()["data_type"]

    def published_runs(self) -> tuple[int, int] | None:
        """The first and last load run whose result the current version was published with."""
        return _runs_in(self.location())

    def publish(self, df: DataFrame, runs: tuple[int, int] | None = None) -> None:
        """Write ``df`` as a new version, then switch the table to it in one catalog change.

        ``runs``, the first and last load run behind the version, become part of
        its folder's name, so they are published in that same change.
        """
        path = self._write(df, runs)
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(self.name)


def _by_date(rows: DataFrame) -> DataFrame:
    """Rows dealt by scrape date, so that each date gets few files; large dates are split."""
    return rows.hint("rebalance", "scrape_date")


class DailyTable:
    """A catalog table ``name`` with one partition and one folder per ``scrape_date``, NULL included.

    New contents of some days are written completely to a fresh folder below
    ``root``. Then each day's partition is pointed there, so readers see either
    the old or the new version of a day. The folder is noted in the table's
    properties before the first day is switched; if the job stops halfway, the
    next load switches the remaining days first.
    """

    _SWITCHING, _LAST = "switching_to", "last_switched_to"

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark = spark
        self.name = name
        self.root = root.rstrip("/")

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``, replacing any earlier definition of the name."""
        path = self.write_days(df)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self._declare(df, path)
        self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")

    def _declare(self, df: DataFrame, path: str) -> None:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)
        self.spark.sql(f"CREATE TABLE {self.name} ({columns}) USING parquet PARTITIONED BY (scrape_date) LOCATION '{path}'")

    def _checked(self, rows: DataFrame) -> DataFrame:
        return rows

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def read_days(self, days: list[date | None]) -> DataFrame:
        """The rows of some scrape dates; only their partitions are scanned."""
        self.finish_switch()
        dated = F.col("scrape_date").isin([d for d in days if d is not None])
        return self.read().where(dated | F.col("scrape_date").isNull() if None in days else dated)

    def write_days(self, rows: DataFrame, path: str | None = None) -> str:
        """Write new contents of the days in ``rows``, without changing the table; returns their folder."""
        path = path or f"{self.root}/days-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
        _by_date(self._checked(rows)).write.partitionBy("scrape_date").mode("overwrite").parquet(path)
        return path

    def replace_days(self, rows: DataFrame, runs: tuple[int, int] | None = None) -> None:
        """Replace the days present in ``rows`` by these rows; other days stay as they are.

        ``runs``, the first and last load run behind the rows, become part of
        their folder's name.
        """
        path = f"{self.root}/days-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
        self.switch_to(self.write_days(rows, path if runs is None else f"{path}-runs-{runs[0]}-{runs[1]}"))

    def published_runs(self) -> tuple[int, int] | None:
        """The first and last load run whose days were switched last."""
        self.finish_switch()
        last = self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").where(F.col("key") == self._LAST).first()
        return _runs_in(last["value"] if last else "")

    def switch_to(self, path: str) -> None:
        """Point the partitions of the days in a folder of ``write_days`` to it; doing so again changes nothing."""
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{self._SWITCHING}' = '{path}', '{self._LAST}' = '{path}')")
        known = {r["partition"] for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()}
        added = []
        for folder in _day_folders(self.spark, path):
            day = folder.partition("=")[2]
            spec = "PARTITION (scrape_date = " + ("NULL)" if day == "__HIVE_DEFAULT_PARTITION__" else f"DATE'{day}')")
            if folder in known or f"scrape_date={None if 'NULL' in spec else day}".lower() in known:
                self.spark.sql(f"ALTER TABLE {self.name} {spec} SET LOCATION '{path}/{folder}'")
            else:
                added.append(f"{spec} LOCATION '{path}/{folder}'")
        if added:
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS " + " ".join(added))
        self.spark.catalog.refreshTable(self.name)
        self.spark.sql(f"ALTER TABLE {self.name} UNSET TBLPROPERTIES ('{self._SWITCHING}')")

    def finish_switch(self) -> None:
        """Switch the days that a stopped job left behind."""
        for row in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").where(F.col("key") == self._SWITCHING).collect():
            self.switch_to(row["value"])


class PartitionedFareHistory(DailyTable):
    """The production fare table as a ``DailyTable``, with its declared types, default stamp and description."""

    def _declare(self, df: DataFrame, path: str) -> None:
        create_fares_table(self.spark, self.name, path, by_day=True)

    def _checked(self, rows: DataFrame) -> DataFrame:
        return require_stamps(rows.select(*schemas.STORED_COLUMNS))

    def read(self) -> DataFrame:
        return super().read().select(*schemas.STORED_COLUMNS)


def _day_folders(spark: SparkSession, path: str) -> list[str]:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    names = [s.getPath().getName() for s in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)]
    return sorted(name for name in names if name.startswith("scrape_date="))


def create_fares_table(spark: SparkSession, name: str, location: str, by_day: bool = False) -> None:
    """Create an empty production fare table; ``last_update`` defaults to the load time.

    With ``by_day`` it is partitioned by ``scrape_date``, which then becomes the
    last column. Parquet tables accept NOT NULL without enforcing it, so rows are added with
    ``append_fares``, which checks the stamp.
    """
    spark.sql(
        f"CREATE TABLE {name} (departure_city VARCHAR(30), arrival_city VARCHAR(30), scrape_date DATE, "
        "departure_date DATE, departure_date_distance INT, departure_time STRING, arrival_time STRING, "
        "airline VARCHAR(30), stops VARCHAR(2), price INT, last_update TIMESTAMP_NTZ NOT NULL DEFAULT localtimestamp()) "
        f"USING parquet {'PARTITIONED BY (scrape_date)' if by_day else ''} LOCATION '{location}' "
        "COMMENT 'Prices of domestic flights, one row per price seen'"
    )


def fits_fares_table() -> Column:
    """True for stored rows whose texts fit the production table: their widths, and ``HH:mm:ss`` clocks."""
    fits = F.coalesce(F.length("stops") <= 2, F.lit(True))
    for c in schemas.WIDTH_LIMITED_COLUMNS:
        fits = fits & F.coalesce(F.length(c) <= schemas.TEXT_WIDTH, F.lit(True))
    for c in ("departure_time", "arrival_time"):
        fits = fits & F.coalesce(F.col(c).rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"), F.lit(True))
    return fits


def append_fares(name: str, rows: DataFrame) -> None:
    """Add rows to a production fare table; a NULL ``last_update`` fails the write.

    Rows without that column get the time of their insertion.
    """
    if "last_update" not in rows.columns:
        rows = rows.withColumn("last_update", F.localtimestamp())
    require_stamps(rows.select(*rows.sparkSession.table(name).columns)).write.insertInto(name)


def set_table_description(spark: SparkSession, name: str, text: str) -> None:
    """Attach a description to a catalog table."""
    escaped = text.replace("'", "\\'")
    spark.sql(f"COMMENT ON TABLE {name} IS '{escaped}'")


def replace_table(spark: SparkSession, df: DataFrame, name: str, location: str) -> None:
    """Drop table ``name`` if present and recreate it from ``df`` at a fresh ``location``."""
    df.write.mode("errorifexists").parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
