"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(rows: DataFrame, group: str, key: Column, name: str, parts: int = 256) -> DataFrame:
    """Add ``name``: a BIGINT from 0 without gaps within each value of ``group``.

    The order is pseudo-random by ``key``, which should tell rows apart. Each
    group is split into ``parts`` by the key's hash; rows are numbered inside
    their part and shifted by the sizes of the parts before it. No task sorts a
    whole group, however large it is. ``rows`` is read twice, so it should be a
    written table.
    """
    split = rows.withColumn("_key", F.xxhash64(F.lit(name), key)).withColumn("_part", F.pmod("_key", F.lit(parts)))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = split.groupBy(group, "_part").agg(F.count("*").alias("_n"))
    shifts = sizes.select(group, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_shift"))
    inside = F.row_number().over(Window.partitionBy(group, "_part").orderBy("_key"))
    numbered = split.join(shifts, [group, "_part"]).withColumn(name, F.col("_shift") + inside - 1)
    return numbered.drop("_key", "_part", "_shift")
