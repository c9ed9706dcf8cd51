"""Numbering rows in a global order without a single-partition window.

``Window.orderBy`` with no partition key moves every row into one task.
``global_row_number`` instead sorts with Spark's range partitioning,
numbers rows inside each sorted partition, and adds the row counts of the
partitions before it.  Those counts are one row per partition, so the only
data gathered in one place is bounded by the partition count, not by the
data.  The sorted rows are written once with their partition, because a second
sort could draw its partition bounds elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarifa.session import materialize


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """``df`` with ``name`` numbering rows 1, 2, ... in the total order ``order``.

    ``order`` must be a total order (break ties with a key) for the numbers to
    be deterministic.
    """
    part = "__sorted_partition"
    local = "__local_number"
    sorted_df = materialize(df.orderBy(*order).withColumn(part, F.spark_partition_id()), "sorted")
    numbered = sorted_df.withColumn(local, F.row_number().over(Window.partitionBy(part).orderBy(*order)))
    sizes = numbered.groupBy(part).agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        part,
        (F.sum("__size").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), part)
        .withColumn(name, (F.coalesce(F.col("__offset"), F.lit(0)) + F.col(local)).cast("int"))
        .drop(part, local, "__offset")
    )


def row_number_within_groups(
    df: DataFrame, keys: list[str], order: list[Column], name: str = "row_num"
) -> DataFrame:
    """``df`` with ``name`` numbering rows 1, 2, ... within each group of equal ``keys``, in ``order``.

    A window partitioned by the keys would put a whole group in one task, so
    a group holding a third of the rows would be numbered by one task.
    Instead rows are range-sorted by the keys, the order and a per-row
    tiebreaker (its position in the input), which lets even a group of
    identical rows span many sorted partitions; each partition numbers its
    part of the group, and the group's row counts in earlier partitions are
    added.  Of the groups in a sorted partition only the first can have begun in
    an earlier one, so these counts are fewer than the partitions.  Rows equal in
    keys and order are numbered in input position.

    The rows are written once before sorting, as Spark computes them twice
    otherwise: to draw the partition bounds and to sort.
    """
    part = "__sorted_partition"
    tie = "__position"
    local = "__local_number"
    with_tie = materialize(df.withColumn(tie, F.monotonically_increasing_id()), "positioned")
    full_order = [*[F.col(k).asc_nulls_first() for k in keys], *order, F.col(tie)]
    sorted_df = materialize(with_tie.orderBy(*full_order).withColumn(part, F.spark_partition_id()), "sorted")
    numbered = sorted_df.withColumn(
        local, F.row_number().over(Window.partitionBy(part, *keys).orderBy(*order, F.col(tie)))
    )
    sizes = numbered.groupBy(*keys, part).agg(F.count(F.lit(1)).alias("__size"))
    renamed = [f"__key_{i}" for i in range(len(keys))]
    offsets = sizes.select(
        *[F.col(k).alias(r) for k, r in zip(keys, renamed)],
        F.col(part).alias("__offset_partition"),
        F.sum("__size")
        .over(Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1))
        .alias("__offset"),
    ).where("__offset IS NOT NULL")
    cond = F.col(part) == F.col("__offset_partition")
    for k, r in zip(keys, renamed):
        cond = cond & F.col(k).eqNullSafe(F.col(r))
    joined = numbered.join(F.broadcast(offsets), cond, "left")
    return joined.select(
        *df.columns,
        (F.coalesce(F.col("__offset"), F.lit(0)) + F.col(local)).cast("int").alias(name),
    )
