"""Reading embedding columns: which vectors can be compared, and as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparable_vectors(embeddings: DataFrame, size: int | None = None) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows whose ``embedding`` can be compared.

    NULL, empty and zero vectors and those with a NULL or non-finite component
    are left out, and so are vectors without ``size`` components: by default, as
    many as most of the vectors have.
    """
    vector = F.col("embedding").cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
    usable = usable.where(F.col("embedding").isNotNull() & ~bad & F.exists(vector, lambda x: x != 0))
    if size is None:
        sizes = usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"))
        size = sizes.agg(F.max(F.struct("n", "size"))["size"]).first()[0]
    return usable.where(F.size("vector") == F.lit(size))


def as_matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix with one row per vector."""
    return column.flatten().to_numpy().reshape(len(column), -1)
