"""Ordinary least squares of stored price on lead days, stops and departure hour.

The fit needs only the normal equations: the sums of products of the
features (an intercept, lead days, stops, hour) with each other and with the
price.  One aggregate computes those 14 sums with partial aggregation in
every task; the 4×4 system is then solved on the driver from that single
row, so no fare row ever leaves the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarifa import schemas
from tarifa.functions import cleaning as fn

TERMS = ["intercept", "lead_days", "stops", "departure_hour"]


class CollinearFeaturesError(ValueError):
    """The features are linearly dependent on the training rows; the fit is undefined."""


def training_rows(history: DataFrame) -> DataFrame:
    """History rows usable for the fit, with the three numeric features.

    Price and lead days must be non-NULL, stops a whole number and the
    departure time an ``HH:mm:ss`` clock.  Repeated rows count each time.
    """
    stops_num = F.when(F.col("stops").rlike(r"^[0-9]+$"), F.col("stops").try_cast("double"))
    return history.select(
        "*",
        F.col("departure_date_distance").cast("double").alias("x_lead_days"),
        stops_num.alias("x_stops"),
        fn.stored_hour("departure_time").cast("double").alias("x_departure_hour"),
    ).filter(
        F.col("price").isNotNull()
        & F.col("departure_date_distance").isNotNull()
        & F.col("x_stops").isNotNull()
        & F.col("x_departure_hour").isNotNull()
    )


def _features() -> list:
    return [F.lit(1.0), F.col("x_lead_days"), F.col("x_stops"), F.col("x_departure_hour")]


def normal_equation_sums(train: DataFrame) -> DataFrame:
    """One row: X'X (upper triangle) and X'y sums over the training rows."""
    x = _features()
    y = F.col("price").cast("double")
    aggs = []
    for i in range(4):
        for j in range(i, 4):
            aggs.append(F.sum(x[i] * x[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(x[i] * y).alias(f"xy_{i}"))
    return train.agg(*aggs)


def solve_coefficients(sums: dict) -> list[float]:
    """Coefficients from the normal-equation sums; raises when the features are collinear."""
    xtx = np.zeros((4, 4))
    xty = np.zeros(4)
    for i in range(4):
        xty[i] = sums[f"xy_{i}"] or 0.0
        for j in range(i, 4):
            xtx[i, j] = xtx[j, i] = sums[f"xx_{i}_{j}"] or 0.0
    scale = np.sqrt(np.diag(xtx))
    if np.any(scale == 0):
        raise CollinearFeaturesError("a feature is zero on every training row")
    scaled = xtx / np.outer(scale, scale)
    if np.linalg.matrix_rank(scaled, tol=1e-10) < 4:
        raise CollinearFeaturesError("the features are collinear on the training rows")
    return list(np.linalg.solve(scaled, xty / scale) / scale)


def fit_price_regression(history: DataFrame) -> list[float]:
    """Fitted coefficients in ``TERMS`` order."""
    row = normal_equation_sums(training_rows(history)).first()
    return solve_coefficients(row.asDict())


def coefficients_frame(spark: SparkSession, coefficients: list[float]) -> DataFrame:
    """The coefficients as rows of (term, coefficient)."""
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame([(t, float(c)) for t, c in zip(TERMS, coefficients)], schema)


def predict_fare_prices(history: DataFrame, coefficients: list[float]) -> DataFrame:
    """Every training row with its predicted price and residual."""
    a, b, c, d = (F.lit(float(v)) for v in coefficients)
    predicted = a + b * F.col("x_lead_days") + c * F.col("x_stops") + d * F.col("x_departure_hour")
    return training_rows(history).select(
        *schemas.BUSINESS_COLUMNS,
        predicted.alias("predicted_price"),
        (F.col("price") - predicted).alias("residual"),
    )
