"""Approximate statistics for large histories, with stated error bounds.

* Quartiles use Spark's Greenwald-Khanna ``percentile_approx``: with
  ``accuracy`` A the rank error is at most n/A, and every answer is one of
  the group's values.  A = 1000 gives 0.1%, inside a 1% budget.
* Distinct flights use HyperLogLog++ (``approx_count_distinct``) with a
  relative standard deviation of 1%, so a 5% bound is five deviations away.
* Heavy-hitter routes are counted with one aggregate whose partial step runs
  map-side; its counts are exact, so the counting error is zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifa.operators.reports import QUARTILES, ROUTE, hours_of

QUANTILE_ACCURACY = 1000
DISTINCT_RSD = 0.01


def approx_price_quartiles_by_route(history: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per route with a priced row: exact priced-row count and approximate quartiles."""
    price = F.col("price").cast("double")
    priced = history.filter(
        F.col("departure_city").isNotNull() & F.col("arrival_city").isNotNull() & F.col("price").isNotNull()
    )
    q = F.percentile_approx(price, QUARTILES, accuracy)
    stats = priced.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return stats.select(
        *ROUTE, "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )


def approx_hour_price_stats(history: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per departure hour with a price: exact count, mean, min, max and approximate quartiles."""
    price = F.col("price").cast("double")
    q = F.percentile_approx(price, QUARTILES, accuracy)
    stats = (
        hours_of(history)
        .filter(F.col("price").isNotNull())
        .groupBy("departure_hour")
        .agg(
            F.count(price).alias("count"),
            F.avg(price).alias("mean"),
            F.min(price).alias("min"),
            q.alias("q"),
            F.max(price).alias("max"),
        )
    )
    return stats.select(
        F.col("departure_hour").cast("int"),
        "count",
        "mean",
        "min",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
        "max",
    )


def approx_distinct_flights_per_route(history: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per route: estimated distinct (airline, departure date, departure time) and exact row count."""
    routed = history.filter(F.col("departure_city").isNotNull() & F.col("arrival_city").isNotNull())
    is_flight = (
        F.col("airline").isNotNull() & F.col("departure_date").isNotNull() & F.col("departure_time").isNotNull()
    )
    flight = F.when(is_flight, F.struct("airline", "departure_date", "departure_time"))
    stats = routed.groupBy(*ROUTE).agg(
        F.approx_count_distinct(flight, rsd).alias("flights_estimate"),
        F.count(F.lit(1)).alias("row_count"),
        F.count(flight).alias("flight_rows"),
    )
    return stats.filter(F.col("flight_rows") > 0).select(*ROUTE, "flights_estimate", "row_count")


def frequent_routes(
    raw: DataFrame, support: float = 0.05, slack: float = 0.005
) -> DataFrame:
    """Routes holding at least ``support`` of the rows with both cities, with their row counts.

    A route is reported when its count reaches ``(support - slack)`` of N, so
    every route at ``support`` is reported and none below ``support - 2*slack``.
    N comes from the per-route counts themselves, a scalar subquery over the
    small aggregate, so the rows are read once.
    """
    routed = raw.filter(F.col("departure_city").isNotNull() & F.col("arrival_city").isNotNull())
    counts = routed.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("estimated_rows"))
    total = counts.select(F.sum("estimated_rows")).scalar()
    return counts.filter(F.col("estimated_rows") >= F.lit(support - slack) * total)
