"""Typical prices over the last weeks, merged from one small stored summary per route and scrape day.

A summary holds the number of priced rows, a KLL sketch of the prices and a
HyperLogLog sketch of the flights. Sketches of several days merge into that of
all their rows, so a window of any length never reads the history again, and a
load renews only the summaries of its own days.

Both sketches keep small sets exactly. With ``PRICE_SKETCH_SIZE`` the rank of a
quartile is off by about 0.1 % of the rows, and with ``FLIGHT_SKETCH_BITS`` the
number of flights has a standard error below 0.8 %.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarifa.operators.reports import QUARTILES, ROUTE

PRICE_SKETCH_SIZE = 4096
FLIGHT_SKETCH_BITS = 14
WINDOW_DAYS = 28


def price_summaries(history: DataFrame) -> DataFrame:
    """One row per route and scrape date with prices: ``row_count``, and sketches of the prices and flights.

    Rows without a city, scrape date or price are left out. A row without an
    airline, departure date or departure time counts as a price but not as a flight.
    """
    flight = ["airline", "departure_date", "departure_time"]
    known = F.lit(True)
    for column in flight:
        known = known & F.col(column).isNotNull()
    priced = history.dropna(subset=[*ROUTE, "scrape_date", "price"])
    return priced.groupBy(*ROUTE, "scrape_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.kll_sketch_agg_bigint(F.col("price").cast("long"), PRICE_SKETCH_SIZE).alias("prices"),
        F.hll_sketch_agg(F.when(known, F.xxhash64(*flight)), FLIGHT_SKETCH_BITS).alias("flights"),
    )


def rolling_typical_prices(summaries: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Per route and scrape date of ``price_summaries``: quartiles, rows and flights of that day and the ``days - 1`` before.

    Returns ``n`` (exact), ``p25``, ``p50``, ``p75`` (prices that occur in the
    window) and ``flights``. A task holds one row per day of a route, however
    many fares the route has.
    """
    day = F.datediff("scrape_date", F.lit("1970-01-01"))
    window = Window.partitionBy(*ROUTE).orderBy(day).rangeBetween(1 - days, 0)
    merged = summaries.select(
        *ROUTE,
        "scrape_date",
        F.sum("row_count").over(window).alias("n"),
        F.kll_merge_agg_bigint("prices", PRICE_SKETCH_SIZE).over(window).alias("prices"),
        F.hll_union_agg("flights").over(window).alias("flights"),
    )
    quartiles = [F.kll_sketch_get_quantile_bigint("prices", F.lit(q)).cast("double").alias(f"p{round(100 * q)}") for q in QUARTILES]
    return merged.select(*ROUTE, "scrape_date", "n", *quartiles, F.hll_sketch_estimate("flights").alias("flights"))
