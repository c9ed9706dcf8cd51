"""Per-flight price tracking over the stored history.

A flight is one departure: route, airline, departure date and time, all
non-NULL and compared as exact text.  Both jobs first aggregate to one row
per flight and scrape day, so a window only ever sees a flight's days (at
most the length of the booking horizon), never a hot route's raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FLIGHT = ["departure_city", "arrival_city", "airline", "departure_date", "departure_time"]


def _flights(history: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for k in FLIGHT:
        cond = cond & F.col(k).isNotNull()
    return history.filter(cond)


_EPOCH = "1970-01-01"
_LOW_BITS = 1 << 32
_INT_MAX = (1 << 31) - 1


def day_then_low_price(day: Column, price: Column) -> Column:
    """(day, lower price first) packed in one BIGINT whose order is that pair's order.

    Days since 1970 take the high bits and ``2^31 - 1 - price`` the low 32
    bits (any INT price fits), so ``max`` finds the latest day and, within
    it, the lowest price, and stays a hash aggregate (``max`` of a struct
    would force a sort-based aggregate).
    """
    days = F.datediff(day, F.lit(_EPOCH)).cast("long")
    return days * F.lit(_LOW_BITS) + (F.lit(_INT_MAX) - price.cast("long"))


def low_price_of(packed: Column) -> Column:
    """The price in a value of ``day_then_low_price``."""
    low = packed - F.shiftright(packed, 32) * F.lit(_LOW_BITS)
    return (F.lit(_INT_MAX) - low).cast("int")


def latest_price_per_flight(history: DataFrame) -> DataFrame:
    """Each flight's latest scrape date, the lowest price seen that day, and its observation count.

    One hash aggregate with partial aggregation map-side: the maximum of the
    packed (scrape_date, lower price) gives both values at once.
    """
    seen = _flights(history).filter(F.col("price").isNotNull() & F.col("scrape_date").isNotNull())
    latest = seen.groupBy(*FLIGHT).agg(
        F.max(day_then_low_price(F.col("scrape_date"), F.col("price"))).alias("packed"),
        F.count(F.lit(1)).alias("observations"),
    )
    days = F.shiftright(F.col("packed"), 32)
    return latest.select(
        *FLIGHT,
        F.date_add(F.lit(_EPOCH).cast("date"), days.cast("int")).alias("latest_scrape_date"),
        low_price_of(F.col("packed")).alias("price"),
        "observations",
    )


def daily_lowest_prices(history: DataFrame) -> DataFrame:
    """One row per flight and scrape day with the lowest non-NULL price of that day."""
    seen = _flights(history).filter(F.col("price").isNotNull() & F.col("scrape_date").isNotNull())
    return seen.groupBy(*FLIGHT, "scrape_date").agg(F.min("price").alias("price"))


def price_changes_per_flight(history: DataFrame) -> DataFrame:
    """One row per day whose lowest price differs from the flight's previous scrape day."""
    days = daily_lowest_prices(history)
    w = Window.partitionBy(*FLIGHT).orderBy("scrape_date")
    with_prev = days.select(
        *FLIGHT,
        "scrape_date",
        F.lag("scrape_date").over(w).alias("previous_scrape_date"),
        F.lag("price").over(w).alias("previous_price"),
        "price",
    )
    return with_prev.filter(
        F.col("previous_price").isNotNull() & (F.col("price") != F.col("previous_price"))
    ).withColumn("price_change", (F.col("price") - F.col("previous_price")).cast("int"))


_FLIGHT_SQL = " AND ".join(f"{c} IS NOT NULL" for c in FLIGHT)

LATEST_PRICE_PER_FLIGHT_SQL = (
    "WITH s AS (SELECT * FROM fare_history WHERE " + _FLIGHT_SQL + " AND price IS NOT NULL "
    "AND scrape_date IS NOT NULL), m AS (SELECT departure_city, arrival_city, airline, departure_date, "
    "departure_time, max(scrape_date) AS latest_scrape_date, count(*) AS observations FROM s GROUP BY ALL) "
    "SELECT m.departure_city, m.arrival_city, m.airline, m.departure_date, m.departure_time, "
    "m.latest_scrape_date, (SELECT min(price) FROM s WHERE s.departure_city = m.departure_city "
    "AND s.arrival_city = m.arrival_city AND s.airline = m.airline AND s.departure_date = m.departure_date "
    "AND s.departure_time = m.departure_time AND s.scrape_date = m.latest_scrape_date) AS price, "
    "m.observations FROM m"
)

PRICE_CHANGES_PER_FLIGHT_SQL = (
    "WITH d AS (SELECT departure_city, arrival_city, airline, departure_date, departure_time, scrape_date, "
    "min(price) AS price FROM fare_history WHERE " + _FLIGHT_SQL + " AND price IS NOT NULL "
    "AND scrape_date IS NOT NULL GROUP BY ALL), l AS (SELECT *, "
    "lag(scrape_date) OVER w AS previous_scrape_date, lag(price) OVER w AS previous_price FROM d "
    "WINDOW w AS (PARTITION BY departure_city, arrival_city, airline, departure_date, departure_time "
    "ORDER BY scrape_date)) "
    "SELECT departure_city, arrival_city, airline, departure_date, departure_time, scrape_date, "
    "previous_scrape_date, previous_price, price, CAST(price - previous_price AS INTEGER) AS price_change "
    "FROM l WHERE previous_price IS NOT NULL AND price <> previous_price"
)
