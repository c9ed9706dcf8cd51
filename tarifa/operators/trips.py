"""Advice for travellers from the stored history: connections, and when to book."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarifa.operators.flights import (
    FLIGHT,
    LATEST_PRICE_PER_FLIGHT_SQL,
    daily_lowest_prices,
    day_then_low_price,
    latest_price_per_flight,
    low_price_of,
)

CLOCK = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
LEAST_TRANSFER_SECONDS = 3600
LONGEST_STAY_DAYS = 14


def _seconds(clock: str) -> F.Column:
    hours, minutes, seconds = (F.substring(clock, start, 2).cast("int") for start in (1, 4, 7))
    return hours * 3600 + minutes * 60 + seconds


def cheapest_connections(history: DataFrame, least_transfer_seconds: int = LEAST_TRANSFER_SECONDS) -> DataFrame:
    """Per city pair and day, the cheapest trip with one change, its ``via_city`` and the cheapest direct price.

    A flight's price is the lowest one of its latest scrape. Both flights leave
    on the same day, the first one lands that day, and the second leaves at
    least ``least_transfer_seconds`` later.

    Before they meet, flights that cannot be part of a cheapest trip go: a first
    flight if another on its route lands no later for no more, and a second one
    if another leaves no earlier for no more. What is left per route and day is
    a short falling series of prices, so a busy airport does not pair all its
    arrivals with all its departures.
    """
    keys = [*FLIGHT, "arrival_time"]
    usable = history.dropna(subset=[*keys, "scrape_date", "price"])
    usable = usable.where(F.col("departure_time").rlike(CLOCK) & F.col("arrival_time").rlike(CLOCK))
    latest = usable.groupBy(*keys).agg(F.max(day_then_low_price(F.col("scrape_date"), F.col("price"))).alias("packed"))
    flights = latest.select(
        "departure_city",
        "arrival_city",
        "departure_date",
        _seconds("departure_time").alias("leaves"),
        _seconds("arrival_time").alias("lands"),
        low_price_of(F.col("packed")).alias("price"),
    )
    route_day = ["departure_city", "arrival_city", "departure_date"]
    changing = flights.where("departure_city <> arrival_city")

    def falling(legs: DataFrame, time: str, order: F.Column) -> DataFrame:
        cheapest = legs.groupBy(*route_day, time).agg(F.min("price").alias("price"))
        before = Window.partitionBy(*route_day).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        lower = cheapest.withColumn("best", F.min("price").over(before))
        return lower.where("best is null or price < best").drop("best")

    first = falling(changing.where("lands > leaves"), "lands", F.asc("lands")).select(
        "departure_city", F.col("arrival_city").alias("via_city"), "departure_date", "lands", F.col("price").alias("first_price")
    )
    second = falling(changing, "leaves", F.desc("leaves")).select(
        F.col("departure_city").alias("via_city"), "arrival_city", "departure_date", "leaves", "price"
    )
    trips = first.join(second, ["via_city", "departure_date"]).where(
        (F.col("leaves") >= F.col("lands") + least_transfer_seconds) & (F.col("departure_city") != F.col("arrival_city"))
    )
    total = (F.col("first_price").cast("long") + F.col("price")).alias("price")
    best = trips.groupBy(*route_day).agg(F.min(F.struct(total, F.col("via_city"))).alias("best"))
    direct = flights.groupBy(*route_day).agg(F.min("price").alias("direct_price"))
    return best.join(direct, route_day, "left").select(
        *route_day, "best.via_city", F.col("best.price").cast("int").alias("price"), "direct_price"
    )


def cheapest_round_trips(history: DataFrame, longest_stay: int = LONGEST_STAY_DAYS) -> DataFrame:
    """Per city pair and outbound day, the cheapest trip there and back within ``longest_stay`` days.

    Among equally cheap ones the earliest return counts. Each return day's
    lowest price is offered to the outbound days it can follow, and only the
    best one per outbound day is joined, so no flights are paired.
    """
    route_day = ["departure_city", "arrival_city", "departure_date"]
    flights = latest_price_per_flight(history).where("departure_city <> arrival_city")
    cheapest = flights.groupBy(*route_day).agg(F.min("price").alias("price"))
    day = F.col("departure_date")
    back = cheapest.select(
        F.col("arrival_city").alias("departure_city"),
        F.col("departure_city").alias("arrival_city"),
        F.struct("price", day.alias("return_date")).alias("back"),
        F.explode(F.sequence(F.date_sub(day, longest_stay), F.date_sub(day, 1))).alias("departure_date"),
    )
    trips = cheapest.join(back.groupBy(*route_day).agg(F.min("back").alias("back")), route_day)
    return trips.select(
        *route_day,
        "back.return_date",
        (F.col("price").cast("long") + F.col("back.price")).alias("price"),
        F.col("price").alias("outbound_price"),
        F.col("back.price").alias("return_price"),
    )


def savings_from_waiting(history: DataFrame) -> DataFrame:
    """Per route and days before departure: how often a flight got cheaper on a later day, and the mean saving.

    ``mean_saving`` is a day's lowest price less the lowest price of any later
    day, so it is negative where waiting cost money. A flight's last day has no
    later price and is left out.
    """
    later = Window.partitionBy(*FLIGHT).orderBy("scrape_date").rowsBetween(1, Window.unboundedFollowing)
    days = daily_lowest_prices(history).withColumn("later_price", F.min("price").over(later)).where("later_price is not null")
    ahead = F.datediff("departure_date", "scrape_date").cast("int").alias("days_ahead")
    return days.groupBy("departure_city", "arrival_city", ahead).agg(
        F.count("*").alias("observations"),
        F.count_if(F.col("later_price") < F.col("price")).alias("cheaper_later"),
        F.avg(F.col("price").cast("double") - F.col("later_price")).alias("mean_saving"),
    )


CHEAPEST_CONNECTIONS_SQL = """
WITH h AS (
    SELECT * FROM fare_history
    WHERE departure_city IS NOT NULL AND arrival_city IS NOT NULL AND airline IS NOT NULL AND scrape_date IS NOT NULL
      AND departure_date IS NOT NULL AND price IS NOT NULL
      AND regexp_matches(departure_time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
      AND regexp_matches(arrival_time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
), f AS (
    SELECT departure_city, arrival_city, airline, departure_date, CAST(departure_time AS TIME) AS leaves,
           CAST(arrival_time AS TIME) AS lands, arg_min(price, (-epoch(scrape_date), price)) AS price
    FROM h GROUP BY ALL
), trips AS (
    SELECT a.departure_city, b.arrival_city, a.departure_date, a.arrival_city AS via_city, a.price + b.price AS price
    FROM f a JOIN f b ON b.departure_city = a.arrival_city AND b.departure_date = a.departure_date
    WHERE a.departure_city <> a.arrival_city AND b.departure_city <> b.arrival_city
      AND a.departure_city <> b.arrival_city AND a.lands > a.leaves
      AND epoch(b.leaves) >= epoch(a.lands) + 3600
), best AS (
    SELECT departure_city, arrival_city, departure_date, arg_min(via_city, (price, via_city)) AS via_city, min(price) AS price
    FROM trips GROUP BY ALL
)
SELECT best.*, (SELECT min(price) FROM f WHERE f.departure_city = best.departure_city
    AND f.arrival_city = best.arrival_city AND f.departure_date = best.departure_date) AS direct_price
FROM best
"""

SAVINGS_FROM_WAITING_SQL = """
WITH d AS (
    SELECT departure_city, arrival_city, airline, departure_date, departure_time, scrape_date, min(price) AS price
    FROM fare_history
    WHERE departure_city IS NOT NULL AND arrival_city IS NOT NULL AND airline IS NOT NULL
      AND departure_date IS NOT NULL AND departure_time IS NOT NULL AND scrape_date IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
), l AS (
    SELECT a.departure_city, a.arrival_city, a.departure_date - a.scrape_date AS days_ahead, a.price,
           min(b.price) AS later_price
    FROM d a JOIN d b ON a.departure_city = b.departure_city AND a.arrival_city = b.arrival_city
        AND a.airline = b.airline AND a.departure_date = b.departure_date AND a.departure_time = b.departure_time
        AND b.scrape_date > a.scrape_date
    GROUP BY a.departure_city, a.arrival_city, a.airline, a.departure_date, a.departure_time, a.scrape_date, a.price
)
SELECT departure_city, arrival_city, CAST(days_ahead AS INTEGER) AS days_ahead, count(*) AS observations,
       count(*) FILTER (WHERE later_price < price) AS cheaper_later, avg(price - later_price) AS mean_saving
FROM l GROUP BY ALL
"""

CHEAPEST_ROUND_TRIPS_SQL = f"""
WITH flights AS ({LATEST_PRICE_PER_FLIGHT_SQL})
SELECT o.departure_city, o.arrival_city, o.departure_date, r.departure_date AS return_date,
       CAST(o.price AS BIGINT) + r.price AS price, o.price AS outbound_price, r.price AS return_price
FROM flights o
JOIN flights r ON r.departure_city = o.arrival_city AND r.arrival_city = o.departure_city
    AND r.departure_date BETWEEN o.departure_date + 1 AND o.departure_date + {LONGEST_STAY_DAYS}
WHERE o.departure_city <> o.arrival_city
QUALIFY row_number() OVER (
    PARTITION BY o.departure_city, o.arrival_city, o.departure_date
    ORDER BY CAST(o.price AS BIGINT) + r.price, r.departure_date) = 1
"""
