"""A weekly price index over products that were on offer in both weeks compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarifa.session import materialize

# What must be equal for two fares to be the same product.
PRODUCT = ["departure_city", "arrival_city", "airline", "stops", "departure_date_distance"]


def fare_price_index(history: DataFrame) -> DataFrame:
    """Per week with fares, the price change of the products also sold in the last such week, chained from 100.

    A product's price is its mean over the week (Monday to Sunday, by scrape
    date), and ``price_ratio`` is the geometric mean of the products' changes,
    each counting once. So neither more rows of a dear route nor a new airline
    moves the index. Without ``shared_products`` the ratio is NULL and the index
    stays. Fares without a price above 0 are left out.
    """
    week = F.date_trunc("week", "scrape_date").cast("date").alias("week_start")
    priced = history.dropna(subset=[*PRODUCT, "scrape_date"]).where("price > 0")
    weekly = materialize(priced.groupBy(*PRODUCT, week).agg(F.avg("price").alias("price")), "product-weeks")
    # One row per calendar week, so these windows stay small however many fares there are.
    in_order = Window.orderBy("week_start")
    weeks = weekly.select("week_start").distinct().withColumn("week_before", F.lag("week_start").over(in_order))
    of_product = Window.partitionBy(*PRODUCT).orderBy("week_start")
    changes = weekly.select(
        "week_start",
        F.lag("week_start").over(of_product).alias("week_before"),
        F.log(F.col("price") / F.lag("price").over(of_product)).alias("change"),
    )
    changes = changes.groupBy("week_start", "week_before").agg(F.count("*").alias("shared_products"), F.avg("change").alias("change"))
    indexed = weeks.join(changes, ["week_start", "week_before"], "left")
    so_far = F.sum(F.coalesce("change", F.lit(0.0))).over(in_order)
    return indexed.select(
        "week_start",
        F.coalesce("shared_products", F.lit(0)).cast("long").alias("shared_products"),
        F.exp("change").alias("price_ratio"),
        (100 * F.exp(so_far)).alias("price_index"),
    )


FARE_PRICE_INDEX_SQL = """
WITH weekly AS (
    SELECT departure_city, arrival_city, airline, stops, departure_date_distance,
           CAST(date_trunc('week', scrape_date) AS DATE) AS week_start, AVG(price) AS price
    FROM fare_history
    WHERE departure_city IS NOT NULL AND arrival_city IS NOT NULL AND airline IS NOT NULL AND stops IS NOT NULL
        AND departure_date_distance IS NOT NULL AND scrape_date IS NOT NULL AND price > 0
    GROUP BY ALL
), weeks AS (
    SELECT w.week_start, (SELECT max(e.week_start) FROM weekly e WHERE e.week_start < w.week_start) AS week_before
    FROM (SELECT DISTINCT week_start FROM weekly) w
), ratios AS (
    SELECT w.week_start, count(b.price) AS shared_products, exp(avg(ln(n.price / b.price))) AS price_ratio
    FROM weeks w
    JOIN weekly n ON n.week_start = w.week_start
    LEFT JOIN weekly b ON b.week_start = w.week_before AND b.departure_city = n.departure_city
        AND b.arrival_city = n.arrival_city AND b.airline = n.airline AND b.stops = n.stops
        AND b.departure_date_distance = n.departure_date_distance
    GROUP BY w.week_start
)
SELECT week_start, shared_products, price_ratio,
       100 * (SELECT coalesce(product(e.price_ratio), 1) FROM ratios e WHERE e.week_start <= r.week_start) AS price_index
FROM ratios r
"""
