"""Comparing scrapers that saw the same offers, to find one that reads prices wrongly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifa.operators.cleaning import clean_fares_sql
from tarifa.sources.csv_files import INGEST_SCRAPE_FILES_SQL

# A flight as seen on one day.
OFFER = ["departure_city", "arrival_city", "airline", "departure_date", "cleaned_departure_time", "scrape_date"]


def compare_scrapers(clean: DataFrame, batches: DataFrame) -> DataFrame:
    """Per two scrapers with common offers: how many, how many at the same price, and the mean price difference.

    ``clean`` holds cleaned fares with their ``batch_id``. A scraper's price for
    an offer is its lowest one above 0, so repeated rows and files change
    nothing. Names of scrapers are compared without outer spaces and in lower case.
    """
    scrapers = batches.select("batch_id", F.lower(F.trim("scraper")).alias("scraper"))
    priced = clean.dropna(subset=OFFER).where("price > 0").join(scrapers, "batch_id")
    seen = priced.groupBy(*OFFER, "scraper").agg(F.min("price").alias("price"))
    # An offer has at most one price per scraper, and there are few scrapers.
    prices = seen.groupBy(*OFFER).agg(F.array_sort(F.collect_list(F.struct("scraper", "price"))).alias("prices"))
    first = prices.where(F.size("prices") > 1).select("prices", F.posexplode("prices").alias("place", "a"))
    both = first.select("a", F.explode(F.slice("prices", F.col("place") + 2, F.size("prices"))).alias("b"))
    return both.groupBy(F.col("a.scraper").alias("scraper_a"), F.col("b.scraper").alias("scraper_b")).agg(
        F.count("*").alias("shared_offers"),
        F.count_if(F.col("a.price") == F.col("b.price")).alias("same_price"),
        F.avg(F.col("a.price") - F.col("b.price")).alias("mean_difference"),
    )


_LANDED_SQL = f"(SELECT * FROM raw_fare_rows UNION ALL BY NAME SELECT * EXCLUDE (line_no) FROM ({INGEST_SCRAPE_FILES_SQL})) AS landed"

COMPARE_SCRAPERS_SQL = f"""
WITH seen AS (
    SELECT {", ".join(OFFER)}, lower(trim(scraper)) AS scraper, min(price) AS price
    FROM ({clean_fares_sql(_LANDED_SQL, with_batch=True)}) JOIN scrape_batches USING (batch_id)
    WHERE price > 0 AND {" AND ".join(f"{c} IS NOT NULL" for c in OFFER)}
    GROUP BY ALL
)
SELECT a.scraper AS scraper_a, b.scraper AS scraper_b, count(*) AS shared_offers,
       count(*) FILTER (a.price = b.price) AS same_price, avg(a.price - b.price) AS mean_difference
FROM seen a JOIN seen b USING ({", ".join(OFFER)})
WHERE a.scraper < b.scraper
GROUP BY ALL
"""
