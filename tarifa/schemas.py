"""Column names and schemas of the fare tables.

Three shapes of the same fare observation flow through the library:

* raw fares: the ten texts exactly as a scraper delivered them, in staging
  order (a CSV binds its fields to these names by position);
* cleaned fares: typed dates, lead days, stop count and price, with the two
  clock texts normalised to ``HH:mm`` and named ``cleaned_*``;
* stored fares: the production types (``HH:mm:ss`` clocks, stops as text,
  whole-euro price) plus the ``last_update`` stamp of the load that last
  wrote the row.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten staging columns, in the order a scrape file lists them.
RAW_COLUMNS = [
    "departure_city",
    "arrival_city",
    "scrape_date",
    "departure_date",
    "departure_date_distance",
    "departure_time",
    "arrival_time",
    "airline",
    "stops",
    "price",
]

# The ten cleaned columns; deduplication compares all of them.
CLEAN_COLUMNS = [
    "departure_city",
    "arrival_city",
    "scrape_date",
    "departure_date",
    "departure_date_distance",
    "cleaned_departure_time",
    "cleaned_arrival_time",
    "airline",
    "stops",
    "price",
]

# The ten business columns of the production history.
BUSINESS_COLUMNS = list(RAW_COLUMNS)

STORED_COLUMNS = BUSINESS_COLUMNS + ["last_update"]

# Text columns whose stored width is 30 characters; longer values are rejected.
WIDTH_LIMITED_COLUMNS = ["departure_city", "arrival_city", "airline"]
TEXT_WIDTH = 30

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

RAW_ROWS_SCHEMA = T.StructType(list(RAW_SCHEMA.fields) + [T.StructField("batch_id", T.LongType(), True)])

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("departure_city", T.StringType(), True),
        T.StructField("arrival_city", T.StringType(), True),
        T.StructField("scrape_date", T.DateType(), True),
        T.StructField("departure_date", T.DateType(), True),
        T.StructField("departure_date_distance", T.IntegerType(), True),
        T.StructField("cleaned_departure_time", T.StringType(), True),
        T.StructField("cleaned_arrival_time", T.StringType(), True),
        T.StructField("airline", T.StringType(), True),
        T.StructField("stops", T.IntegerType(), True),
        T.StructField("price", T.DoubleType(), True),
    ]
)

BUSINESS_SCHEMA = T.StructType(
    [
        T.StructField("departure_city", T.StringType(), True),
        T.StructField("arrival_city", T.StringType(), True),
        T.StructField("scrape_date", T.DateType(), True),
        T.StructField("departure_date", T.DateType(), True),
        T.StructField("departure_date_distance", T.IntegerType(), True),
        T.StructField("departure_time", T.StringType(), True),
        T.StructField("arrival_time", T.StringType(), True),
        T.StructField("airline", T.StringType(), True),
        T.StructField("stops", T.StringType(), True),
        T.StructField("price", T.IntegerType(), True),
    ]
)

STORED_SCHEMA = T.StructType(
    list(BUSINESS_SCHEMA.fields) + [T.StructField("last_update", T.TimestampNTZType(), False)]
)

# DDL of the production table; Parquet accepts NOT NULL without enforcing it,
# so writers check last_update themselves.
STORED_DDL = (
    "departure_city STRING, arrival_city STRING, scrape_date DATE, departure_date DATE, "
    "departure_date_distance INT, departure_time STRING, arrival_time STRING, airline STRING, "
    "stops STRING, price INT, last_update TIMESTAMP_NTZ"
)
