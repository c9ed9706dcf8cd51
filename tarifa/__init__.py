"""tarifa: clean, load and analyse scraped flight fares with PySpark.

The library turns scraped fare text (day-first dates, mixed 12- and 24-hour
clocks, booking lead texts, stop counts and prices) into typed rows, removes
duplicates, merges each landed batch into a price history, and reports prices
by route, airline, hour and booking lead time.  Every job is a composition of
built-in DataFrame operations so Catalyst can push filters into the Parquet
scans and run the cleaning inside whole-stage code generation.
"""

from tarifa import schemas

__all__ = ["schemas"]
