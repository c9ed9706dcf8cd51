"""One spelling for every city and airline."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tarifa.session import materialize

CITY_COLUMNS = ["departure_city", "arrival_city"]


@F.pandas_udf(StringType())
def _name_key(spellings: pd.Series) -> pd.Series:
    """Trimmed, upper-cased and composed text; equal for all spellings of a name."""
    return spellings.map(lambda s: unicodedata.normalize("NFC", s.strip(" ").upper()))


def preferred_spellings(fares: DataFrame) -> DataFrame:
    """``kind`` (city or airline), ``spelling`` and ``preferred``, the name's most frequent spelling.

    Ties go to the first spelling in code-point order. Names are compared after
    the spellings are counted, so Python sees each spelling once, not each row.
    """
    texts = [F.struct(F.lit("city").alias("kind"), F.col(c).alias("spelling")) for c in CITY_COLUMNS]
    texts.append(F.struct(F.lit("airline").alias("kind"), F.col("airline").alias("spelling")))
    counted = fares.select(F.explode(F.array(*texts)).alias("t")).select("t.*").where("spelling is not null")
    counted = counted.groupBy("kind", "spelling").agg(F.count("*").alias("n"))
    named = materialize(counted.withColumn("name", _name_key("spelling")), "spellings")
    best = named.groupBy("kind", "name").agg(F.min(F.struct(-F.col("n"), F.col("spelling"))).alias("best"))
    return named.join(best, ["kind", "name"]).select("kind", "spelling", F.col("best.spelling").alias("preferred"))


def conform_names(fares: DataFrame) -> DataFrame:
    """``fares`` with each city and airline in its name's most frequent spelling; rows and NULLs stay.

    The spellings are written before they are joined, so the planner knows their
    size and leaves the fares unshuffled while they are few.
    """
    spellings = materialize(preferred_spellings(fares), "preferred-spellings")
    conformed = fares
    for column in [*CITY_COLUMNS, "airline"]:
        kind = "city" if column in CITY_COLUMNS else "airline"
        of_kind = spellings.where(F.col("kind") == kind).select(
            F.col("spelling").alias(column), F.col("preferred").alias(f"_{column}")
        )
        conformed = conformed.join(of_kind, column, "left")
    renamed = [F.col(f"_{c}").alias(c) if c in (*CITY_COLUMNS, "airline") else F.col(c) for c in fares.columns]
    return conformed.select(*renamed)


def conform_names_sql(clean_sql: str) -> str:
    """DuckDB: the cleaned rows of ``clean_sql`` with one spelling per city and airline."""
    name = "nfc_normalize(upper(replace(trim(s), 'ß', 'SS')))"
    return (
        f"WITH c AS ({clean_sql}), t AS (SELECT 'city' AS kind, departure_city AS s FROM c UNION ALL "
        "SELECT 'city', arrival_city FROM c UNION ALL SELECT 'airline', airline FROM c), "
        f"n AS (SELECT kind, s, {name} AS name, count(*) AS n FROM t WHERE s IS NOT NULL GROUP BY ALL), "
        "p AS (SELECT kind, s, first_value(s) OVER (PARTITION BY kind, name ORDER BY n DESC, s) AS best FROM n) "
        "SELECT d.best AS departure_city, a.best AS arrival_city, scrape_date, departure_date, "
        "departure_date_distance, cleaned_departure_time, cleaned_arrival_time, l.best AS airline, stops, price "
        "FROM c LEFT JOIN p d ON d.kind = 'city' AND d.s = c.departure_city "
        "LEFT JOIN p a ON a.kind = 'city' AND a.s = c.arrival_city "
        "LEFT JOIN p l ON l.kind = 'airline' AND l.s = c.airline"
    )
