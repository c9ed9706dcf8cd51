"""Price reports over the stored fare history.

Every report is a grouped aggregate that Spark computes in two steps: a
partial aggregate inside each scan task, then a final one after a shuffle of
the partial rows only.  A key that holds a third of the rows is therefore
collapsed map-side before anything moves.  Text keys are compared exactly and
rows whose grouping key is NULL are left out of that report only.  The mean
price is the mean of the group's non-NULL prices; a group whose prices are
all NULL is kept with a NULL mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarifa.functions import cleaning as fn
from tarifa.operators.ranking import global_row_number
from tarifa.session import materialize

ROUTE = ["departure_city", "arrival_city"]
QUARTILES = [0.25, 0.5, 0.75]
# What price totals are kept for, besides the scrape date.
TOTAL_KEYS = [*ROUTE, "airline", "departure_date_distance"]


def _keys_present(df: DataFrame, keys: list[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def price_totals(history: DataFrame) -> DataFrame:
    """Rows, priced rows and the sum of prices per scrape date and ``TOTAL_KEYS``, NULL keys included.

    ``mean_price`` takes these totals in place of the history.
    """
    return history.groupBy("scrape_date", *TOTAL_KEYS).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("price").alias("priced_rows"),
        F.sum(F.col("price").cast("long")).alias("price_sum"),
    )


def mean_price(df: DataFrame, keys: list[str], with_count: bool = False) -> DataFrame:
    """Mean of non-NULL prices per key; ``row_count`` counts all rows when asked."""
    if "price_sum" in df.columns:
        mean, rows = F.try_divide(F.sum("price_sum"), F.sum("priced_rows")), F.sum("row_count")
    else:
        mean, rows = F.avg(F.col("price").cast("double")), F.count(F.lit(1))
    aggs = [mean.alias("price")]
    if with_count:
        aggs.append(rows.alias("row_count"))
    return _keys_present(df, keys).groupBy(*keys).agg(*aggs)


def avg_price_by_route(history: DataFrame) -> DataFrame:
    """Mean price per departure and arrival city; direction matters."""
    return mean_price(history, ROUTE)


def avg_price_by_lead_time(history: DataFrame) -> DataFrame:
    """Mean price per booking lead time in days."""
    return mean_price(history, ["departure_date_distance"])


def avg_price_by_route_airline(history: DataFrame) -> DataFrame:
    """Mean price per route and airline; a codeshare text is one airline value."""
    return mean_price(history, ROUTE + ["airline"])


def avg_price_by_stops(history: DataFrame) -> DataFrame:
    """Mean price and row count per stored stops text."""
    return mean_price(history, ["stops"], with_count=True)


def avg_price_by_route_lead_time(history: DataFrame) -> DataFrame:
    """Mean price and row count per route and lead time: how a route's price moves as departure nears."""
    return mean_price(history, ROUTE + ["departure_date_distance"], with_count=True)


def avg_price_by_days_ahead(history: DataFrame) -> DataFrame:
    """Mean price and row count by the exact days between scrape and departure dates."""
    days = F.datediff("departure_date", "scrape_date").cast("int")
    with_days = history.filter(F.col("departure_date").isNotNull() & F.col("scrape_date").isNotNull())
    return mean_price(with_days.withColumn("days_ahead", days), ["days_ahead"], with_count=True)


def avg_price_by_departure_date(history: DataFrame) -> DataFrame:
    """Daily series: mean price, row count and distinct routes per departure date."""
    return (
        _keys_present(history, ["departure_date"])
        .groupBy("departure_date")
        .agg(
            F.avg(F.col("price").cast("double")).alias("price"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("departure_city", "arrival_city").alias("routes"),
        )
    )


def avg_price_by_departure_weekday(history: DataFrame) -> DataFrame:
    """Mean price and row count per ISO weekday of departure (1 Monday ... 7 Sunday)."""
    dated = _keys_present(history, ["departure_date"])
    weekday = (F.weekday("departure_date") + 1).cast("int").alias("departure_weekday")
    return mean_price(dated.select(weekday, "price"), ["departure_weekday"], with_count=True)


def route_price_matrix(history: DataFrame, arrivals: list[str] | None = None) -> DataFrame:
    """Mean prices pivoted to departure cities × arrival cities, the heatmap's data.

    Missing routes are NULL.  Routes whose prices are all NULL are dropped
    first, so no row or column is entirely NULL.  Pass ``arrivals`` to fix
    the columns and skip the job that finds them.
    """
    means = avg_price_by_route(history).filter(F.col("price").isNotNull())
    return means.groupBy("departure_city").pivot("arrival_city", arrivals).agg(F.first("price"))


def hours_of(history: DataFrame) -> DataFrame:
    """History rows with ``departure_hour`` from an ``HH:mm:ss`` departure time; others left out."""
    return add_departure_hour(history).filter(F.col("departure_hour").isNotNull())


def price_stats_by_hour(history: DataFrame) -> DataFrame:
    """Per departure hour: count, mean, sample deviation, min, exact quartiles, max.

    Quartiles interpolate linearly between order statistics.  Exact
    percentiles keep each group's distinct values; whole-euro prices keep
    that small, and all three quartiles come from one aggregate.
    """
    price = F.col("price").cast("double")
    q = F.percentile(price, F.lit(QUARTILES))
    stats = hours_of(history).groupBy("departure_hour").agg(
        F.count(price).alias("count"),
        F.avg(price).alias("mean"),
        F.stddev_samp(price).alias("std"),
        F.min(price).alias("min"),
        q.alias("q"),
        F.max(price).alias("max"),
    )
    return stats.select(
        F.col("departure_hour").cast("int"),
        "count",
        "mean",
        "std",
        "min",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
        "max",
    )


def price_quartiles_by_route(history: DataFrame) -> DataFrame:
    """Exact price quartiles per route, with the number of priced rows."""
    price = F.col("price").cast("double")
    stats = _keys_present(history, ROUTE).groupBy(*ROUTE).agg(
        F.count(price).alias("n"), F.percentile(price, F.lit(QUARTILES)).alias("q")
    )
    return stats.select(
        *ROUTE, "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )


def avg_price_by_airline(history: DataFrame) -> DataFrame:
    """Mean price per airline."""
    return mean_price(history, ["airline"])


def rank_airlines_by_price(history: DataFrame) -> DataFrame:
    """Airlines by mean price, dearest first, NULL means last, ties by name; the bar chart's data."""
    means = avg_price_by_airline(history)
    order = [F.col("price").desc_nulls_last(), F.col("airline").asc()]
    ranked = global_row_number(means, order, "price_rank")
    return ranked.select("airline", "price", "price_rank").orderBy("price_rank")


def airlines_per_route(history: DataFrame) -> DataFrame:
    """Exact count of distinct non-NULL airline texts per route, showing where carriers compete."""
    return (
        _keys_present(history, ROUTE)
        .groupBy(*ROUTE)
        .agg(F.count_distinct("airline").alias("airline_count"))
        .select(fn.route_label().alias("route"), *ROUTE, "airline_count")
    )


def filter_airlines(df: DataFrame, airlines: list[str]) -> DataFrame:
    """Rows whose airline is one of ``airlines``, matched exactly and case-sensitively."""
    return df.filter(F.col("airline").isin(*airlines))


def add_route_label(df: DataFrame) -> DataFrame:
    """Adds ``route`` as ``<departure> - <arrival>``; direction matters, NULL cities give NULL."""
    return df.withColumn("route", fn.route_label())


def add_departure_hour(df: DataFrame) -> DataFrame:
    """Adds ``departure_hour`` (0-23) from an ``HH:mm:ss`` departure time; NULL for other text."""
    return df.withColumn("departure_hour", fn.stored_hour("departure_time"))


def shared_routes(per_route_airline: DataFrame, min_airlines: int = 2) -> DataFrame:
    """Route labels with at least ``min_airlines`` distinct airlines among the given rows."""
    return (
        per_route_airline.groupBy("route")
        .agg(F.count_distinct("airline").alias("airline_count"))
        .filter(F.col("airline_count") >= min_airlines)
    )


def first_routes(routes: DataFrame, n: int = 15) -> DataFrame:
    """The first ``n`` route labels in code-point order (a distributed top-n)."""
    return routes.orderBy("route").limit(n).select("route")


def keep_routes(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Rows whose route label is in ``routes``."""
    return df.join(routes, "route", "left_semi")


def compare_airlines(history: DataFrame, airlines: list[str], min_airlines: int = 2, n: int = 15) -> DataFrame:
    """Mean price per listed airline on the first ``n`` shared routes by label.

    Only listed airlines (matched exactly) count towards ``min_airlines``;
    rows with a NULL price still count.  Routes are taken in code-point order
    of their ``<departure> - <arrival>`` label: the grouped chart's data.
    The route list is at most ``n`` labels, a proven bound, so it is broadcast.
    """
    selected = filter_airlines(_keys_present(history, ROUTE), airlines)
    per_airline = add_route_label(
        selected.groupBy(*ROUTE, "airline").agg(F.avg(F.col("price").cast("double")).alias("price"))
    )
    chosen = first_routes(shared_routes(per_airline, min_airlines), n)
    return keep_routes(per_airline, chosen).select("route", *ROUTE, "airline", "price")


def cheapest_airline_per_route(history: DataFrame) -> DataFrame:
    """Per route, the airline(s) with the lowest mean price, and how many airlines have a price."""
    per_airline = mean_price(history, ROUTE + ["airline"]).filter(F.col("price").isNotNull())
    per_route = per_airline.groupBy(*ROUTE).agg(
        F.min("price").alias("lowest"), F.count(F.lit(1)).alias("airlines_on_route")
    )
    return (
        per_airline.join(per_route, ROUTE)
        .filter(F.col("price") == F.col("lowest"))
        .select(*ROUTE, "airline", "price", "airlines_on_route")
    )


def route_price_trend(history: DataFrame) -> DataFrame:
    """Mean price per route and scrape week (Monday to Sunday), and its change from the calendar week before.

    The change is NULL after a week without rows or without a price.
    """
    week = F.date_trunc("week", "scrape_date").cast("date").alias("week_start")
    weekly = _keys_present(history, ROUTE + ["scrape_date"]).groupBy(*ROUTE, week)
    weekly = weekly.agg(F.avg(F.col("price").cast("double")).alias("price"))
    by_route = Window.partitionBy(*ROUTE).orderBy("week_start")
    follows = F.lag("week_start").over(by_route) == F.date_sub("week_start", 7)
    change = F.when(follows, F.col("price") - F.lag("price").over(by_route))
    return weekly.withColumn("price_change", change)


ROUTE_PRICE_TREND_SQL = """
WITH weekly AS (
    SELECT departure_city, arrival_city, CAST(date_trunc('week', scrape_date) AS DATE) AS week_start,
           AVG(CAST(price AS DOUBLE)) AS price
    FROM fare_history
    WHERE departure_city IS NOT NULL AND arrival_city IS NOT NULL AND scrape_date IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, w.price - b.price AS price_change
FROM weekly w
LEFT JOIN weekly b ON w.departure_city = b.departure_city AND w.arrival_city = b.arrival_city
    AND b.week_start = w.week_start - 7
"""


def flag_price_outliers(history: DataFrame, k: float = 3.0) -> DataFrame:
    """History rows whose price lies more than ``k`` sample deviations from the route mean.

    The statistics, one row per route, are written before they are joined back.
    The planner then knows their size and broadcasts them while they are small,
    so the history is not shuffled.
    """
    priced = _keys_present(history, ROUTE)
    price = F.col("price").cast("double")
    stats = priced.groupBy(*ROUTE).agg(F.avg(price).alias("route_mean"), F.stddev_samp(price).alias("route_std"))
    stats = stats.filter(F.col("route_std").isNotNull() & (F.col("route_std") > 0))
    stats = materialize(stats, "route-statistics")
    joined = priced.filter(F.col("price").isNotNull()).join(stats, ROUTE)
    z = (F.col("price") - F.col("route_mean")) / F.col("route_std")
    return (
        joined.filter(F.abs(F.col("price") - F.col("route_mean")) > F.lit(k) * F.col("route_std"))
        .select(*history.columns, "route_mean", "route_std", z.alias("z"))
    )


def missing_scrape_days(history: DataFrame) -> DataFrame:
    """Days strictly between a route's first and last scrape with no row for that route.

    The candidate days per route are bounded by the calendar span, not by
    the row count; the observed days are deduplicated before the anti join.
    """
    observed = _keys_present(history, ROUTE + ["scrape_date"]).select(*ROUTE, "scrape_date").distinct()
    spans = observed.groupBy(*ROUTE).agg(F.min("scrape_date").alias("first"), F.max("scrape_date").alias("last"))
    candidates = spans.filter(F.datediff("last", "first") > 1).select(
        *ROUTE,
        F.explode(F.sequence(F.date_add("first", 1), F.date_sub("last", 1))).alias("missing_date"),
    )
    return candidates.join(
        observed.withColumnRenamed("scrape_date", "missing_date"), ROUTE + ["missing_date"], "left_anti"
    )


def history_load_audit(history: DataFrame) -> DataFrame:
    """Rows per load stamp, with NULL-price rows and distinct scrape dates among them."""
    return history.groupBy("last_update").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("price").isNull(), F.lit(1))).alias("null_price_rows"),
        F.count_distinct("scrape_date").alias("scrape_dates"),
    )


def fare_table_preview(table: DataFrame, n: int = 2) -> DataFrame:
    """Any ``n`` rows of a fare table, for a quick look after a load."""
    return table.limit(n)


# --- The same reports in DuckDB SQL over a view named fare_history. ---------

AVG_PRICE_BY_ROUTE_SQL = (
    "SELECT departure_city, arrival_city, avg(CAST(price AS DOUBLE)) AS price FROM fare_history "
    "WHERE departure_city IS NOT NULL AND arrival_city IS NOT NULL GROUP BY ALL"
)
AVG_PRICE_BY_LEAD_TIME_SQL = (
    "SELECT departure_date_distance, avg(CAST(price AS DOUBLE)) AS price FROM fare_history "
    "WHERE departure_date_distance IS NOT NULL GROUP BY ALL"
)
AVG_PRICE_BY_ROUTE_AIRLINE_SQL = (
    "SELECT departure_city, arrival_city, airline, avg(CAST(price AS DOUBLE)) AS price FROM fare_history "
    "WHERE departure_city IS NOT NULL AND arrival_city IS NOT NULL AND airline IS NOT NULL GROUP BY ALL"
)
AVG_PRICE_BY_STOPS_SQL = (
    "SELECT stops, avg(CAST(price AS DOUBLE)) AS price, count(*) AS row_count FROM fare_history "
    "WHERE stops IS NOT NULL GROUP BY ALL"
)
AVG_PRICE_BY_ROUTE_LEAD_TIME_SQL = (
    "SELECT departure_city, arrival_city, departure_date_distance, avg(CAST(price AS DOUBLE)) AS price, "
    "count(*) AS row_count FROM fare_history WHERE departure_city IS NOT NULL AND arrival_city IS NOT NULL "
    "AND departure_date_distance IS NOT NULL GROUP BY ALL"
)
AVG_PRICE_BY_DAYS_AHEAD_SQL = (
    "SELECT CAST(departure_date - scrape_date AS INTEGER) AS days_ahead, avg(CAST(price AS DOUBLE)) AS price, "
    "count(*) AS row_count FROM fare_history WHERE departure_date IS NOT NULL AND scrape_date IS NOT NULL "
    "GROUP BY ALL"
)
AVG_PRICE_BY_DEPARTURE_DATE_SQL = (
    "SELECT departure_date, avg(CAST(price AS DOUBLE)) AS price, count(*) AS row_count, "
    "count(DISTINCT CASE WHEN departure_city IS NOT NULL AND arrival_city IS NOT NULL "
    "THEN (departure_city, arrival_city) END) AS routes FROM fare_history "
    "WHERE departure_date IS NOT NULL GROUP BY ALL"
)
_HOUR_SQL = (
    "CASE WHEN regexp_matches(departure_time, '^[0-9]{2}:[0-5][0-9]:[0-5][0-9]$') "
    "AND CAST(substr(departure_time, 1, 2) AS INTEGER) <= 23 THEN CAST(substr(departure_time, 1, 2) AS INTEGER) END"
)
PRICE_STATS_BY_HOUR_SQL = (
    "SELECT CAST(departure_hour AS INTEGER) AS departure_hour, count(p) AS count, avg(p) AS mean, "
    "stddev_samp(p) AS std, min(p) AS min, quantile_cont(p, 0.25) AS p25, quantile_cont(p, 0.5) AS p50, "
    "quantile_cont(p, 0.75) AS p75, max(p) AS max FROM ("
    f"SELECT {_HOUR_SQL} AS departure_hour, CAST(price AS DOUBLE) AS p FROM fare_history) "
    "WHERE departure_hour IS NOT NULL GROUP BY departure_hour"
)
PRICE_QUARTILES_BY_ROUTE_SQL = (
    "SELECT departure_city, arrival_city, count(p) AS n, quantile_cont(p, 0.25) AS p25, "
    "quantile_cont(p, 0.5) AS p50, quantile_cont(p, 0.75) AS p75 FROM ("
    "SELECT departure_city, arrival_city, CAST(price AS DOUBLE) AS p FROM fare_history "
    "WHERE departure_city IS NOT NULL AND arrival_city IS NOT NULL) GROUP BY ALL"
)
AVG_PRICE_BY_DEPARTURE_WEEKDAY_SQL = (
    "SELECT CAST(isodow(departure_date) AS INTEGER) AS departure_weekday, avg(CAST(price AS DOUBLE)) AS price, "
    "count(*) AS row_count FROM fare_history WHERE departure_date IS NOT NULL GROUP BY ALL"
)
AVG_PRICE_BY_AIRLINE_SQL = (
    "SELECT airline, avg(CAST(price AS DOUBLE)) AS price FROM fare_history WHERE airline IS NOT NULL GROUP BY ALL"
)
RANK_AIRLINES_BY_PRICE_SQL = (
    "SELECT airline, price, CAST(row_number() OVER (ORDER BY price DESC NULLS LAST, airline) AS INTEGER) "
    "AS price_rank FROM (SELECT airline, avg(CAST(price AS DOUBLE)) AS price FROM fare_history "
    "WHERE airline IS NOT NULL GROUP BY ALL)"
)
AIRLINES_PER_ROUTE_SQL = (
    "SELECT departure_city || ' - ' || arrival_city AS route, departure_city, arrival_city, "
    "count(DISTINCT airline) AS airline_count FROM fare_history "
    "WHERE departure_city IS NOT NULL AND arrival_city IS NOT NULL GROUP BY departure_city, arrival_city"
)
COMPARE_AIRLINES_SQL = (
    "WITH per_airline AS (SELECT departure_city, arrival_city, airline, avg(CAST(price AS DOUBLE)) AS price, "
    "departure_city || ' - ' || arrival_city AS route FROM fare_history "
    "WHERE departure_city IS NOT NULL AND arrival_city IS NOT NULL "
    "AND airline IN ('Aerlinde', 'easyFlug', 'Falkenair') GROUP BY departure_city, arrival_city, airline), "
    "first_routes AS (SELECT route FROM per_airline GROUP BY route HAVING count(DISTINCT airline) >= 2 "
    "ORDER BY route LIMIT 15) "
    "SELECT route, departure_city, arrival_city, airline, price FROM per_airline "
    "WHERE route IN (SELECT route FROM first_routes)"
)
CHEAPEST_AIRLINE_PER_ROUTE_SQL = (
    "WITH a AS (SELECT departure_city, arrival_city, airline, avg(CAST(price AS DOUBLE)) AS price "
    "FROM fare_history WHERE departure_city IS NOT NULL AND arrival_city IS NOT NULL AND airline IS NOT NULL "
    "GROUP BY ALL HAVING count(price) > 0) "
    "SELECT departure_city, arrival_city, airline, price, airlines_on_route FROM ("
    "SELECT *, min(price) OVER (PARTITION BY departure_city, arrival_city) AS lowest, "
    "count(*) OVER (PARTITION BY departure_city, arrival_city) AS airlines_on_route FROM a) "
    "WHERE price = lowest"
)
FLAG_PRICE_OUTLIERS_SQL = (
    "WITH s AS (SELECT departure_city, arrival_city, avg(CAST(price AS DOUBLE)) AS route_mean, "
    "stddev_samp(CAST(price AS DOUBLE)) AS route_std FROM fare_history "
    "WHERE departure_city IS NOT NULL AND arrival_city IS NOT NULL GROUP BY ALL) "
    "SELECT h.*, s.route_mean, s.route_std, (h.price - s.route_mean) / s.route_std AS z "
    "FROM fare_history h JOIN s USING (departure_city, arrival_city) "
    "WHERE h.price IS NOT NULL AND s.route_std > 0 AND abs(h.price - s.route_mean) > 3 * s.route_std"
)
MISSING_SCRAPE_DAYS_SQL = (
    "WITH o AS (SELECT DISTINCT departure_city, arrival_city, scrape_date FROM fare_history "
    "WHERE departure_city IS NOT NULL AND arrival_city IS NOT NULL AND scrape_date IS NOT NULL), "
    "s AS (SELECT departure_city, arrival_city, min(scrape_date) AS f, max(scrape_date) AS l FROM o GROUP BY ALL), "
    "c AS (SELECT departure_city, arrival_city, CAST(unnest(generate_series(f + 1, l - 1, INTERVAL 1 DAY)) AS DATE) "
    "AS missing_date FROM s WHERE l - f > 1) "
    "SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.departure_city = c.departure_city "
    "AND o.arrival_city = c.arrival_city AND o.scrape_date = c.missing_date)"
)
HISTORY_LOAD_AUDIT_SQL = (
    "SELECT last_update, count(*) AS row_count, count(*) FILTER (WHERE price IS NULL) AS null_price_rows, "
    "count(DISTINCT scrape_date) AS scrape_dates FROM fare_history GROUP BY last_update"
)

# Price totals per scrape date, route, airline and lead time of a view named fare_history.
PRICE_TOTALS_SQL = (
    "SELECT scrape_date, departure_city, arrival_city, airline, departure_date_distance, count(*) AS row_count, "
    "count(price) AS priced_rows, CAST(sum(price) AS BIGINT) AS price_sum FROM fare_history GROUP BY ALL"
)
