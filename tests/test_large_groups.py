"""Numbering, CSV fields and lead times at sizes where small inputs hide faults."""

import os

from pyspark.sql import functions as F

from tarifa.functions import cleaning as fn
from tarifa.operators.ranking import global_row_number, row_number_within_groups
from tarifa.operators.reports import flag_price_outliers, route_price_trend
from tarifa.sources.csv_files import classify_lines, read_raw_fares


def with_default_partitions(spark, make):
    """Run with Spark's default 200 shuffle partitions, where sorts fill many partitions."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        return make()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_global_numbers_have_no_gap_with_wide_rows(spark):
    rows = spark.range(20_000).select("id", F.repeat(F.lit("x"), 128).alias("wide"))
    numbered = with_default_partitions(
        spark, lambda: global_row_number(rows, [F.col("id")]).agg(F.count("*"), F.count_distinct("row_number"), F.max("row_number")).first()
    )
    assert tuple(numbered) == (20_000, 20_000, 20_000)


def test_a_large_group_is_numbered_without_repeats(spark):
    rows = spark.range(100_000).select(F.lit("one").alias("key"), (F.col("id") % 3).alias("day"))
    numbered = with_default_partitions(
        spark, lambda: row_number_within_groups(rows, ["key"], [F.col("day")]).agg(F.count_distinct("row_num"), F.max("row_num")).first()
    )
    assert tuple(numbered) == (100_000, 100_000)


def test_very_long_quoted_field_is_one_field(spark):
    # Made-up line for the test.
    line = '"' + "a,b" * 70_000 + '"' + ",x" * 9
    kind = classify_lines(spark.createDataFrame([(1, 1, line)], "batch_id bigint, line_no int, line string")).first()["kind"]
    assert kind == "row"


def test_reader_keeps_doubled_quotes_and_line_breaks(spark, tmp_path):
    # Made-up file for the test.
    path = os.path.join(tmp_path, "fares.csv")
    with open(path, "w", newline="") as file:
        file.write("a,b,c,d,e,f,g,h,i,price\n" + '"Say ""hi"", Nord"," b","c\nd",\\,,,,,,9\n')
    (row,) = read_raw_fares(spark, path).collect()
    assert list(row) == ['Say "hi", Nord', " b", "c\nd", "\\", None, None, None, None, None, "9"]


def test_unreadable_count_of_other_units_is_zero_days(spark):
    found = spark.createDataFrame([("99999999999 days",), ("2 weeks",)], "t string").select(fn.lead_time_days("t")).collect()
    assert [r[0] for r in found] == [0, 14]


def test_outliers_and_weekly_trend_by_hand(spark):
    # Made-up prices: nineteen of 100 and one of 1000, then one row two weeks later.
    rows = [("A", "B", "2019-11-04", 100)] * 19 + [("A", "B", "2019-11-12", 1000), ("A", "B", "2019-11-27", 100)]
    history = spark.createDataFrame(rows, "departure_city string, arrival_city string, scrape_date string, price int")
    history = history.withColumn("scrape_date", F.to_date("scrape_date"))
    assert [r["price"] for r in flag_price_outliers(history).collect()] == [1000]
    trend = [(str(r["week_start"]), r["price"], r["price_change"]) for r in route_price_trend(history).orderBy("week_start").collect()]
    assert trend == [("2019-11-04", 100.0, None), ("2019-11-11", 1000.0, 900.0), ("2019-11-25", 100.0, None)]
