"""CSV lines and files: headers, blank lines, quoting and malformed lines (all lines made up)."""

from __future__ import annotations

import os

from tarifa import schemas
from tarifa.sources import csv_files as CSV

HEADER = "departure_city,arrival_city,scrape_date,departure_date,departure_date_distance,departure_time,arrival_time,airline,stops,price (€)"


def lines_frame(spark, lines):
    return spark.createDataFrame([(1, i + 1, line) for i, line in enumerate(lines)], "batch_id BIGINT, line_no INT, line STRING")


def test_lines_are_classified_and_bound_by_position(spark):
    lines = [
        "\ufeff" + HEADER,
        'Berlin,Dresden,18.10.2019,25.10.2019,1 week,6:30pm,7:40pm,"Aerlinde, Nordbrise",direct,"89,50"\r',
        "",
        "Berlin,Dresden,18.10.2019,25.10.2019,1 week,6:30pm,7:40pm,Aerlinde,direct",
        HEADER.upper(),
        'Köln,Bonn,1.1.2020,2.1.2020,2 weeks, 18:05 Uhr ,,"Say ""hi""",,129.00',
        "a,b,c,d,e,f,g,h,i,j,k",
    ]
    rows, quarantine = CSV.ingest_with_quarantine(lines_frame(spark, lines))
    got = {r.line_no: r for r in rows.collect()}
    assert sorted(got) == [2, 6]
    assert got[2].airline == "Aerlinde, Nordbrise" and got[2].price == "89,50"
    assert got[6].departure_time == " 18:05 Uhr " and got[6].arrival_time is None
    assert got[6].airline == 'Say "hi"' and got[6].stops is None and got[6].price == "129.00"
    assert sorted((r.line_no, r.field_count) for r in quarantine.collect()) == [(4, 9), (7, 11)]
    kinds = {r.line_no: r.kind for r in CSV.classify_lines(lines_frame(spark, lines)).collect()}
    assert kinds == {1: "header", 2: "row", 3: "blank", 4: "malformed", 5: "header", 6: "row", 7: "malformed"}


def test_every_line_is_counted_once(spark, odd):
    from tarifa.sources.tables import FareLake

    lines = FareLake(spark, odd).scrape_file_lines
    classified = CSV.classify_lines(lines)
    assert classified.count() == lines.count()
    rows, quarantine = CSV.ingest_with_quarantine(lines)
    skipped = classified.filter("kind IN ('blank', 'header')").count()
    assert rows.count() + quarantine.count() + skipped == lines.count()


def test_csv_file_round_trip(spark, tmp_path):
    path = os.path.join(tmp_path, "batch.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(HEADER + "\n")
        f.write('Berlin,Dresden,18.10.2019,25.10.2019,1 week,6:30pm, 7:40pm ,"Aerlinde, Nordbrise",,129.00\n')
    df = CSV.read_raw_fares(spark, path)
    assert df.columns == schemas.RAW_COLUMNS
    row = df.first()
    assert row.arrival_time == " 7:40pm " and row.airline == "Aerlinde, Nordbrise" and row.stops is None
