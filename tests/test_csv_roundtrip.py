"""CSV exports load back exactly under a declared schema: quoted commas and quotes,
blanks, non-ASCII letters, empty strings versus nulls, booleans and timestamps with an
offset to the microsecond. The rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from rentlake.schemas import STAFF
from rentlake.sinks import read_sales_csv
from rentlake.sinks.tables import write_sales_csv
from rentlake.sources import read_csv_table, write_csv_table


def test_staff_like_rows_round_trip(spark):
    ts = dt.datetime(2006, 2, 15, 3, 57, 16, 123456)
    rows = [
        (1, "Orla", "Fennick ", 3, "orla@example.org", 1, True, "Orla", "0f1e2d3c4b5a69788796a5b4c3d2e1f0", ts, "0x89504E47"),
        (2, 'Tam "TT"', "Brask, Jr.", 4, "", 2, False, "Tam", None, ts, None),
        (3, "Åsa", "Ødegård", None, "asa@example.org\nsecond line", 1, None, "", "x", None, ""),
    ]
    df = spark.createDataFrame(rows, STAFF)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "staff")
    write_csv_table(df, path)
    back = read_csv_table(spark, path, STAFF)
    assert sorted(back.collect()) == sorted(df.collect())


def test_one_task_writes_the_days_of_a_month(spark, tmp_path):
    days = [(feed, "2024", "01", f"{day:02}", "Ada", f"2024-01-{day:02}", "lamp", day) for feed in ("north", "south") for day in range(1, 21)]
    sales = spark.createDataFrame(days, "feed string, year string, month string, day string, client string, purchase_date string, product string, price long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # or one task would write all there is
    try:
        write_sales_csv(sales, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for feed in ("north", "south"):
        files = list((tmp_path / f"feed={feed}").rglob("part-*.csv"))
        assert len(files) == 20 and len({f.name.split("-")[1] for f in files}) == 1
    assert sorted(read_sales_csv(spark, str(tmp_path)).collect()) == sorted(sales.collect())
