"""The Avro sink enforces the purchase schema, and a day whose newest run does not fit
keeps its earlier run and is reported. All records here are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from rentlake.plans import ingestion
from rentlake.schemas import API_PAGES
from rentlake.sinks import read_purchases_avro, write_purchases_avro

END = json.dumps({"message": "You requested page that doesn't exist"})
AT = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)


def _run(run_id, date, records):
    return [
        (run_id, "f1", date, 1, 1, 200, json.dumps(records), AT),
        (run_id, "f1", date, 2, 1, 404, END, AT),
    ]


def test_null_field_is_rejected_by_the_sink(spark):
    bad = spark.createDataFrame(
        [("f1", "2024-01-01", None, "2024-01-01", "Oak lamp", 3)],
        "feed string, request_date string, client string, purchase_date string, product string, price int",
    )
    with pytest.raises(Exception):
        write_purchases_avro(bad, os.path.join(tempfile.mkdtemp(prefix="avro-"), "out"))


def test_newest_run_breaking_the_schema_keeps_the_earlier_one(spark):
    good = [{"client": "Ann", "purchase_date": "2024-01-01", "product": "Oak lamp", "price": 5}]
    too_big = [{"client": "Bo", "purchase_date": "2024-01-01", "product": "Tin cup", "price": 2**40}]
    other_day = [{"client": "Cy", "purchase_date": "2024-01-02", "product": "Jade jug", "price": 7, "coupon": "X"}]
    log = spark.createDataFrame(
        _run(1, "2024-01-01", good) + _run(2, "2024-01-01", too_big) + _run(3, "2024-01-02", other_day), API_PAGES
    )
    out = os.path.join(tempfile.mkdtemp(prefix="avro-"), "out")
    report = {r["request_date"]: (r["status"], r["stored_run"]) for r in ingestion.load_sales_avro(log, out).collect()}
    assert report == {"2024-01-01": ("schema_error_kept_earlier", 1), "2024-01-02": ("written", 3)}
    stored = sorted(tuple(r) for r in read_purchases_avro(spark, out).collect())
    assert stored == [
        ("f1", "2024-01-01", "Ann", "2024-01-01", "Oak lamp", 5),
        ("f1", "2024-01-02", "Cy", "2024-01-02", "Jade jug", 7),
    ]


def test_reloading_one_day_leaves_the_others(spark):
    first = [{"client": "Ann", "purchase_date": "2024-01-01", "product": "Oak lamp", "price": 5}]
    second = [{"client": "Ann", "purchase_date": "2024-01-01", "product": "Oak lamp", "price": 6}]
    other = [{"client": "Cy", "purchase_date": "2024-01-02", "product": "Jade jug", "price": 7}]
    out = os.path.join(tempfile.mkdtemp(prefix="avro-"), "out")
    ingestion.load_sales_avro(spark.createDataFrame(_run(1, "2024-01-01", first) + _run(3, "2024-01-02", other), API_PAGES), out)
    ingestion.load_sales_avro(spark.createDataFrame(_run(4, "2024-01-01", second), API_PAGES), out)
    stored = sorted((r["request_date"], r["price"]) for r in read_purchases_avro(spark, out).collect())
    assert stored == [("2024-01-01", 6), ("2024-01-02", 7)]
