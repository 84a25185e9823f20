"""Loads of made-up API responses: days that become empty, damaged bodies, long days and
unsafe target folders."""

import json
import os
import tempfile

import pytest

from rentlake import jobs
from rentlake.plans import ingestion, sales
from rentlake.schemas import API_PAGES
from rentlake.sinks import read_purchases_avro, read_sales_csv
from rentlake.sources.paged_api import FetchSettings, fetch_run
from rentlake.streaming import sales_feed

END = json.dumps({"message": "no such page"})


def record(client, **more):
    return {"client": client, "purchase_date": "2024-01-05", "product": "Lamp", "price": 3, **more}


def responses(spark, runs):
    """Runs as (run_id, date, page bodies); the end marker follows."""
    rows = [
        (run, "shop", date, page, 1, 200 if page <= len(bodies) else 404, body, None)
        for run, date, bodies in runs
        for page, body in enumerate([*bodies, END], 1)
    ]
    return spark.createDataFrame(rows, API_PAGES)


@pytest.fixture
def out():
    return os.path.join(tempfile.mkdtemp(prefix="odd-"), "out")


FIRST = [(1, "2024-01-05", [json.dumps([record("Ann")])]), (2, "2024-01-06", [json.dumps([record("Bo")])])]
NEWER = (3, "2024-01-05", ["[]"])


def test_a_newer_empty_run_empties_only_its_day(spark, out):
    loads = {
        "csv": (lambda log, path: ingestion.load_sales_csv(log, path), read_sales_csv),
        "restartable": (lambda log, path: ingestion.load_sales_csv_resumable(spark, log, path), read_sales_csv),
        "avro": (lambda log, path: ingestion.load_sales_avro(log, path), read_purchases_avro),
    }
    for name, (load, read) in loads.items():
        path = f"{out}/{name}"
        load(responses(spark, FIRST), path)
        assert {r.client for r in read(spark, path).collect()} == {"Ann", "Bo"}, name
        load(responses(spark, [*FIRST, NEWER]), path)
        assert [r.client for r in read(spark, path).collect()] == ["Bo"], name


def test_a_stream_ends_with_the_newer_empty_run(spark, out):
    for batch in (responses(spark, FIRST), responses(spark, [NEWER])):
        batch.coalesce(1).write.mode("append").parquet(f"{out}/log")
        stream = spark.readStream.schema(API_PAGES).parquet(f"{out}/log")
        sales_feed.start_sales_feed(stream, f"{out}/work").awaitTermination()
    assert [r.client for r in sales_feed.read_records(spark, f"{out}/work").collect()] == ["Bo"]


def test_damaged_bodies_are_errors_and_counts_match_records(spark):
    repeated = '[{"client":"a","client":"b","purchase_date":"d","product":"p","price":1},' + json.dumps(record("c")) + "]"
    bodies = {
        repeated: "data", "[1,2] x": "error", "[1,2]]": "error", "[{'client':'a'}]": "error", '{"a":1} x': "error",
        '["a\tb"]': "error", '"[1]"': "error", "": "error", " \n[1, null]": "data", '{"message":"x"}': "end",
    }
    log = responses(spark, [(i, "2024-01-05", [b]) for i, b in enumerate(bodies)])
    kinds = {r.run_id: r.kind for r in sales.classify_pages(log).where("page = 1").collect()}
    assert [kinds[i] for i in range(len(bodies))] == list(bodies.values())
    counted = {r.run_id: r.records for r in sales.run_outcome(log).collect() if r.records}
    decoded = {r.run_id: r["count"] for r in sales.decode_json_pages(log).groupBy("run_id").count().collect()}
    assert counted == decoded == {0: 2, 8: 2}
    assert [r.client for r in sales.decode_json_pages(log).where("run_id = 0").orderBy("position").collect()] == ["b", "c"]


def test_rejects_keep_their_text_and_reason(spark, out):
    bad = record("Cy", price=2**40)
    log = responses(spark, [(1, "2024-01-05", [json.dumps([record("Ann"), bad, {"client": "D"}])])])
    ingestion.quarantine_rejects(log, f"{out}/rejects")
    kept = [(json.loads(r.record), r.reject_reason) for r in spark.read.parquet(f"{out}/rejects").orderBy("position").collect()]
    assert kept == [(bad, "price out of range"), ({"client": "D"}, "missing field")]


class LongDay:
    def __init__(self, pages):
        self.pages = pages

    def get(self, feed, date, page, attempt):
        return (200, "[]") if page <= self.pages else (404, END)


def test_paging_goes_on_to_the_end_marker_and_a_limit_fails():
    assert sum(1 for _ in fetch_run(LongDay(12_000), FetchSettings(), 1, "shop", "2024-01-05")) == 12_001
    with pytest.raises(RuntimeError, match="max_pages=5"):
        list(fetch_run(LongDay(9), FetchSettings(max_pages=5), 1, "shop", "2024-01-05"))


def test_only_requested_days_are_listed(spark, out):
    ingestion.load_sales_csv(responses(spark, FIRST), out)
    stored = ingestion.read_sales_days(spark, out, "2024-01-06", "2024-01-09")
    assert [r.client for r in stored.collect()] == ["Bo"]
    assert all("day=06" in f for f in stored.inputFiles())
    assert ingestion.read_sales_days(spark, out, "2023-01-06", "2023-01-09").count() == 0


def test_a_target_outside_the_base_folder_is_refused(spark, out):
    log = responses(spark, FIRST[:1])
    requests = spark.createDataFrame([(1, "shop", "2024-01-05", "../up", None)], "request_id long, feed string, date string, raw_dir string, requested_at timestamp")
    with pytest.raises(Exception, match="leaves the base folder"):
        ingestion.land_raw_pages(spark, requests, log, out)


def test_streamed_revenue_equals_the_report(spark, sf0001):
    streamed = [tuple(r) for r in jobs.stream_category_revenue(spark, sf0001).collect()]
    assert streamed == [tuple(r) for r in jobs.category_revenue_ranking(spark, sf0001).collect()] and streamed
