"""The paged-API fetcher against recorded answers (a file-backed transport), and the
run outcome of what it fetched. All records and answers here are made up for the test."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from rentlake.plans import ingestion, sales
from rentlake.sources import paged_api
from rentlake.sources.paged_api import FetchSettings

END = json.dumps({"message": "You requested page that doesn't exist"})


def _record(client: str, price, day="2024-01-10") -> dict:
    return {"client": client, "purchase_date": day, "product": "Oak lamp", "price": price}


def _answers(root: str, feed: str, date: str, pages: dict) -> None:
    """``pages`` maps (page, attempt) to (status, body)."""
    folder = os.path.join(root, feed, date)
    os.makedirs(folder, exist_ok=True)
    for (page, attempt), (status, body) in pages.items():
        with open(os.path.join(folder, f"{page}.{attempt}"), "w", encoding="utf-8") as f:
            f.write(f"{status}\n{body}")


@pytest.fixture(scope="module")
def recorded():
    root = tempfile.mkdtemp(prefix="answers-")
    one = json.dumps([_record("Ann, \"Co\"", 10), _record("Bø ", 20)])
    two = json.dumps([_record("Ann, \"Co\"", 10)])
    _answers(root, "f1", "2024-01-01", {(1, 1): (200, one), (2, 1): (200, two), (3, 1): (404, END)})
    _answers(root, "f1", "2024-01-02", {(1, 1): (200, END)})
    _answers(root, "f1", "2024-01-03", {(1, 1): (200, one), (2, 1): (200, "[]"), (3, 1): (200, two), (4, 1): (404, END)})
    _answers(root, "f1", "2024-01-04", {(p, 1): (200, two) for p in range(1, 10)})
    _answers(root, "f1", "2024-01-05", {(1, 1): (500, "<html>oops</html>"), (1, 2): (200, one), (2, 1): (404, END)})
    _answers(root, "f1", "2024-01-06", {(1, 1): (200, one), (2, 1): (503, "")})
    _answers(root, "f1", "2024-01-07", {(1, 1): (401, json.dumps({"message": "Unauthorized"}))})
    return root


def _settings(root: str) -> FetchSettings:
    return FetchSettings(transport=f"files:{root}", max_attempts=3, backoff=0.0)


EXPECTED = {
    # run: (status, data_pages, records, attempts fetched)
    1: ("ok", 2, 3, 3),
    2: ("empty", 0, 0, 1),
    3: ("ok", 3, 3, 4),
    4: ("ok", 9, 9, 10),
    5: ("ok", 1, 2, 3),
    6: ("error", 1, 2, 4),
    7: ("error", 0, 0, 1),
}


def _requests(spark):
    rows = [(i, "f1", f"2024-01-0{i}") for i in range(1, 8)]
    return spark.createDataFrame(rows, "run_id long, feed string, date string")


def test_fetch_responses_and_outcomes(spark, recorded):
    responses = paged_api.fetch_responses(_requests(spark), _settings(recorded), partitions=3)
    stored = paged_api.land_responses(responses, os.path.join(tempfile.mkdtemp(prefix="log-"), "log"))
    counts = {r["run_id"]: r["count"] for r in stored.groupBy("run_id").count().collect()}
    outcomes = {r["run_id"]: r for r in sales.run_outcome(stored).collect()}
    for run, (status, data_pages, records, fetched) in EXPECTED.items():
        assert outcomes[run]["status"] == status, run
        assert outcomes[run]["data_pages"] == data_pages, run
        assert outcomes[run]["records"] == records, run
        assert counts[run] == fetched, run


def test_fetched_text_survives_csv_round_trip(spark, recorded):
    responses = paged_api.fetch_responses(_requests(spark), _settings(recorded), partitions=2)
    stored = paged_api.land_responses(responses, os.path.join(tempfile.mkdtemp(prefix="log-"), "log"))
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "sales")
    ingestion.load_sales_csv(stored, out)
    rows = ingestion.read_stored_csv(spark, out).where("day = '01'").collect()
    assert sorted(r["client"] for r in rows) == sorted(['Ann, "Co"', "Bø ", 'Ann, "Co"'])


def test_data_source_reads_one_partition_per_date(spark, recorded):
    df = paged_api.read_dates(spark, _settings(recorded), "f1", ["2024-01-01", "2024-01-02"], first_run_id=100)
    assert df.rdd.getNumPartitions() == 2
    outcomes = {r["run_id"]: r["status"] for r in sales.run_outcome(df).collect()}
    assert outcomes == {100: "ok", 101: "empty"}


def test_backfill_fetches_only_unloaded_days(spark, recorded):
    _answers(recorded, "f1", "2024-01-08", {(1, 1): (200, json.dumps([_record("Cy", 7, "2024-01-08")])), (2, 1): (404, END)})
    log = os.path.join(tempfile.mkdtemp(prefix="log-"), "log")
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "sales")
    requests = spark.createDataFrame(
        [(i, "f1", f"2024-01-0{i}", "raw/f1") for i in range(1, 8)], "request_id long, feed string, date string, raw_dir string"
    )
    stored = ingestion.fetch_and_land(spark, requests, _settings(recorded), log)
    manifest = {
        r["request_date"]: r["status"]
        for r in ingestion.backfill(spark, requests, stored, "2024-01-01", "2024-01-09", _settings(recorded), log, out).collect()
    }
    assert manifest == {
        "2024-01-06": "failed",
        "2024-01-07": "failed",
        "2024-01-08": "written",
        "2024-01-09": "empty",
    }
    rows = ingestion.read_stored_csv(spark, out).collect()
    assert [(r["day"], r["client"], r["price"]) for r in rows] == [("08", "Cy", 7)]
    after = paged_api.land_responses(spark.createDataFrame([], stored.schema), log)
    left = {r["date"] for r in ingestion.missing_days(requests, after, "2024-01-01", "2024-01-09").collect()}
    assert left == {"2024-01-06", "2024-01-07"}
