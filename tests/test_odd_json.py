"""Response bodies that are almost JSON, and records cut out of pages. All bodies are made up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from rentlake.plans import quarantine, sales

PAGES = "run_id long, feed string, request_date string, page int, attempt int, http_status int, body string, fetched_at timestamp"

BODIES = {
    "[]": "[", " \n[1, {\"a\": [2]}]\t": "[", '{"message": "end"}': "{", '{"a": 1, "a": 2}': "{", "{}": "{",
    '[1],"x":[2]': None, "[NaN]": None, "[Infinity]": None, '{"a":1},"b":{}': None, "[1]],[[2]": None, "[1],[2]": None,
    "[1] [2]": None, "['a']": None, "[1": None, "": None, "<html>": None, "[1,]": None, "{a: 1}": None, '{"body":1},"end":1,{': None,
}


def test_only_whole_json_values_count(spark):
    df = spark.createDataFrame([(b,) for b in BODIES], "body string")
    got = {r.body: r.t for r in df.select("body", sales.json_type(df.body).alias("t")).collect()}
    assert got == BODIES


def _page(run, page, body, status=200, date="2024-01-01"):
    return (run, "f", date, page, 1, status, body, None)


GOOD = '{"client": "Ann", "purchase_date": "2024-01-01", "product": "Lamp", "price": 5}'
BAD = [
    '{ "client" : "A\\u00e9, [\\"x\\"]} ",  "purchase_date":"2024-01-01","product":"Lamp", "price": 5.0}',
    '{"price": 1, "client": "B", "purchase_date": "2024-01-01", "product": "Lamp", "price": 99999999999}',
    '{"client":\t"C", "purchase_date": "2024-01-01", "product": "Lamp",\n "price": -3000000000, "coupon": {"a": [1, "]"]}}',
    "17", "null", '"text, ]"', "[1,\n 2]",
]
REASONS = ["missing field", "price out of range", "price out of range", *["missing field"] * 4]


def test_rejects_keep_their_text(spark, tmp_path):
    body = " [ " + " ,\n".join([GOOD, *BAD]) + "\r\n]"
    rows = [_page(1, 1, body), _page(1, 2, "[]"), _page(1, 3, '{"message": "end"}', 404)]
    got = quarantine.load_quarantine(spark, spark.createDataFrame(rows, PAGES), f"{tmp_path}/backlog").collect()
    assert [(r.position, r.reject_reason, r.record) for r in sorted(got, key=lambda r: r.position)] == [
        (i + 1, reason, text) for i, (text, reason) in enumerate(zip(BAD, REASONS))
    ]


def test_newer_runs_replace_their_day(spark, tmp_path):
    end, table = '{"message": "end"}', f"{tmp_path}/backlog"

    def run(n, records, date, closing=end):
        return [_page(n, 1, json.dumps(records), date=date), _page(n, 2, closing, 404 if closing == end else 500, date=date)]

    def load(*runs):
        df = spark.createDataFrame([page for r in runs for page in r], PAGES)
        return sorted((r.request_date, r.run_id, r.record) for r in quarantine.load_quarantine(spark, df, table).collect())

    assert load(run(5, [1, 2], "d1"), run(6, [3], "d2")) == [("d1", 5, "1"), ("d1", 5, "2"), ("d2", 6, "3")]
    assert load(run(7, [json.loads(GOOD)], "d1"), run(8, [4], "d2", "oops")) == [("d2", 6, "3")]
    assert load(run(3, [9], "d1"), run(6, [3], "d2")) == [("d2", 6, "3")]  # older and repeated runs change nothing


def test_feeds_share_the_folder_of_a_date(spark, tmp_path):
    def load(*runs):
        pages = [p for n, _, records in runs for p in (_page(n, 1, json.dumps(records)), _page(n, 2, '{"message": "end"}', 404))]
        feeds = F.create_map(*[F.lit(x) for n, feed, _ in runs for x in (n, feed)])
        df = spark.createDataFrame(pages, PAGES).withColumn("feed", feeds[F.col("run_id").cast("int")])
        return sorted((r.feed, r.run_id, r.record) for r in quarantine.load_quarantine(spark, df, f"{tmp_path}/backlog").collect())

    assert load((5, "a", [1]), (6, "b", [2])) == [("a", 5, "1"), ("b", 6, "2")]
    assert load((7, "a", [3])) == [("a", 7, "3"), ("b", 6, "2")]
    assert len(list(tmp_path.glob("backlog/request_date=*"))) == 1


def test_a_day_without_end_is_never_cut_short(spark):
    from rentlake.plans import ingestion

    rows = [_page(1, 1, f"[{GOOD}]"), _page(1, 2, '{"message": "end"}', 404), _page(2, 1, f"[{GOOD}]", date="2024-01-02"), _page(2, 2, "", 503, "2024-01-02")]
    log = spark.createDataFrame(rows, PAGES)
    with pytest.raises(RuntimeError, match="f 2024-01-02"):
        ingestion.fetched_records(log)
    assert [r.request_date for r in ingestion.fetched_records(log, skip_failed=True).collect()] == ["2024-01-01"]
