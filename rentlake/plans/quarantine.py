"""Sales records that wait for repair, kept with their original text."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.plans import sales
from rentlake.session import ship_library
from rentlake.sources.tables import matching_paths

COLUMNS = "run_id long, page int, position int, reject_reason string, record string, feed string, request_date string"


def elements(body: str) -> Iterator[tuple[object, str]]:
    """The elements of a JSON array: each value, and its text as it stands in ``body``."""
    read_value, at = json.JSONDecoder().raw_decode, body.index("[") + 1
    while True:
        while body[at] in " \t\r\n,":
            at += 1
        if body[at] == "]":
            return
        value, end = read_value(body, at)
        yield value, body[at:end]
        at = end


def reject_reason(record: object) -> str | None:
    """Why a parsed record doesn't fit the purchase schema."""
    fields = record if isinstance(record, dict) else {}
    price = fields.get("price")
    texts = all(isinstance(fields.get(name), str) for name in ("client", "purchase_date", "product"))
    if not texts or not isinstance(price, int) or isinstance(price, bool):
        return "missing field"
    return None if sales.INT_MIN <= price <= sales.INT_MAX else "price out of range"


def _rejects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [
            (page.run_id, page.page, position, reason, text, page.feed, page.request_date)
            for page in batch.itertuples(index=False)
            for position, (value, text) in enumerate(elements(page.body))
            if (reason := reject_reason(value))
        ]
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in COLUMNS.split(", ")])


def load_quarantine(spark: SparkSession, api_pages: DataFrame, table: str) -> DataFrame:
    """Bring the backlog stored at ``table`` up to date with ``api_pages`` and return it.

    The rejects of a feed-day's newest ok run replace what its partition held, also if there are
    none; days without a newer ok run stay as they are. Each stored day has one more row, without a
    record, that says which run it is from: it empties a day, and keeps an older run from replacing
    a newer one. All feeds share a date's folder, since rejects are few and feeds may be many."""
    ship_library()
    pages, walks = sales.run_walks(api_pages)
    runs = sales.loaded_runs(sales.run_outcomes(pages, walks))
    stored = spark.read.schema(COLUMNS).parquet(table) if matching_paths(spark, table) else None
    if stored is not None:
        held = stored.where("position < 0").select("feed", "request_date", F.col("run_id").alias("held"))
        runs = runs.join(held, ["feed", "request_date"], "left").where("held is null or held < run_id").drop("held")
    runs = runs.checkpoint()
    data = sales.with_bodies(sales.walked_data_pages(pages, walks, runs), api_pages).join(runs, "run_id")
    marks = runs.selectExpr(
        "run_id", "0 as page", "-1 as position", "string(null) as reject_reason", "string(null) as record", "feed", "request_date"
    )
    rows = data.mapInPandas(_rejects, COLUMNS).unionByName(marks)
    if stored is not None:  # the other feeds of the dates written
        dates = runs.select("request_date").distinct()
        others = stored.join(dates, "request_date", "left_semi").join(runs, ["feed", "request_date"], "left_anti")
        rows = rows.unionByName(others)
    (
        rows.hint("rebalance", "request_date")
        .write.partitionBy("request_date")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(table)
    )
    return read_quarantine(spark, table)


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """The records that wait for repair."""
    waiting = spark.read.schema(COLUMNS).parquet(table).where("position >= 0")
    return waiting.select("feed", "request_date", "run_id", "page", "position", "reject_reason", "record")
