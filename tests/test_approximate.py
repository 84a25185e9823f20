"""Sketch-based estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rentlake.functions import utc_month
from rentlake.plans import activity, payments, sales
from rentlake.sources import Tables
from tests.conftest import data_root


def _within(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(1, 0.05 * exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_per_month(spark, folder):
    rental = Tables(spark, os.path.join(data_root(), folder)).rental
    exact = {r["month"]: r["n"] for r in rental.groupBy(utc_month("rental_date").alias("month")).agg(F.count_distinct("customer_id").alias("n")).collect()}
    got = {r["month"]: r["approx_customers"] for r in activity.approx_distinct_customers_per_month(rental).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[m], exact[m]) for m in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_clients_per_day(spark, folder):
    api_pages = Tables(spark, os.path.join(data_root(), folder)).api_pages
    runs, records = sales.conforming_loaded_records(api_pages)
    exact = {
        (r["feed"], r["request_date"]): r["n"]
        for r in runs.join(records.groupBy("feed", "request_date").agg(F.count_distinct("client").alias("n")), ["feed", "request_date"], "left")
        .fillna(0, ["n"])
        .collect()
    }
    got = {(r["feed"], r["request_date"]): r["approx_clients"] for r in sales.approx_distinct_clients_per_day(api_pages).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payment_quantiles_rank_error(spark, folder):
    payment = Tables(spark, os.path.join(data_root(), folder)).payment
    amounts = (
        payment.dropDuplicates(["payment_id"])
        .where(F.col("amount").isNotNull())
        .select(utc_month("payment_date").alias("month"), F.col("amount").cast("double").alias("amount"))
    )
    per_month = {}
    for r in amounts.collect():
        per_month.setdefault(r["month"], []).append(r["amount"])
    got = {r["month"]: r for r in payments.approx_payment_quantiles(payment).collect()}
    assert got.keys() == per_month.keys()
    for month, values in per_month.items():
        values.sort()
        n = len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[month][col]
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (month, col)
