"""Plan shapes that matter at scale: filters reach the scan, partition filters prune
folders, top-k never sorts everything, per-group top-k limits before the shuffle, and no
plan contains a Cartesian product."""

from __future__ import annotations

import os
import tempfile

import pytest

from rentlake import jobs
from rentlake.plans import ingestion
from rentlake.sources import Tables
from tests.conftest import data_root

REPORTS = [
    "films_per_category", "top_actors_by_rentals", "top_category_by_revenue", "category_revenue_ranking",
    "top_actors_in_category", "top_actors_per_category", "films_not_in_inventory", "films_in_inventory",
    "top_films_by_revenue", "monthly_revenue", "store_revenue", "orphan_bridge_rows", "actor_film_counts",
    "run_outcome", "daily_sales_totals", "backfill_missing_dates",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sf() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize("name", REPORTS)
def test_no_cartesian_products(spark, name):
    text = plan_of(getattr(jobs, name)(spark, sf()))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_payments_without_rental_id_stay_out_of_the_join(spark):
    from rentlake.plans import payments

    t = Tables(spark, sf())
    plan = payments.stray_payments(t.payment, t.rental)._jdf.queryExecution().optimizedPlan().toString()
    union, join = plan.index("Union"), plan.index("Join LeftAnti")
    assert union < join < plan.index("Filter isnotnull(rental_id")
    assert "Filter isnull(rental_id" in plan


def scan_metadata(df) -> dict:
    leaf = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    meta = leaf.metadata()
    return {k: meta.get(k).get() for k in ("PushedFilters", "ReadSchema")}


def test_filter_and_projection_reach_the_scan(spark):
    meta = scan_metadata(jobs.open_rentals(spark, sf()))
    assert "IsNull(return_date)" in meta["PushedFilters"]
    assert meta["ReadSchema"] == (
        "struct<rental_id:bigint,rental_date:timestamp,inventory_id:bigint,customer_id:bigint,return_date:timestamp>"
    )


def test_category_filter_reaches_the_scan(spark):
    text = plan_of(jobs.top_actors_in_category(spark, sf()))
    assert "EqualTo(name,Children)" in text


@pytest.mark.parametrize("name", ["top_actors_by_rentals", "top_films_by_revenue", "customer_spend_ranking", "top_clients_by_spend"])
def test_top_k_is_take_ordered(spark, name):
    df = getattr(jobs, name)(spark, sf())
    df.collect()
    assert "TakeOrderedAndProject" in plan_of(df)


def test_per_group_top_k_limits_before_shuffle(spark):
    df = jobs.top_actors_per_category(spark, sf())
    df.collect()
    text = plan_of(df)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_reading_two_days_prunes_partitions(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "sales")
    ingestion.load_sales_csv(Tables(spark, sf()).api_pages, out)
    df = ingestion.read_sales_days(spark, out, "2024-01-10", "2024-01-11")
    files = df.inputFiles()
    assert files and all("month=01/day=10/" in f or "month=01/day=11/" in f for f in files)
    assert {r["day"] for r in df.select("day").distinct().collect()} <= {"10", "11"}


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_on_the_jvm(spark, name):
    text = plan_of(getattr(jobs, name)(spark, sf()))
    assert "EvalPython" not in text and "MapInPandas" not in text


@pytest.mark.parametrize("name", ["customer_spend_ranking", "monthly_revenue", "daily_rentals", "top_clients_by_spend"])
def test_hot_keys_are_combined_before_the_shuffle(spark, name):
    text = plan_of(getattr(jobs, name)(spark, sf()))
    assert "partial_" in text
