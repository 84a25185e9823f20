"""Scores, payment matches, forecasts, profiles, documents and the sales warehouse against plain
Python. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import Counter
from decimal import Decimal

import pytest

from rentlake import jobs
from rentlake.plans import customers, documents, payments, profile, stock, warehouse
from tests.compare import duck, rows_of_spark, rows_of_sql, same_rows
from tests.conftest import data_root

START = dt.datetime(2024, 1, 30, tzinfo=dt.timezone.utc)
RENTALS = "rental_id long, rental_date timestamp, inventory_id long, customer_id long"
PAYMENTS = "payment_id long, customer_id long, rental_id long, amount decimal(12,2), payment_date timestamp"


def _hours(n):
    return START + dt.timedelta(hours=n)


def _utc(value):
    """Timestamps come back in the machine's zone, without it."""
    return value and value.astimezone(dt.timezone.utc)


@pytest.mark.parametrize("people", [1, 4, 60])
def test_scores_count_the_customers_below(spark, people):
    rng = random.Random(people)
    rentals = [(i, _hours(rng.randrange(50)), 1, rng.randrange(people)) for i in range(4 * people)]
    paid = [(i, rng.randrange(people + 3), None, rng.choice([None, Decimal(rng.randrange(-3, 9))]), START) for i in range(3 * people)]
    values = {}
    for customer in {r[3] for r in rentals}:
        own = [r[1] for r in rentals if r[3] == customer]
        values[customer] = (max(own), len(own), sum(p[3] for p in paid if p[1] == customer and p[3] is not None))
    expected = {
        c: tuple(1 + 5 * sum(o[m] < v[m] for o in values.values()) // len(values) for m in range(3)) for c, v in values.items()
    }
    got = customers.customer_scores(spark.createDataFrame(rentals, RENTALS), spark.createDataFrame(paid + paid[:5], PAYMENTS)).collect()
    assert {r.customer_id: (r.recency, r.frequency, r.monetary) for r in got} == expected


def test_scores_of_nobody(spark):
    assert customers.customer_scores(spark.createDataFrame([], RENTALS), spark.createDataFrame([], PAYMENTS)).count() == 0


def test_stray_payments_find_the_latest_unpaid_rental(spark):
    rng = random.Random(5)
    rentals = [(i, _hours(rng.randrange(150)), 1, rng.choice([1, 1, 1, 2, 3])) for i in range(60)]
    paid = [(i, rng.choice([1, 1, 2, 3, 4]), rng.choice([None, 900, *range(60)]), Decimal(1), _hours(rng.randrange(-5, 160))) for i in range(80)]
    named = {p[2] for p in paid}
    expected = []
    for p in paid:
        if p[2] is None or p[2] == 900:
            fit = [(r[1], r[0]) for r in rentals if r[0] not in named and r[3] == p[1] and r[1] <= p[4]]
            at, rental = max(fit, default=(None, None))
            expected.append((p[0], rental, at))
    got = payments.payment_matches(spark.createDataFrame(paid + paid[:20], PAYMENTS), spark.createDataFrame(rentals, RENTALS)).collect()
    assert sorted((r.payment_id, r.proposed_rental_id, _utc(r.rental_date)) for r in got) == sorted(expected)


def test_forecast_is_the_weekly_mean_and_ignores_later_rentals(spark):
    copies = spark.createDataFrame([(1, 7, 1), (2, 7, 1), (3, 7, 2), (4, None, 1)], "inventory_id long, film_id long, store_id long")
    rentals = [(i, _hours(24 * i), 1 + i % 2, 1) for i in range(14)]  # two weeks, one rental a day
    later = [(99, _hours(24 * 14), 3, 1)]
    for rows in (rentals, rentals + later):
        got = stock.rental_forecast(spark.createDataFrame(rows, RENTALS), copies, "2024-02-13").collect()
        assert sorted(map(tuple, got)) == [(7, 1, 7.0), (7, 2, 0.0)]
    assert {r.forecast for r in stock.rental_forecast(spark.createDataFrame([], RENTALS), copies, "2024-02-13").collect()} == {0.0}


def test_forecast_misses_by_less_than_last_week_does(spark, sf001):
    demand = """SELECT film_id, store_id, count(*) AS n FROM rental JOIN inventory USING (inventory_id)
                WHERE rental_date >= TIMESTAMPTZ '{0} 00:00:00+00' AND rental_date < TIMESTAMPTZ '{0} 00:00:00+00' + INTERVAL 7 DAY GROUP BY 1, 2"""
    real, last = ({r[:2]: r[2] for r in duck(sf001).execute(demand.format(day)).fetchall()} for day in ("2024-06-24", "2024-06-17"))
    got = {(r.film_id, r.store_id): r.forecast for r in jobs.rental_forecast(spark, sf001).collect()}
    assert sum((v - real.get(k, 0)) ** 2 for k, v in got.items()) <= 0.75 * sum((last.get(k, 0) - real.get(k, 0)) ** 2 for k in got)


def test_profile_counts_every_column(spark):
    rows = [(" a", [1, None], START, True), ("a", [1, None], START, None), ("A", [], None, None), ("", None, _hours(1), None), ("a", None, None, None)]
    schema = "text string, numbers array<int>, at timestamp, flag boolean"
    got = profile.extract_profile({"t": spark.createDataFrame(rows, schema), "none": spark.createDataFrame([], "id long, text string")})
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("t", "text", 5, 0, 4, 2, 1), ("t", "numbers", 5, 2, 2, 2, None), ("t", "at", 5, 2, 2, 2, None), ("t", "flag", 5, 4, 1, 1, None),
        ("none", "id", 0, 0, 0, 0, None), ("none", "text", 0, 0, 0, 0, 0),
    ], key=str)


def test_profile_of_all_extracts(spark):
    data_dir = os.path.join(data_root(), "odd")
    expected = []
    for table in jobs.RENTAL_EXTRACTS:
        rows = duck(data_dir).execute(f"SELECT * FROM {table}")
        names = [(d[0], "VARCHAR" == str(d[1]) or "STRING" == str(d[1])) for d in rows.description]
        for (name, is_text), values in zip(names, zip(*rows.fetchall())):
            counts = Counter(tuple(v) if isinstance(v, list) else v for v in values if v is not None)
            padded = sum(n for v, n in counts.items() if is_text and (v[:1] == " " or v[-1:] == " "))
            expected.append((table, name, len(values), len(values) - counts.total(), len(counts), max(counts.values(), default=0), padded if is_text else None))
    assert sorted(map(tuple, jobs.extract_profile(spark, data_dir).collect())) == sorted(expected)


def test_documents_are_exact_json(spark, tmp_path):
    film = spark.createDataFrame(
        [(1, 'A "b" \\ /\n\x1f\x7f é😀', 1999, ["x", None], Decimal("10.00")), (2, " ", None, None, None)],
        "film_id long, title string, release_year int, special_features array<string>, rental_rate decimal(4,2)",
    )
    bridge = spark.createDataFrame([(1, 5), (1, 5), (1, 6), (1, 99), (1, None)], "film_id long, category_id long")
    category = spark.createDataFrame([(5, "b"), (6, "B")], "category_id long, name string")
    cast = spark.createDataFrame([(1, 12), (1, 3), (1, 3), (1, 77)], "film_id long, actor_id long")
    actor = spark.createDataFrame([(12, "Ann", "Lee"), (3, "Bo", None)], "actor_id long, first_name string, last_name string")
    copies = spark.createDataFrame([(1, 2), (1, 1), (1, 2), (None, 1)], "film_id long, store_id long")
    texts = documents.film_documents(film, bridge, category, cast, actor, copies)
    got = documents.write_film_documents(spark, texts, f"{tmp_path}/documents")
    assert dict(map(tuple, got.collect())) == {
        1: '{"film_id":1,"title":"A \\"b\\" \\\\ /\\n\\u001F\x7f é😀","release_year":1999,"special_features":["x",null],"rental_rate":10.00,'
        '"categories":["B","b"],"cast":[{"actor_id":3,"name":"Bo "},{"actor_id":12,"name":"Ann Lee"}],'
        '"stock":[{"store_id":1,"copies":1},{"store_id":2,"copies":2}]}',
        2: '{"film_id":2,"title":" ","release_year":null,"special_features":null,"rental_rate":null,"categories":[],"cast":[],"stock":[]}',
    }


def _run(run, day, *pages):
    bodies = [json.dumps(page) for page in pages] + ['{"end": true}']
    return [(run, "web", day, n, 1, 200, body, START) for n, body in enumerate(bodies, 1)]


def _sale(client, product, price):
    return {"client": client, "purchase_date": "2024-01-01", "product": product, "price": price}


def test_keys_last_from_load_to_load(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "KEY_PARTS", 3)  # so that parts hold several texts
    schema = "run_id long, feed string, request_date string, page int, attempt int, http_status int, body string, fetched_at timestamp"
    first = _run(1, "d1", [_sale(c, "tea", 1) for c in "abcA"] + [_sale("a", "tea", 1)]) + _run(2, "d2", [_sale("é", "Tea ", 2)])
    newer = _run(3, "d1", [_sale(c, "tea", 3) for c in "cdefgh"], [_sale("é", "tea", 3)])
    emptied = _run(4, "d2", [])
    failed = [(5, "web", "d1", 1, 1, 500, "", START)]
    keys, sizes = {}, []
    for log in (first, first, newer, first, newer + failed, emptied):
        rows = warehouse.load_sales_facts(spark, spark.createDataFrame(log, schema), f"{tmp_path}/w").collect()
        sizes.append(Counter(r.request_date for r in rows))
        for r in rows:
            assert keys.setdefault(("client", r.client), r.client_key) == r.client_key > 0
            assert keys.setdefault(("product", r.product), r.product_key) == r.product_key > 0
    assert sizes == [{"d1": 5, "d2": 1}] * 2 + [{"d1": 7, "d2": 1}] * 3 + [{"d1": 7}]
    for table in ("client", "product"):
        own = [key for (kind, _), key in keys.items() if kind == table]
        assert len(own) == len(set(own))
        assert spark.read.parquet(f"{tmp_path}/w/{table}s").count() == len(own)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_facts_are_the_loaded_records(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = jobs.sales_facts(spark, data_dir).drop("client_key", "product_key")
    assert same_rows(rows_of_spark(got), rows_of_sql(duck(data_dir), warehouse.SALES_FACTS_SQL), ordered=False)
