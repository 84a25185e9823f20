"""Generated response logs and records, checked against plain-Python versions of the
page walk and of record decoding. All responses and records are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict

from rentlake import jobs
from rentlake.plans import sales
from rentlake.schemas import API_PAGES
from tests.compare import duck

END = json.dumps({"message": "You requested page that doesn't exist"})


def _answer(rng: random.Random):
    pick = rng.random()
    if pick < 0.55:
        n = rng.randint(0, 4)
        return 200, json.dumps([{"client": f"c{rng.randint(0, 9)}", "price": rng.randint(1, 99)} for _ in range(n)])
    return rng.choice(
        [
            (404, END),
            (200, END),
            (500, ""),
            (503, "<html><body>502 Bad Gateway</body></html>"),
            (500, json.dumps({"message": "Internal Server Error"})),
            (401, json.dumps({"message": "Unauthorized"})),
            (400, json.dumps({"message": "Invalid date format"})),
            (200, "not json"),
            (200, "[1, 2"),
            (404, "[]"),
            (200, "{}"),
        ]
    )


def _log(seed: int, runs: int):
    rng = random.Random(seed)
    rows = []
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    for run in range(1, runs + 1):
        pages = rng.randint(1, 7)
        for page in range(1, pages + 1):
            if rng.random() < 0.08:
                continue  # a page that was never fetched
            for attempt in range(1, rng.randint(1, 3) + 1):
                status, body = _answer(rng)
                rows.append((run, f"f{run % 3}", f"2024-01-{1 + run % 5:02d}", page, attempt, status, body, at))
    return rows


def _kind(status, body):
    try:
        value = json.loads(body)
    except ValueError:
        return "error"
    if status == 200 and isinstance(value, list):
        return "data"
    if isinstance(value, dict) and status in (200, 404):
        return "end"
    return "error"


def _walk(rows):
    final = {}
    for r in rows:
        key = (r[0], r[3])
        if key not in final or r[4] > final[key][4]:
            final[key] = r
    out = {}
    for run in {r[0] for r in rows}:
        page, records, status, last = 1, 0, "error", None
        while (run, page) in final:
            r = final[(run, page)]
            kind = _kind(r[5], r[6])
            last = page
            if kind == "data":
                records += len(json.loads(r[6]))
                page += 1
                continue
            if kind == "end":
                status = "ok" if page > 1 else "empty"
            break
        out[run] = (status, page - 1, records, last)
    return out


def test_run_walk_matches_python(spark):
    rows = _log(seed=7, runs=400)
    df = spark.createDataFrame(rows, API_PAGES)
    got = {r["run_id"]: (r["status"], r["data_pages"], r["records"], r["last_page"]) for r in sales.run_outcome(df).collect()}
    assert got == _walk(rows)


def test_page_summary_matches_python(spark):
    rows = _log(seed=11, runs=200)
    df = spark.createDataFrame(rows, API_PAGES)
    final, attempts = {}, {}
    for r in rows:
        key = (r[0], r[3])
        attempts[key] = attempts.get(key, 0) + 1
        if key not in final or r[4] > final[key][4]:
            final[key] = r
    want = {}
    for (run, page), r in final.items():
        kind = _kind(r[5], r[6])
        records = len(json.loads(r[6])) if kind == "data" else None
        want[(run, page)] = (attempts[(run, page)], r[5], kind, records)
    got = {(r["run_id"], r["page"]): (r["attempts"], r["http_status"], r["kind"], r["records"]) for r in sales.classify_pages(df).collect()}
    assert got == want


def _element(rng: random.Random):
    element = {}
    for name in ("client", "purchase_date", "product"):
        roll = rng.random()
        if roll < 0.7:
            element[name] = rng.choice(["Ann", "Bø ", 'Q "x"', "a,b", "", "été", "x" * 50])
        elif roll < 0.8:
            element[name] = rng.choice([5, 1.5, True, None, ["a"], {"k": 1}])
    roll = rng.random()
    if roll < 0.7:
        element["price"] = rng.choice([0, -3, 49, 2**31 - 1, 2**31, -(2**31) - 1, 2**40])
    elif roll < 0.9:
        element["price"] = rng.choice([12.0, 1.5, "7", None, True, 2**70])
    if rng.random() < 0.2:
        element["coupon"] = "SPRING"
    return element if rng.random() < 0.95 else rng.choice([1, "s", None, []])


def _decoded(element):
    if not isinstance(element, dict):
        return (None, None, None, None)
    text = [element.get(n) if isinstance(element.get(n), str) else None for n in ("client", "purchase_date", "product")]
    price = element.get("price")
    ok = type(price) is int and -(2**63) <= price < 2**63
    return (*text, price if ok else None)


def test_decode_matches_python(spark):
    rng = random.Random(3)
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows, want = [], {}
    for page in range(1, 301):
        elements = [_element(rng) for _ in range(rng.randint(0, 5))]
        rows.append((1, "f", "2024-01-01", page, 1, 200, json.dumps(elements, ensure_ascii=rng.random() < 0.5), at))
        for position, element in enumerate(elements):
            want[(page, position)] = _decoded(element)
    df = spark.createDataFrame(rows, API_PAGES)
    got = {
        (r["page"], r["position"]): (r["client"], r["purchase_date"], r["product"], r["price"])
        for r in sales.decode_json_pages(df).collect()
    }
    assert got == want


def test_top_actors_equal_a_plain_count(spark, sf001):
    """Over the whole tables: each rental adds one for every cast row of the rented film, repeated ones too."""
    con = duck(sf001)
    films = dict(con.execute("SELECT inventory_id, film_id FROM inventory").fetchall())
    cast = defaultdict(list)
    for film, person in con.execute("SELECT film_id, actor_id FROM film_actor WHERE film_id IS NOT NULL").fetchall():
        cast[film].append(person)
    counts = Counter(person for (copy,) in con.execute("SELECT inventory_id FROM rental").fetchall() for person in cast[films.get(copy)])
    known = {row[0] for row in con.execute("SELECT actor_id FROM actor").fetchall()}
    expected = sorted((-n, person) for person, n in counts.items() if person in known)[:10]
    assert [(-r.rental_count, r.actor_id) for r in jobs.top_actors_by_rentals_by_id(spark, sf001).collect()] == expected
