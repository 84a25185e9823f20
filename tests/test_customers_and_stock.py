"""Customer history, stock peaks and recommendations against plain Python. All rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

from rentlake.plans import customers, facts, stock

START = dt.datetime(2024, 1, 30)
RENTALS = "rental_id long, rental_date timestamp, inventory_id long, customer_id long, return_date timestamp, staff_id long"


def _hours(n):
    return START + dt.timedelta(hours=n)


def test_history_is_the_same_for_any_order_of_batches(spark, tmp_path):
    rng = random.Random(1)
    states = {(c, _hours(t)): (rng.choice([1, 2, None]), 7, rng.choice([True, None])) for c in range(30) for t in rng.sample(range(40), rng.randrange(1, 9))}
    expected = []
    for customer in range(30):
        in_time = sorted((t, v) for (c, t), v in states.items() if c == customer)
        periods = [next(group) for _, group in itertools.groupby(in_time, key=lambda s: s[1])]
        ends = [t for t, _ in periods[1:]] + [None]
        expected += [(customer, *v, t, end, end is None) for (t, v), end in zip(periods, ends)]
    rows = [(c, t, *v) for (c, t), v in states.items()]
    rows += rows[:20]
    for order in range(3):
        rng.shuffle(rows)
        for batch in (rows[:50], rows[30:90], rows[:50], rows[90:]):
            df = spark.createDataFrame(batch, "customer_id long, last_update timestamp, store_id long, address_id long, active boolean")
            history = customers.load_customer_history(spark, df, f"{tmp_path}/history{order}")
        assert sorted(map(tuple, history.collect()), key=lambda r: (r[0], r[4])) == expected


def _rentals(rng, n, copies):
    rows = []
    for i in range(n):
        out = rng.randrange(0, 80)
        back = rng.choice([None, out - 1, out, out + 1, out + 5, out + 30])
        rows.append((i, _hours(out), rng.choice([None, *range(copies + 2)]), rng.randrange(5), None if back is None else _hours(back), 1))
    return rows


def test_stock_peaks_count_every_moment(spark):
    rng = random.Random(2)
    copies = [(i, rng.choice([None, 1, 2, 3]), rng.choice([1, 2])) for i in range(25)]
    rentals = _rentals(rng, 120, 25)
    expected = {}
    for film, store in {(f, s) for _, f, s in copies if f}:
        own = {i for i, f, s in copies if (f, s) == (film, store)}
        peak, at = 0, None
        for moment in range(-1, 120):
            out = {r[2] for r in rentals if r[2] in own and r[1] <= _hours(moment) and (r[4] is None or r[4] > _hours(moment)) and (r[4] is None or r[4] > r[1])}
            if len(out) > peak:
                peak, at = len(out), _hours(moment)
        expected[film, store] = (len(own), peak, at)
    got = stock.film_stock_peaks(
        spark.createDataFrame(copies, "inventory_id long, film_id long, store_id long"), spark.createDataFrame(rentals, RENTALS)
    ).collect()
    assert {(r.film_id, r.store_id): (r.copies, r.peak_out, r.peak_at) for r in got} == expected


def test_films_also_rented_with_busy_customers(spark, monkeypatch):
    monkeypatch.setattr(stock, "FILMS_AT_ONCE", 4)  # so that busy customers are split
    rng = random.Random(3)
    copies = [(i, i % 23 or None) for i in range(60)]
    films = dict(copies)
    rentals = [(i, START, rng.choice([None, *range(62)]), rng.choice([1] * 6 + [2] * 4 + list(range(3, 20))), None, 1) for i in range(300)]
    rented = defaultdict(set)
    for r in rentals:
        if films.get(r[2]):
            rented[films[r[2]]].add(r[3])
    expected = []
    for film in rented:
        near = [(-len(rented[film] & rented[o]) / len(rented[film] | rented[o]), o, len(rented[film] & rented[o])) for o in rented if o != film]
        near = sorted(n for n in near if n[2] >= 2)[:5]
        expected += [(film, rank, other, shared, -less) for rank, (less, other, shared) in enumerate(near, 1)]
    got = stock.films_also_rented(spark.createDataFrame(rentals, RENTALS), spark.createDataFrame(copies, "inventory_id long, film_id long"))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_films_also_rented_in_many_blocks(spark, monkeypatch):
    rng = random.Random(5)
    copies = spark.createDataFrame([(i, i) for i in range(40)], "inventory_id long, film_id long")
    rentals = spark.createDataFrame([(i, START, rng.randrange(40), rng.randrange(1, 15), None, 1) for i in range(250)], RENTALS)
    whole = sorted(stock.films_also_rented(rentals, copies).collect())
    monkeypatch.setattr(stock, "PAIRS_AT_ONCE", 100)
    assert whole and sorted(stock.films_also_rented(rentals, copies).collect()) == whole


def test_films_also_rented_shuffles_no_pairs(spark):
    copies = spark.createDataFrame([(1, 1), (2, 2)], "inventory_id long, film_id long")
    rentals = spark.createDataFrame([(i, START, 1 + i % 2, i // 2, None, 1) for i in range(8)], RENTALS)
    plan = stock.films_also_rented(rentals, copies)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Exchange")  # printed from the result down


def test_facts_replace_only_the_loaded_months(spark, tmp_path):
    table = f"{tmp_path}/facts"

    def wide(amount):
        return spark.createDataFrame([(1, "2024-01", amount), (2, "2024-02", amount)], "rental_id long, month string, paid long")

    facts.load_rental_facts(spark, wide(1), table)
    got = facts.load_rental_facts(spark, wide(2), table, months=["2024-02"])
    assert Counter(map(tuple, got.collect())) == Counter([(1, "2024-01", 1), (2, "2024-02", 2)])
