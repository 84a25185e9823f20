"""The rental reports on a handful of hand-made rows that cover the corner cases:
an empty category, repeated titles, a film in two categories, an orphan bridge row,
namesakes, a null last name, a null inventory key, split and null payments."""

from __future__ import annotations

from decimal import Decimal

import pytest

from rentlake.plans import activity, catalog, payments


@pytest.fixture(scope="module")
def t(spark):
    def df(rows, schema):
        return spark.createDataFrame(rows, schema)

    return {
        "category": df([(1, "Children"), (2, "Drama"), (3, "Empty")], "category_id long, name string"),
        "film": df([(1, "ALPHA"), (2, "BETA"), (3, "GAMMA"), (4, "GAMMA"), (5, "DELTA")], "film_id long, title string"),
        "film_category": df(
            [(1, 1), (2, 1), (2, 2), (3, 2), (4, 2), (5, 1), (9, 2)], "film_id long, category_id long"
        ),
        "actor": df(
            [(1, "ANN", "LEE"), (2, "ANN", "LEE"), (3, "BO", "KIM"), (4, "CY", None)],
            "actor_id long, first_name string, last_name string",
        ),
        "film_actor": df([(1, 1), (2, 2), (3, 1), (3, 3), (4, 5)], "actor_id long, film_id long"),
        "inventory": df(
            [(10, 1, 1), (11, 1, 2), (12, 2, 1), (13, 5, 1), (14, None, 2)], "inventory_id long, film_id long, store_id long"
        ),
        "rental": df([(100, 10), (101, 11), (102, 12)], "rental_id long, inventory_id long"),
        "payment": df(
            [
                (1, 7, 100, Decimal("0.10")),
                (2, 7, 100, Decimal("0.20")),
                (3, 8, 101, None),
                (4, 8, 102, Decimal("4.99")),
                (5, 9, None, Decimal("9.99")),
            ],
            "payment_id long, customer_id long, rental_id long, amount decimal(12,2)",
        ),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_films_per_category(t):
    got = rows(catalog.films_per_category(t["film"], t["film_category"], t["category"]))
    assert got == [("Children", 3), ("Drama", 3)]


def test_films_per_category_with_empty(t):
    got = rows(catalog.films_per_category_with_empty(t["film"], t["film_category"], t["category"]))
    assert sorted(got) == [(1, "Children", 3), (2, "Drama", 3), (3, "Empty", 0)]


def test_top_actors_by_rentals(t):
    got = rows(activity.top_actors_by_rentals(t["rental"], t["inventory"], t["film_actor"], t["actor"]))
    assert got == [("ANN LEE", 3), ("BO KIM", 2)]


def test_top_actors_by_rentals_by_id_keeps_namesakes_apart(t):
    got = rows(activity.top_actors_by_rentals_by_id(t["rental"], t["inventory"], t["film_actor"], t["actor"]))
    assert got == [(1, "ANN LEE", 2), (3, "BO KIM", 2), (2, "ANN LEE", 1)]


def test_top_category_by_revenue(t):
    got = rows(payments.top_category_by_revenue(t["payment"], t["rental"], t["inventory"], t["film_category"], t["category"]))
    assert got == [("Children", Decimal("5.29"))]


def test_category_revenue_ranking(t):
    got = rows(payments.category_revenue_ranking(t["payment"], t["rental"], t["inventory"], t["film_category"], t["category"]))
    assert got == [("Children", Decimal("5.29")), ("Drama", Decimal("4.99"))]


def test_films_not_in_inventory_ignores_null_keys(t):
    assert rows(catalog.films_not_in_inventory(t["film"], t["inventory"])) == [("GAMMA",)]


def test_films_in_inventory_one_row_per_film(t):
    assert sorted(rows(catalog.films_in_inventory(t["film"], t["inventory"]))) == [("ALPHA",), ("BETA",), ("DELTA",)]


def test_stocked_and_missing_films_cover_every_film(t):
    stocked = catalog.films_in_inventory(t["film"], t["inventory"]).count()
    missing_rows = t["film"].join(t["inventory"].select("film_id"), "film_id", "left_anti").count()
    assert stocked + missing_rows == t["film"].count()


def test_top_actors_in_category_breaks_ties_by_name(t):
    got = rows(catalog.top_actors_in_category(t["film"], t["film_actor"], t["actor"], t["film_category"], t["category"]))
    assert got == [("ANN LEE", 2), ("BO KIM", 1), ("CY ", 1)]


def test_top_actors_per_category(t):
    got = rows(catalog.top_actors_per_category(t["film"], t["film_actor"], t["actor"], t["film_category"], t["category"]))
    assert sorted(got) == [
        ("Children", 1, "ANN LEE", 2),
        ("Children", 2, "BO KIM", 1),
        ("Children", 3, "CY ", 1),
        ("Drama", 1, "ANN LEE", 1),
        ("Drama", 2, "BO KIM", 1),
    ]


def test_split_payments_and_orphans(t):
    assert rows(payments.split_payments(t["payment"])) == [(100, 2, Decimal("0.30"))]
    assert rows(payments.orphan_payments(t["payment"], t["rental"])) == []


def test_actor_namesakes(t):
    assert rows(catalog.actor_namesakes(t["actor"])) == [("ANN LEE", 2, [1, 2])]


def test_orphan_bridge_rows(t):
    got = rows(catalog.orphan_bridge_rows(t["film_actor"], t["film_category"], t["film"], t["actor"], t["category"]))
    assert got == [("film_category", 9, 2, True, False)]
