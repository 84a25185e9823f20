"""Tables registered as views answer plain SQL in Spark the same way the DataFrame
reports do."""

from __future__ import annotations

import os

import pytest

from rentlake import jobs
from rentlake.plans import activity, catalog
from rentlake.sources import Tables
from tests.compare import rows_of_spark
from tests.conftest import data_root


@pytest.mark.parametrize(
    "name,sql",
    [
        ("films_per_category", catalog.FILMS_PER_CATEGORY_SQL),
        ("films_not_in_inventory", catalog.FILMS_NOT_IN_INVENTORY_SQL),
        ("films_in_inventory", catalog.FILMS_IN_INVENTORY_SQL),
        ("category_rental_counts", activity.CATEGORY_RENTAL_COUNTS_SQL),
        ("film_copies", catalog.FILM_COPIES_SQL),
    ],
)
def test_spark_sql_over_views(spark, name, sql):
    data = os.path.join(data_root(), "sf0.01")
    Tables(spark, data).register_views("film", "film_category", "category", "inventory", "rental")
    got = sorted(rows_of_spark(spark.sql(sql)), key=str)
    want = sorted(rows_of_spark(getattr(jobs, name)(spark, data)), key=str)
    assert got == want
