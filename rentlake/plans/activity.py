"""Reports over rental activity: who and what is rented, when, and for how long.

``rental`` is the second-largest table. Every report that walks from rentals to films,
casts or categories first counts rentals per copy (``rentals_per_copy``) and then per
film, so the joins to the bridges see one row per copy or film instead of one per
rental, and the hot corporate customer or the blockbuster film never lands all its
rentals in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions import full_name, micros_between, utc_date, utc_month
from rentlake.functions.timeparts import MICROS_PER_HOUR
from rentlake.operators import fixed_size, matched, per_film, rentals_per_copy, top_k, unmatched


def _rentals_per_film(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    return per_film(rentals_per_copy(rental), inventory, ["rentals"])


def _rentals_per_actor(rental: DataFrame, inventory: DataFrame, film_actor: DataFrame, actor: DataFrame) -> DataFrame:
    """(actor_id, actor_name, rental_count): each rental once per cast row of its film."""
    per_actor = (
        film_actor.select("film_id", "actor_id")
        .join(_rentals_per_film(rental, inventory), "film_id")
        .groupBy("actor_id")
        .agg(F.sum("rentals").alias("rental_count"))
    )
    return per_actor.join(actor.select("actor_id", full_name().alias("actor_name")), "actor_id")


def top_actors_by_rentals(
    rental: DataFrame, inventory: DataFrame, film_actor: DataFrame, actor: DataFrame, k: int = 10
) -> DataFrame:
    """The ``k`` actor names whose films were rented most; a rental counts once for every
    cast member of the rented film, and namesakes merge."""
    per_name = (
        _rentals_per_actor(rental, inventory, film_actor, actor)
        .groupBy("actor_name")
        .agg(F.sum("rental_count").cast("bigint").alias("rental_count"))
    )
    return top_k(per_name, k, [F.desc("rental_count"), F.asc("actor_name")])


def top_actors_by_rentals_by_id(
    rental: DataFrame, inventory: DataFrame, film_actor: DataFrame, actor: DataFrame, k: int = 10
) -> DataFrame:
    """The ``k`` actors, by id, whose films were rented most; namesakes stay apart."""
    per_actor = _rentals_per_actor(rental, inventory, film_actor, actor).select(
        "actor_id", "actor_name", F.col("rental_count").cast("bigint").alias("rental_count")
    )
    return top_k(per_actor, k, [F.desc("rental_count"), F.asc("actor_id")])


def _per_category(per_film_measures: DataFrame, film_category: DataFrame, category: DataFrame, measures: list[str]) -> DataFrame:
    per_cat = (
        per_film_measures.join(film_category.select("film_id", "category_id"), "film_id")
        .groupBy("category_id")
        .agg(*[F.sum(m).alias(m) for m in measures])
    )
    names = fixed_size(category.select("category_id", F.col("name").alias("category_name")))
    return per_cat.join(names, "category_id")


def category_rental_counts(rental: DataFrame, inventory: DataFrame, film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Rentals per category, largest first; a rental counts once per category of its film."""
    return (
        _per_category(_rentals_per_film(rental, inventory), film_category, category, ["rentals"])
        .select("category_name", F.col("rentals").cast("bigint").alias("rental_count"))
        .orderBy(F.desc("rental_count"), F.asc("category_name"))
    )


CATEGORY_RENTAL_COUNTS_SQL = """
SELECT c.name AS category_name, count(*) AS rental_count
FROM rental r
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film_category fc ON fc.film_id = i.film_id
JOIN category c ON c.category_id = fc.category_id
GROUP BY c.name
ORDER BY rental_count DESC, category_name
"""


def rental_duration_by_category(rental: DataFrame, inventory: DataFrame, film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Returned rentals per category and their mean time out, in hours.

    Durations are summed as exact microseconds in a wide decimal (no overflow at any
    scale, no dependence on summation order) and divided once at the end.
    """
    returned = rental.where(F.col("return_date").isNotNull())
    out_time = F.sum(micros_between("rental_date", "return_date").cast("decimal(38,0)")).alias("micros")
    per_copy = rentals_per_copy(returned, out_time)
    per_f = per_film(per_copy, inventory, ["rentals", "micros"])
    return _per_category(per_f, film_category, category, ["rentals", "micros"]).select(
        "category_name",
        F.col("rentals").cast("bigint").alias("returned"),
        (F.col("micros").cast("double") / F.col("rentals") / F.lit(float(MICROS_PER_HOUR))).alias("avg_hours"),
    )


RENTAL_DURATION_BY_CATEGORY_SQL = """
SELECT c.name AS category_name, count(*) AS returned,
       CAST(sum(epoch_us(r.return_date) - epoch_us(r.rental_date)) AS DOUBLE) / count(*) / CAST(3600000000 AS DOUBLE) AS avg_hours
FROM rental r
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film_category fc ON fc.film_id = i.film_id
JOIN category c ON c.category_id = fc.category_id
WHERE r.return_date IS NOT NULL
GROUP BY c.name
"""


def film_rental_counts(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Rentals per existing film over all its copies (films never rented are left out)."""
    return (
        film.select("film_id", "title")
        .join(_rentals_per_film(rental, inventory), "film_id")
        .select("film_id", "title", F.col("rentals").cast("bigint").alias("rental_count"))
    )


FILM_RENTAL_COUNTS_SQL = """
SELECT f.film_id, f.title, count(*) AS rental_count
FROM rental r
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id
GROUP BY f.film_id, f.title
"""


def films_never_rented(film: DataFrame, inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Films that have copies in stock but whose copies were never rented, with the
    number of copies."""
    copies = inventory.where(F.col("film_id").isNotNull()).select("inventory_id", "film_id")
    rented_films = matched(copies, rental, "inventory_id", distinct_keys=True).select("film_id")
    stock = copies.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    stocked = film.select("film_id", "title").join(stock, "film_id")
    return unmatched(stocked, rented_films, "film_id", distinct_keys=True)


FILMS_NEVER_RENTED_SQL = """
SELECT f.film_id, f.title, count(*) AS copies
FROM film f
JOIN inventory i ON i.film_id = f.film_id
WHERE NOT EXISTS (
  SELECT 1 FROM inventory i2 JOIN rental r ON r.inventory_id = i2.inventory_id
  WHERE i2.film_id = f.film_id)
GROUP BY f.film_id, f.title
"""


def daily_rentals(rental: DataFrame) -> DataFrame:
    """Rentals and distinct renting customers per UTC calendar day."""
    return rental.groupBy(utc_date("rental_date").alias("rental_day")).agg(
        F.count(F.lit(1)).alias("rentals"), F.count_distinct("customer_id").alias("customers")
    )


DAILY_RENTALS_SQL = """
SELECT CAST(rental_date AT TIME ZONE 'UTC' AS DATE) AS rental_day,
       count(*) AS rentals, count(DISTINCT customer_id) AS customers
FROM rental
GROUP BY 1
"""


def open_rentals(rental: DataFrame) -> DataFrame:
    """Rentals whose copy has not come back."""
    return rental.where(F.col("return_date").isNull()).select("rental_id", "inventory_id", "customer_id", "rental_date")


OPEN_RENTALS_SQL = """
SELECT rental_id, inventory_id, customer_id, rental_date
FROM rental
WHERE return_date IS NULL
"""


def unrented_inventory(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Copies that were never rented."""
    return unmatched(inventory.select("inventory_id", "film_id", "store_id"), rental, "inventory_id", distinct_keys=True)


UNRENTED_INVENTORY_SQL = """
SELECT i.inventory_id, i.film_id, i.store_id
FROM inventory i
WHERE NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id)
"""


def approx_distinct_customers_per_month(rental: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct renting customers per UTC month (HyperLogLog++ sketches merged
    across tasks, relative standard deviation ``rsd``)."""
    return rental.groupBy(utc_month("rental_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers")
    )


def customer_first_rental_cohorts(rental: DataFrame) -> DataFrame:
    """Customers grouped by the UTC month of their first rental (cohort_month), with how
    many of them rented in each month from then on (the cohort month itself included).

    Rentals are reduced to one row per customer and month before anything is joined, so
    a customer with very many rentals weighs no more than any other."""
    active = rental.select("customer_id", utc_month("rental_date").alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    return (
        active.join(first, "customer_id")
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


CUSTOMER_FIRST_RENTAL_COHORTS_SQL = """
WITH active AS (
  SELECT DISTINCT customer_id, strftime(rental_date AT TIME ZONE 'UTC', '%Y-%m') AS month FROM rental
), first AS (
  SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id
)
SELECT f.cohort_month, a.month, count(*) AS customers
FROM active a JOIN first f ON f.customer_id = a.customer_id
GROUP BY 1, 2
"""
