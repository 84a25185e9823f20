"""Reports over the film catalogue: categories, casts, titles and the bridges between them.

Every function takes the tables as DataFrames and returns a lazy DataFrame. Bridges are
counted per film or per key before they meet a dimension, so the large side of each join
is already aggregated. ``category`` has a fixed size and is broadcast; the other tables
grow with the data and are left to adaptive execution.

Each ``*_SQL`` constant states the same result in plain SQL over tables registered under
their own names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions import full_name
from rentlake.operators import fixed_size, matched, top_k, top_k_per_group, unmatched


def _category_names(category: DataFrame) -> DataFrame:
    return fixed_size(category.select("category_id", F.col("name").alias("category_name")))


def _counted_film_rows(film: DataFrame, film_category: DataFrame) -> DataFrame:
    """film_category rows whose film exists, counted per category_id."""
    return (
        matched(film_category.select("film_id", "category_id"), film, "film_id")
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("films_count"))
    )


def films_per_category(film: DataFrame, film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Films per category, largest first (a film in two categories counts in both).

    Categories without films are omitted; ties are broken by name.
    """
    return (
        _counted_film_rows(film, film_category)
        .join(_category_names(category), "category_id")
        .select("category_name", "films_count")
        .orderBy(F.desc("films_count"), F.asc("category_name"))
    )


FILMS_PER_CATEGORY_SQL = """
SELECT c.name AS category_name, count(*) AS films_count
FROM film_category fc
JOIN category c ON c.category_id = fc.category_id
WHERE fc.film_id IN (SELECT film_id FROM film)
GROUP BY c.name
ORDER BY films_count DESC, category_name
"""


def preview_rows(film: DataFrame, film_category: DataFrame, category: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the films-per-category report, in its order."""
    return films_per_category(film, film_category, category).limit(n)


PREVIEW_ROWS_SQL = FILMS_PER_CATEGORY_SQL + "LIMIT 20\n"


def films_per_category_with_empty(film: DataFrame, film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Films per category for every category, 0 for categories without films."""
    return (
        _category_names(category)
        .join(_counted_film_rows(film, film_category), "category_id", "left")
        .select("category_id", "category_name", F.coalesce("films_count", F.lit(0)).cast("bigint").alias("films_count"))
    )


FILMS_PER_CATEGORY_WITH_EMPTY_SQL = """
SELECT c.category_id, c.name AS category_name,
       (SELECT count(*) FROM film_category fc
         WHERE fc.category_id = c.category_id
           AND fc.film_id IN (SELECT film_id FROM film)) AS films_count
FROM category c
"""


def films_without_category(film: DataFrame, film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Films with no genre row pointing to an existing category."""
    genre_rows = matched(film_category.select("film_id", "category_id"), fixed_size(category), "category_id")
    return unmatched(film.select("film_id", "title"), genre_rows, "film_id")


FILMS_WITHOUT_CATEGORY_SQL = """
SELECT f.film_id, f.title
FROM film f
WHERE NOT EXISTS (
  SELECT 1 FROM film_category fc JOIN category c ON c.category_id = fc.category_id
  WHERE fc.film_id = f.film_id)
"""


def films_not_in_inventory(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Distinct titles of films with no copy in the inventory (an anti-join, so a null
    film_id in the inventory hides nothing). Copies are reduced to distinct film ids
    map-side first, so a heavily stocked film is one row per task, not all its copies."""
    return unmatched(film.select("film_id", "title"), inventory, "film_id", distinct_keys=True).select("title").distinct()


FILMS_NOT_IN_INVENTORY_SQL = """
SELECT DISTINCT f.title
FROM film f
WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id)
"""


def films_in_inventory(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Titles of films with at least one copy, one row per film (a semi-join never
    repeats a film however many copies it has)."""
    return matched(film.select("film_id", "title"), inventory, "film_id", distinct_keys=True).select("title")


FILMS_IN_INVENTORY_SQL = """
SELECT f.title
FROM film f
WHERE EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id)
"""


def film_copies(inventory: DataFrame) -> DataFrame:
    """Physical copies per film and store."""
    return (
        inventory.where(F.col("film_id").isNotNull())
        .groupBy("film_id", "store_id")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


FILM_COPIES_SQL = """
SELECT film_id, store_id, count(*) AS copies
FROM inventory
WHERE film_id IS NOT NULL
GROUP BY film_id, store_id
"""


def _appearances_per_category(film: DataFrame, film_actor: DataFrame, actor: DataFrame, film_category: DataFrame) -> DataFrame:
    """(category_id, actor_name, films_count): cast rows of existing films and actors,
    each counted once per genre row of its film; repeated rows count again."""
    genre_rows = film_category.groupBy("film_id", "category_id").agg(F.count(F.lit(1)).alias("genre_rows"))
    cast = matched(film_actor.select("film_id", "actor_id"), film, "film_id")
    per_actor = (
        cast.join(genre_rows, "film_id")
        .groupBy("category_id", "actor_id")
        .agg(F.sum("genre_rows").alias("films_count"))
    )
    names = actor.select("actor_id", full_name().alias("actor_name"))
    return (
        per_actor.join(names, "actor_id")
        .groupBy("category_id", "actor_name")
        .agg(F.sum("films_count").cast("bigint").alias("films_count"))
    )


def top_actors_in_category(
    film: DataFrame,
    film_actor: DataFrame,
    actor: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
    name: str = "Children",
    k: int = 3,
) -> DataFrame:
    """The ``k`` actor names appearing most often in films of the category ``name``
    (compared exactly). Namesakes merge; ties go to the smaller name."""
    chosen = fixed_size(category.where(F.col("name") == F.lit(name)).select("category_id"))
    in_category = film_category.join(chosen, "category_id").select("film_id", "category_id")
    per_name = _appearances_per_category(film, film_actor, actor, in_category).select("actor_name", "films_count")
    per_name = per_name.groupBy("actor_name").agg(F.sum("films_count").cast("bigint").alias("films_count"))
    return top_k(per_name, k, [F.desc("films_count"), F.asc("actor_name")])


def top_actors_per_category(
    film: DataFrame,
    film_actor: DataFrame,
    actor: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
    k: int = 3,
) -> DataFrame:
    """For every category, the ``k`` actor names appearing most often in its films,
    ranked 1..k by count, then name."""
    per_name = _appearances_per_category(film, film_actor, actor, film_category)
    named = per_name.join(_category_names(category), "category_id").select("category_name", "actor_name", "films_count")
    ranked = top_k_per_group(named, ["category_name"], [F.desc("films_count"), F.asc("actor_name")], k)
    return ranked.select("category_name", F.col("rank").cast("int").alias("rank"), "actor_name", "films_count")


TOP_ACTORS_PER_CATEGORY_SQL = """
WITH counts AS (
  SELECT c.name AS category_name, concat(a.first_name, ' ', a.last_name) AS actor_name,
         count(*) AS films_count
  FROM film f
  JOIN film_actor fa ON fa.film_id = f.film_id
  JOIN actor a ON a.actor_id = fa.actor_id
  JOIN film_category fc ON fc.film_id = f.film_id
  JOIN category c ON c.category_id = fc.category_id
  GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category_name
                                    ORDER BY films_count DESC, actor_name) AS INTEGER) AS rank
  FROM counts
)
SELECT category_name, rank, actor_name, films_count FROM ranked WHERE rank <= 3
"""


def actor_film_counts(actor: DataFrame, film_actor: DataFrame, film: DataFrame) -> DataFrame:
    """Distinct existing films per actor, 0 for actors without any."""
    films = (
        matched(film_actor.select("actor_id", "film_id"), film, "film_id")
        .groupBy("actor_id")
        .agg(F.count_distinct("film_id").alias("films"))
    )
    return (
        actor.select("actor_id", full_name().alias("actor_name"))
        .join(films, "actor_id", "left")
        .select("actor_id", "actor_name", F.coalesce("films", F.lit(0)).cast("bigint").alias("films"))
    )


ACTOR_FILM_COUNTS_SQL = """
SELECT a.actor_id, concat(a.first_name, ' ', a.last_name) AS actor_name,
       (SELECT count(DISTINCT fa.film_id) FROM film_actor fa
         WHERE fa.actor_id = a.actor_id
           AND fa.film_id IN (SELECT film_id FROM film)) AS films
FROM actor a
"""


def _shared_values(df: DataFrame, value: str, id_col: str, count_name: str, ids_name: str) -> DataFrame:
    return (
        df.groupBy(value)
        .agg(F.count(F.lit(1)).alias(count_name), F.sort_array(F.collect_list(id_col)).alias(ids_name))
        .where(F.col(count_name) >= 2)
    )


def actor_namesakes(actor: DataFrame) -> DataFrame:
    """Full names held by two or more actor ids, with the ids ascending."""
    named = actor.select("actor_id", full_name().alias("actor_name"))
    return _shared_values(named, "actor_name", "actor_id", "actor_count", "actor_ids")


ACTOR_NAMESAKES_SQL = """
SELECT concat(first_name, ' ', last_name) AS actor_name, count(*) AS actor_count,
       list(actor_id ORDER BY actor_id) AS actor_ids
FROM actor
GROUP BY 1
HAVING count(*) >= 2
"""


def duplicate_titles(film: DataFrame) -> DataFrame:
    """Titles (compared exactly) held by two or more films, with the ids ascending."""
    return _shared_values(film.select("film_id", "title"), "title", "film_id", "film_count", "film_ids")


DUPLICATE_TITLES_SQL = """
SELECT title, count(*) AS film_count, list(film_id ORDER BY film_id) AS film_ids
FROM film
GROUP BY title
HAVING count(*) >= 2
"""


def orphan_bridge_rows(
    film_actor: DataFrame,
    film_category: DataFrame,
    film: DataFrame,
    actor: DataFrame,
    category: DataFrame,
) -> DataFrame:
    """Distinct cast and genre bridge pairs that point at a missing film, actor or category."""
    films = film.select("film_id", F.lit(True).alias("_film"))

    def orphans(bridge: DataFrame, name: str, other: DataFrame) -> DataFrame:
        return (
            bridge.distinct()
            .join(films, "film_id", "left")
            .join(other, "other_id", "left")
            .select(
                F.lit(name).alias("bridge"),
                "film_id",
                "other_id",
                F.col("_film").isNull().alias("missing_film"),
                F.col("_other").isNull().alias("missing_other"),
            )
            .where(F.col("missing_film") | F.col("missing_other"))
        )

    cast = film_actor.select("film_id", F.col("actor_id").alias("other_id"))
    actors = actor.select(F.col("actor_id").alias("other_id"), F.lit(True).alias("_other"))
    genres = film_category.select("film_id", F.col("category_id").alias("other_id"))
    categories = fixed_size(category.select(F.col("category_id").alias("other_id"), F.lit(True).alias("_other")))
    return orphans(cast, "film_actor", actors).unionByName(orphans(genres, "film_category", categories))


ORPHAN_BRIDGE_ROWS_SQL = """
SELECT DISTINCT 'film_actor' AS bridge, fa.film_id, fa.actor_id AS other_id,
       fa.film_id NOT IN (SELECT film_id FROM film) AS missing_film,
       fa.actor_id NOT IN (SELECT actor_id FROM actor) AS missing_other
FROM film_actor fa
WHERE fa.film_id NOT IN (SELECT film_id FROM film) OR fa.actor_id NOT IN (SELECT actor_id FROM actor)
UNION ALL
SELECT DISTINCT 'film_category', fc.film_id, fc.category_id,
       fc.film_id NOT IN (SELECT film_id FROM film),
       fc.category_id NOT IN (SELECT category_id FROM category)
FROM film_category fc
WHERE fc.film_id NOT IN (SELECT film_id FROM film) OR fc.category_id NOT IN (SELECT category_id FROM category)
"""
