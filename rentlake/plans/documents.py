"""Films as JSON documents, for a search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.functions import full_name
from rentlake.operators import fixed_size


def film_documents(
    film: DataFrame, film_category: DataFrame, category: DataFrame, film_actor: DataFrame, actor: DataFrame, inventory: DataFrame
) -> DataFrame:
    """One JSON text per film (``document``): its own fields, the names of its categories, its cast
    and its copies per store, each list sorted. Nulls are written, and lists without elements are ``[]``."""
    categories = (
        film_category.select("film_id", "category_id")
        .join(fixed_size(category.select("category_id", "name")), "category_id")
        .groupBy("film_id")
        .agg(F.sort_array(F.collect_set("name")).alias("categories"))
    )
    cast = (
        film_actor.select("film_id", "actor_id")
        .distinct()
        .join(actor.select("actor_id", full_name().alias("name")), "actor_id")
        .groupBy("film_id")
        .agg(F.sort_array(F.collect_list(F.struct("actor_id", "name"))).alias("cast"))
    )
    stock = (
        inventory.where("film_id is not null")
        .groupBy("film_id", "store_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("film_id")
        .agg(F.sort_array(F.collect_list(F.struct("store_id", "copies"))).alias("stock"))
    )
    films = film.select("film_id", "title", "release_year", "special_features", "rental_rate")
    lists = {"categories": categories, "cast": cast, "stock": stock}
    for part in lists.values():
        films = films.join(part, "film_id", "left")
    filled = [F.coalesce(name, F.array().cast(part.schema[name].dataType)).alias(name) for name, part in lists.items()]
    fields = F.struct("film_id", "title", "release_year", "special_features", "rental_rate", *filled)
    return films.select(F.to_json(fields, {"ignoreNullFields": "false"}).alias("document"))


def write_film_documents(spark: SparkSession, documents: DataFrame, path: str) -> DataFrame:
    """Write the documents as UTF-8 text, one per line, to a new folder; return them as stored, with
    their ``film_id``. JSON escapes line breaks, so a document never spans lines."""
    documents.select("document").write.option("lineSep", "\n").text(path)
    stored = spark.read.option("lineSep", "\n").schema("document string").text(path)
    return stored.select(F.get_json_object("document", "$.film_id").cast("bigint").alias("film_id"), "document")
