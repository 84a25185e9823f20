"""The wide rental table that reports read, stored by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.functions import utc_month
from rentlake.operators import one_per_key


def rental_facts(
    rental: DataFrame, inventory: DataFrame, film: DataFrame, film_category: DataFrame, category: DataFrame, payment: DataFrame
) -> DataFrame:
    """One row per rental with its copy's store and film, the film's title and category names, and
    the payments that name the rental, each counted once."""
    names = (
        film_category.select("film_id", "category_id")
        .join(F.broadcast(category.select("category_id", "name")), "category_id")  # a fixed list
        .groupBy("film_id")
        .agg(F.sort_array(F.collect_set("name")).alias("categories"))
    )
    films = (
        inventory.select("inventory_id", "store_id", "film_id")
        .join(film.select("film_id", "title"), "film_id", "left")
        .join(names, "film_id", "left")
    )
    money = (
        one_per_key(payment.where("rental_id is not null"), "payment_id")
        .groupBy("rental_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(22,2)").alias("paid"))
    )
    return (
        rental.select("rental_id", utc_month("rental_date").alias("month"), "rental_date", "return_date", "customer_id", "staff_id", "inventory_id")
        .join(films, "inventory_id", "left")
        .join(money, "rental_id", "left")
        .select(
            "rental_id", "month", "rental_date", "return_date", "customer_id", "staff_id", "store_id", "film_id", "title",
            F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
            F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
            "paid",
        )
    )


def load_rental_facts(spark: SparkSession, facts: DataFrame, table: str, months: list[str] | None = None) -> DataFrame:
    """Store ``facts`` below ``table`` by month and return the stored table.

    Only the months that ``facts`` holds are replaced, or of those the given ones (``yyyy-MM``), so
    a rerun changes nothing and other months stay as they are."""
    chosen = facts if months is None else facts.where(F.col("month").isin(months))
    (
        chosen.hint("rebalance", "month")
        .write.partitionBy("month")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(table)
    )
    return spark.read.schema(facts.schema).parquet(table).select(facts.columns)


RENTAL_FACTS_SQL = """
WITH names AS (
  SELECT f.film_id, list(DISTINCT c.name ORDER BY c.name) AS categories
  FROM film_category f JOIN category c ON c.category_id = f.category_id GROUP BY 1
), money AS (
  SELECT rental_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(22,2)) AS paid
  FROM (SELECT DISTINCT ON (payment_id) * FROM payment) GROUP BY 1
)
SELECT r.rental_id, strftime(r.rental_date, '%Y-%m') AS month, r.rental_date, r.return_date, r.customer_id, r.staff_id,
       i.store_id, i.film_id, f.title, coalesce(n.categories, []) AS categories, coalesce(m.payments, 0) AS payments, m.paid
FROM rental r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id LEFT JOIN film f ON f.film_id = i.film_id
LEFT JOIN names n ON n.film_id = i.film_id LEFT JOIN money m ON m.rental_id = r.rental_id
"""
