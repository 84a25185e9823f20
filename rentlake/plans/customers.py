"""Customers: where they live, what they rent and pay, and how their records changed.

Customer 1 may hold a tenth of all rentals and payments, so both are summed before any join, and
nobody's rentals are ever gathered in one list.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.functions import full_name
from rentlake.operators import one_per_key
from rentlake.sources.tables import matching_paths

# --- home, activity and money ------------------------------------------------------------


def customer_homes(rental_customer: DataFrame, address: DataFrame, city: DataFrame, country: DataFrame) -> DataFrame:
    """Per customer, the city and country of their address. From the first null or unmatched key
    on, ids and names are null."""
    cities = city.select("city_id", "city", F.col("country_id").alias("_country"))
    countries = country.select("country_id", "country")
    places = cities.join(countries, F.col("_country") == F.col("country_id"), "left").drop("_country")
    addresses = address.select("address_id", F.col("city_id").alias("_city"))
    homes = addresses.join(places, F.col("_city") == F.col("city_id"), "left").drop("_city")
    return (
        rental_customer.select("customer_id", "address_id")
        .join(homes, "address_id", "left")
        .select("customer_id", "country_id", "country", "city_id", "city")
    )


def revenue_by_country(
    payment: DataFrame, rental_customer: DataFrame, address: DataFrame, city: DataFrame, country: DataFrame
) -> DataFrame:
    """Money received by the home country and city of the payer, with a row for each country and
    one for everything.

    ``level`` tells a subtotal from a place that isn't known: both have null ids. Payments shrink
    to one row per customer before they meet the places, which also makes the number of customers
    a plain sum at every level."""
    per_customer = (
        one_per_key(payment, "payment_id")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid"))
    )
    located = per_customer.join(customer_homes(rental_customer, address, city, country), "customer_id", "left")
    levels = [["country_id", "country", "city_id", "city"], ["country_id", "country"], []]
    names = {0: "city", 3: "country", 15: "total"}  # one bit for each column that a level leaves out
    level = F.grouping_id()
    return (
        located.groupingSets([[F.col(c) for c in columns] for columns in levels], *levels[0])
        .agg(
            F.create_map(*[F.lit(v) for pair in names.items() for v in pair])[level.cast("int")].alias("level"),
            F.count(F.lit(1)).alias("customers"),
            F.sum("payments").alias("payments"),
            F.sum("paid").cast("decimal(22,2)").alias("paid"),
        )
        .select("level", "country_id", "country", "city_id", "city", "customers", "payments", "paid")
    )


def top_categories(rental: DataFrame, inventory: DataFrame, film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Per customer, the category name that their rentals reach most often, ties by name.

    Rentals are counted per customer and copy, then per customer and film, then per customer and
    name, so the busiest customer leaves few rows for each join."""
    per_copy = rental.where("inventory_id is not null").groupBy("customer_id", "inventory_id").agg(F.count(F.lit(1)).alias("n"))
    per_film = (
        per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("customer_id", "film_id")
        .agg(F.sum("n").alias("n"))
    )
    names = one_per_key(film_category.select("film_id", "category_id"), ["film_id", "category_id"]).join(
        F.broadcast(category.select("category_id", "name")), "category_id"  # a fixed list
    )
    per_name = per_film.join(names, "film_id").groupBy("customer_id", "name").agg(F.sum("n").alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("less"), "name"))
    return per_name.groupBy("customer_id").agg(best.alias("best")).select("customer_id", F.col("best.name").alias("top_category"))


def customer_profiles(
    rental_customer: DataFrame,
    address: DataFrame,
    city: DataFrame,
    country: DataFrame,
    rental: DataFrame,
    payment: DataFrame,
    inventory: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
) -> DataFrame:
    """One row per customer: name, home, rentals, money paid and favourite category."""
    activity = rental.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.max("rental_date").alias("last_rental")
    )
    money = one_per_key(payment, "payment_id").groupBy("customer_id").agg(F.sum("amount").cast("decimal(22,2)").alias("paid"))
    profile = rental_customer.select("customer_id", full_name().alias("customer_name"), "store_id", "active")
    for part in (
        customer_homes(rental_customer, address, city, country),
        activity,
        money,
        top_categories(rental, inventory, film_category, category),
    ):
        profile = profile.join(part, "customer_id", "left")
    return profile.select(
        "customer_id", "customer_name", "store_id", "active", "city", "country",
        F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"), "last_rental", "paid", "top_category",
    )


# --- scores --------------------------------------------------------------------------------

#: Scores run from 1 to this.
TOP_SCORE = 5


def customer_scores(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Every renting customer with a score from 1 to 5 for how recently and how often they rented and
    how much they paid; payments that name no rental count too.

    A score is 1 plus the whole part of 5 times the share of customers with a smaller value."""
    activity = rental.groupBy("customer_id").agg(F.max("rental_date").alias("last_rental"), F.count(F.lit(1)).alias("rentals"))
    money = one_per_key(payment, "payment_id").groupBy("customer_id").agg(F.sum("amount").alias("paid"))
    customers = (
        activity.join(money, "customer_id", "left")
        .withColumn("paid", F.coalesce("paid", F.lit(0)).cast("decimal(22,2)"))
        .checkpoint()
    )
    measures = {
        "recency": F.unix_micros("last_rental").cast("decimal(22,2)"),
        "frequency": F.col("rentals").cast("decimal(22,2)"),
        "monetary": F.col("paid"),
    }
    starts = _score_starts(customers, measures)
    scores = []
    for name, value in measures.items():
        reached = [F.when(value >= start, score) for score, start in sorted(starts.get(name, {}).items(), reverse=True)]
        scores.append(F.coalesce(*reached, F.lit(1)).cast("int").alias(name))
    return customers.select("customer_id", "last_rental", "rentals", "paid", *scores)


def _score_starts(customers: DataFrame, measures: dict[str, Column]) -> dict[str, dict[int, Decimal]]:
    """Per measure, the smallest value that reaches each score: at most ``TOP_SCORE`` numbers.

    The number of smaller values is a running sum over all values in order. Values are counted, then
    sorted into ranges; the sum runs over the ranges first and then inside each."""
    each = F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()]))
    ranged = (
        customers.select(each)
        .groupBy("measure", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .repartitionByRange("measure", "value")
        .withColumn("range", F.spark_partition_id())
        .checkpoint()  # ranges are drawn from a sample, so they may differ when computed again
    )
    by_range = Window.partitionBy("measure").orderBy("range")
    before = ranged.groupBy("measure", "range").agg(F.sum("n").alias("in_range")).select(
        "measure",
        "range",
        (F.sum("in_range").over(by_range) - F.col("in_range")).alias("before"),
        F.sum("in_range").over(Window.partitionBy("measure")).alias("total"),
    )
    inside = Window.partitionBy("measure", "range").orderBy("value")
    below = F.col("before") + F.sum("n").over(inside) - F.col("n")
    scored = ranged.join(before, ["measure", "range"]).select(
        "measure", "value", (F.floor(TOP_SCORE * below / F.col("total")) + 1).alias("score")
    )
    starts: dict[str, dict[int, Decimal]] = {}
    for row in scored.groupBy("measure", "score").agg(F.min("value").alias("start")).collect():
        starts.setdefault(row.measure, {})[row.score] = row.start
    return starts


# --- history -------------------------------------------------------------------------------

STATE = ["store_id", "address_id", "active"]

#: Parts that a history is stored in; a load rewrites those that its customers fall in.
HISTORY_PARTS = 64


def validity_periods(states: DataFrame) -> DataFrame:
    """Customer states as periods. A state holds from its ``last_update`` on; neighbours with equal
    values (null equals null) make one period, and values that return later open a new one."""
    in_time = Window.partitionBy("customer_id").orderBy("last_update")
    values = F.struct(*STATE)
    opening = states.withColumn("_before", F.lag(values).over(in_time)).where(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(values)
    )
    next_from = F.lead("last_update").over(in_time)
    return opening.withColumn("valid_to", next_from).select(
        "customer_id", *STATE, F.col("last_update").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def load_customer_history(spark: SparkSession, changes: DataFrame, table: str) -> DataFrame:
    """Merge a batch of customer states into the history stored at ``table`` and return the whole
    history.

    Every state is kept below ``<table>/states``, because a late one may split a period in two
    or show that two periods were one. ``<table>/periods`` is worked out from them, for the parts
    that the batch touches. Batches may come in any order and more than once; a load that broke off
    is mended by repeating it."""
    states, periods = f"{table}/states", f"{table}/periods"
    part = F.pmod(F.xxhash64("customer_id"), F.lit(HISTORY_PARTS)).cast("int")
    batch = (
        one_per_key(changes.select("customer_id", "last_update", *STATE), ["customer_id", "last_update"])
        .withColumn("part", part)
        .checkpoint()
    )
    touched = [r.part for r in batch.select("part").distinct().collect()]  # at most HISTORY_PARTS
    fresh = batch
    if matching_paths(spark, states):
        stored = spark.read.schema(batch.schema).parquet(states).where(F.col("part").isin(touched))
        fresh = batch.join(stored.select("part", "customer_id", "last_update"), ["part", "customer_id", "last_update"], "left_anti")
    _by_part(fresh.select(batch.columns)).mode("append").parquet(states)
    known = spark.read.schema(batch.schema).parquet(states).where(F.col("part").isin(touched))
    # A load that was repeated while it ran may have stored a state twice.
    merged = validity_periods(one_per_key(known, ["customer_id", "last_update"])).withColumn("part", part)
    _by_part(merged).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(periods)
    return spark.read.schema(merged.schema).parquet(periods).drop("part")


def _by_part(rows: DataFrame):
    return rows.hint("rebalance", "part").write.partitionBy("part")


# --- the same results in plain SQL ---------------------------------------------------------

_HOMES = """
WITH homes AS (
  SELECT c.customer_id, n.country_id, n.country, t.city_id, t.city
  FROM rental_customer c
  LEFT JOIN address a ON a.address_id = c.address_id
  LEFT JOIN city t ON t.city_id = a.city_id
  LEFT JOIN country n ON n.country_id = t.country_id
), paid AS (SELECT DISTINCT ON (payment_id) payment_id, customer_id, amount FROM payment)
"""

REVENUE_BY_COUNTRY_SQL = _HOMES + """
, located AS (SELECT p.*, h.* EXCLUDE (customer_id) FROM paid p LEFT JOIN homes h ON h.customer_id = p.customer_id)
SELECT 'city' AS level, country_id, country, city_id, city,
       count(DISTINCT customer_id) AS customers, count(*) AS payments, CAST(sum(amount) AS DECIMAL(22,2)) AS paid
FROM located GROUP BY country_id, country, city_id, city
UNION ALL
SELECT 'country', country_id, country, NULL, NULL, count(DISTINCT customer_id), count(*), CAST(sum(amount) AS DECIMAL(22,2))
FROM located GROUP BY country_id, country
UNION ALL
SELECT 'total', NULL, NULL, NULL, NULL, count(DISTINCT customer_id), count(*), CAST(sum(amount) AS DECIMAL(22,2)) FROM located
"""

CUSTOMER_PROFILES_SQL = _HOMES + """
, reached AS (
  SELECT r.customer_id, c.name, count(*) AS n
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN (SELECT DISTINCT film_id, category_id FROM film_category) f ON f.film_id = i.film_id
  JOIN category c ON c.category_id = f.category_id
  GROUP BY 1, 2
), best AS (SELECT DISTINCT ON (customer_id) customer_id, name FROM reached ORDER BY customer_id, n DESC, name)
SELECT c.customer_id, c.first_name || ' ' || coalesce(c.last_name, '') AS customer_name, c.store_id, c.active, h.city, h.country,
       (SELECT count(*) FROM rental r WHERE r.customer_id = c.customer_id) AS rentals,
       (SELECT max(rental_date) FROM rental r WHERE r.customer_id = c.customer_id) AS last_rental,
       (SELECT CAST(sum(amount) AS DECIMAL(22,2)) FROM paid p WHERE p.customer_id = c.customer_id) AS paid,
       b.name AS top_category
FROM rental_customer c LEFT JOIN homes h ON h.customer_id = c.customer_id LEFT JOIN best b ON b.customer_id = c.customer_id
"""

CUSTOMER_SCORES_SQL = """
WITH paid AS (SELECT customer_id, sum(amount) AS paid FROM (SELECT DISTINCT ON (payment_id) * FROM payment) GROUP BY 1),
customers AS (
  SELECT r.customer_id, max(r.rental_date) AS last_rental, count(*) AS rentals,
         CAST(coalesce(any_value(p.paid), 0) AS DECIMAL(22,2)) AS paid
  FROM rental r LEFT JOIN paid p ON p.customer_id = r.customer_id GROUP BY 1
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_rental) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY rentals) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY paid) - 1) // count(*) OVER () AS INTEGER) AS monetary
FROM customers
"""

CUSTOMER_HISTORY_SQL = """
WITH states AS (
  SELECT DISTINCT ON (customer_id, last_update) customer_id, last_update, store_id, address_id, active FROM customer_changes
), compared AS (
  SELECT *, lag(last_update) OVER w AS earlier, lag(store_id) OVER w AS s, lag(address_id) OVER w AS a, lag(active) OVER w AS t
  FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY last_update)
), opening AS (
  SELECT * FROM compared
  WHERE earlier IS NULL OR s IS DISTINCT FROM store_id OR a IS DISTINCT FROM address_id OR t IS DISTINCT FROM active
), periods AS (
  SELECT customer_id, store_id, address_id, active, last_update AS valid_from,
         lead(last_update) OVER (PARTITION BY customer_id ORDER BY last_update) AS valid_to
  FROM opening
)
SELECT *, valid_to IS NULL AS is_current FROM periods
"""
