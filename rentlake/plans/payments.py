"""Revenue reports and payment reconciliation.

``payment`` is the largest table, and its extract repeats some rows exactly. Reports
that must count a payment once de-duplicate on ``payment_id`` first (one shuffle keyed
by the id, which has no hot values); reports that count rows as stored do not. Money is
summed per rental before the walk to copies, films and categories, so the later joins
see one row per rental, copy or film. Sums are ``decimal(22,2)``: exact, and null only
when every amount in the group is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions import micros_between, utc_date, utc_month
from rentlake.functions.timeparts import MICROS_PER_DAY
from rentlake.operators import fixed_size, one_per_key, rental_copy, revenue_per_rental, top_k, unmatched

MONEY = "decimal(22,2)"


def distinct_payments(payment: DataFrame) -> DataFrame:
    """One row per payment_id (repeated extract rows are exact copies)."""
    return one_per_key(payment, "payment_id")


def _revenue_per_copy(payment: DataFrame, rental: DataFrame) -> DataFrame:
    return (
        revenue_per_rental(payment)
        .join(rental_copy(rental), "rental_id")
        .groupBy("inventory_id")
        .agg(F.sum("paid").alias("paid"))
    )


def _revenue_per_film(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    copies = inventory.where(F.col("film_id").isNotNull()).select("inventory_id", "film_id")
    return (
        _revenue_per_copy(payment, rental)
        .join(copies, "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("paid").alias("paid"))
    )


def revenue_per_category(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame, film_category: DataFrame, category: DataFrame
) -> DataFrame:
    """(category_name, paid): payment rows as stored, each counted in full for every
    category of the rented film."""
    per_cat = (
        _revenue_per_film(payment, rental, inventory)
        .join(film_category.select("film_id", "category_id"), "film_id")
        .groupBy("category_id")
        .agg(F.sum("paid").alias("paid"))
    )
    names = fixed_size(category.select("category_id", F.col("name").alias("category_name")))
    return per_cat.join(names, "category_id").select("category_name", F.col("paid").cast(MONEY).alias("paid"))


def category_revenue_ranking(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame, film_category: DataFrame, category: DataFrame
) -> DataFrame:
    """Money per category for every category reached by a payment, largest first."""
    return revenue_per_category(payment, rental, inventory, film_category, category).orderBy(
        F.desc_nulls_last("paid"), F.asc("category_name")
    )


def top_category_by_revenue(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame, film_category: DataFrame, category: DataFrame
) -> DataFrame:
    """The category on which the most rental money was spent (a null total never wins)."""
    ranked = revenue_per_category(payment, rental, inventory, film_category, category)
    return top_k(ranked, 1, [F.desc_nulls_last("paid"), F.asc("category_name")]).select(
        F.col("category_name").alias("top_category"), "paid"
    )


def top_films_by_revenue(payment: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` films that earned the most, each payment counted once."""
    per_film = _revenue_per_film(distinct_payments(payment), rental, inventory)
    named = film.select("film_id", "title").join(per_film, "film_id").select(
        "film_id", "title", F.col("paid").cast(MONEY).alias("paid")
    )
    return top_k(named, k, [F.desc_nulls_last("paid"), F.asc("film_id")])


TOP_FILMS_BY_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT ON (payment_id) * FROM payment)
SELECT f.film_id, f.title, CAST(sum(p.amount) AS DECIMAL(22,2)) AS paid
FROM p
JOIN rental r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id
GROUP BY f.film_id, f.title
ORDER BY paid DESC NULLS LAST, f.film_id
LIMIT 10
"""


def monthly_revenue(payment: DataFrame) -> DataFrame:
    """Distinct payments and money received per UTC month, refunds included."""
    return (
        distinct_payments(payment.select("payment_id", "payment_date", "amount"))
        .groupBy(utc_month("payment_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("paid"))
    )


MONTHLY_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT ON (payment_id) * FROM payment)
SELECT strftime(payment_date AT TIME ZONE 'UTC', '%Y-%m') AS month,
       count(*) AS payments, CAST(sum(amount) AS DECIMAL(22,2)) AS paid
FROM p
GROUP BY 1
"""


def customer_spend_ranking(payment: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers who paid the most, with their number of payments."""
    per_customer = (
        distinct_payments(payment.select("payment_id", "customer_id", "amount"))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("paid"))
    )
    return top_k(per_customer, k, [F.desc_nulls_last("paid"), F.asc("customer_id")])


CUSTOMER_SPEND_RANKING_SQL = """
WITH p AS (SELECT DISTINCT ON (payment_id) * FROM payment)
SELECT customer_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(22,2)) AS paid
FROM p
GROUP BY customer_id
ORDER BY paid DESC NULLS LAST, customer_id
LIMIT 10
"""


def store_revenue(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Money received per store, through the store holding the rented copy."""
    per_rental = revenue_per_rental(distinct_payments(payment.select("payment_id", "rental_id", "amount")))
    stores = inventory.select("inventory_id", "store_id")
    return (
        per_rental.join(rental_copy(rental), "rental_id")
        .join(stores, "inventory_id")
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("rentals"), F.sum("paid").cast(MONEY).alias("paid"))
    )


STORE_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT ON (payment_id) * FROM payment)
SELECT i.store_id, count(DISTINCT p.rental_id) AS rentals, CAST(sum(p.amount) AS DECIMAL(22,2)) AS paid
FROM p
JOIN rental r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY i.store_id
"""


def orphan_payments(payment: DataFrame, rental: DataFrame) -> DataFrame:
    """Payments naming a rental that does not exist (null rental ids are fees, not orphans)."""
    named = payment.where(F.col("rental_id").isNotNull()).select("payment_id", "rental_id", "customer_id", "amount")
    return distinct_payments(unmatched(named, rental, "rental_id"))


ORPHAN_PAYMENTS_SQL = """
SELECT DISTINCT payment_id, rental_id, customer_id, amount
FROM payment p
WHERE p.rental_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
"""


def rentals_without_payment(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Rentals for which no payment row exists, whatever its amount."""
    return unmatched(rental.select("rental_id", "customer_id", "rental_date"), payment, "rental_id", distinct_keys=True)


RENTALS_WITHOUT_PAYMENT_SQL = """
SELECT r.rental_id, r.customer_id, r.rental_date
FROM rental r
WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = r.rental_id)
"""


def duplicate_payment_rows(payment: DataFrame) -> DataFrame:
    """Payment ids stored on more than one row, with their number of copies."""
    return (
        payment.groupBy("payment_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


DUPLICATE_PAYMENT_ROWS_SQL = """
SELECT payment_id, count(*) AS copies FROM payment GROUP BY payment_id HAVING count(*) > 1
"""


def split_payments(payment: DataFrame) -> DataFrame:
    """Rentals paid in two or more distinct payments, with the amount paid."""
    return (
        distinct_payments(payment.where(F.col("rental_id").isNotNull()).select("payment_id", "rental_id", "amount"))
        .groupBy("rental_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("paid"))
        .where(F.col("payments") >= 2)
    )


SPLIT_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT ON (payment_id) * FROM payment)
SELECT rental_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(22,2)) AS paid
FROM p
WHERE rental_id IS NOT NULL
GROUP BY rental_id
HAVING count(*) >= 2
"""


def approx_payment_quantiles(payment: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of distinct payments' amounts per UTC
    month. Each value is an amount present in the month, within rank error
    ``1 / accuracy`` of the exact percentile."""
    amounts = distinct_payments(payment.select("payment_id", "payment_date", "amount")).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        amounts.groupBy(utc_month("payment_date").alias("month"))
        .agg(q.alias("q"))
        .select(
            "month",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


def late_payments(payment: DataFrame, rental: DataFrame, days: int = 30) -> DataFrame:
    """Payments recorded more than ``days`` days after the rental they pay for, per UTC
    month of the payment: distinct payments and their money. Late entries are why file
    order is not payment order; this sizes that backlog."""
    rentals = rental.select("rental_id", "rental_date")
    late = (
        distinct_payments(payment.select("payment_id", "rental_id", "payment_date", "amount"))
        .join(rentals, "rental_id")
        .where(micros_between("rental_date", "payment_date") > F.lit(days * MICROS_PER_DAY))
    )
    return late.groupBy(utc_month("payment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("paid")
    )


LATE_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT ON (payment_id) * FROM payment)
SELECT strftime(p.payment_date AT TIME ZONE 'UTC', '%Y-%m') AS month,
       count(*) AS payments, CAST(sum(p.amount) AS DECIMAL(22,2)) AS paid
FROM p JOIN rental r ON r.rental_id = p.rental_id
WHERE epoch_us(p.payment_date) - epoch_us(r.rental_date) > 30 * 86400000000
GROUP BY 1
"""


def store_monthly_revenue(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Money per store and UTC month of the payment, through the store that holds the
    rented copy; each payment counts once, null amounts are skipped."""
    payments = distinct_payments(payment.select("payment_id", "rental_id", "payment_date", "amount")).where(
        F.col("rental_id").isNotNull()
    )
    stores = inventory.select("inventory_id", "store_id")
    return (
        payments.join(rental_copy(rental), "rental_id")
        .join(stores, "inventory_id")
        .groupBy("store_id", utc_month("payment_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("paid"))
    )


STORE_MONTHLY_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT ON (payment_id) * FROM payment)
SELECT i.store_id, strftime(p.payment_date AT TIME ZONE 'UTC', '%Y-%m') AS month,
       count(*) AS payments, CAST(sum(p.amount) AS DECIMAL(22,2)) AS paid
FROM p
JOIN rental r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY 1, 2
"""


def staff_activity(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Per staff member and UTC month: rentals handed out (by rental date) and distinct
    payments taken with their money (by payment date). A month with only one of the two
    shows 0 for the other; paid is null when no amount was recorded."""
    rentals = rental.groupBy("staff_id", utc_month("rental_date").alias("month")).agg(F.count(F.lit(1)).alias("rentals"))
    taken = (
        distinct_payments(payment.select("payment_id", "staff_id", "payment_date", "amount"))
        .groupBy("staff_id", utc_month("payment_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("paid"))
    )
    return rentals.join(taken, ["staff_id", "month"], "full").select(
        "staff_id",
        "month",
        F.coalesce("rentals", F.lit(0)).alias("rentals"),
        F.coalesce("payments", F.lit(0)).alias("payments"),
        "paid",
    )


STAFF_ACTIVITY_SQL = """
WITH r AS (
  SELECT staff_id, strftime(rental_date AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS rentals
  FROM rental GROUP BY 1, 2
), p AS (
  SELECT staff_id, strftime(payment_date AT TIME ZONE 'UTC', '%Y-%m') AS month,
         count(*) AS payments, CAST(sum(amount) AS DECIMAL(22,2)) AS paid
  FROM (SELECT DISTINCT ON (payment_id) * FROM payment) GROUP BY 1, 2
)
SELECT coalesce(r.staff_id, p.staff_id) AS staff_id, coalesce(r.month, p.month) AS month,
       coalesce(r.rentals, 0) AS rentals, coalesce(p.payments, 0) AS payments, p.paid
FROM r FULL OUTER JOIN p ON r.staff_id = p.staff_id AND r.month = p.month
"""


def stray_payments(payment: DataFrame, rental: DataFrame) -> DataFrame:
    """Payments that name no rental, or one that doesn't exist; each once. Those without a rental id
    stay out of the join, where they would all meet in one task."""
    once = distinct_payments(payment)
    named = unmatched(once.where("rental_id is not null"), rental, "rental_id")
    return named.unionByName(once.where("rental_id is null"))


def payment_matches(payment: DataFrame, rental: DataFrame) -> DataFrame:
    """Per payment without a valid rental, the customer's latest unpaid rental up to its date, or
    nulls where there is none.

    Unpaid rentals and stray payments of a customer are laid on one time line, in which the latest
    rental so far is a running maximum. It runs over the days first and then inside each day, so
    the time line of a customer with very many rentals is spread over tasks."""
    stray = stray_payments(payment, rental)
    unpaid = unmatched(rental, payment, "rental_id", distinct_keys=True)
    events = unpaid.select(
        "customer_id",
        F.col("rental_date").alias("at"),
        F.struct("rental_date", "rental_id").alias("rental"),
        F.lit(None).cast("struct<payment_id:bigint,amount:decimal(12,2)>").alias("payment"),
    ).unionByName(
        stray.select(
            "customer_id",
            F.col("payment_date").alias("at"),
            F.lit(None).cast("struct<rental_date:timestamp,rental_id:bigint>").alias("rental"),
            F.struct("payment_id", "amount").alias("payment"),
        )
    )
    # Few of all rows are left, and two branches read them.
    events = events.withColumn("day", utc_date("at")).checkpoint()
    days = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        events.groupBy("customer_id", "day")
        .agg(F.max("rental").alias("latest"))
        .select("customer_id", "day", F.max("latest").over(days).alias("earlier"))
    )
    so_far = Window.partitionBy("customer_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        events.withColumn("same_day", F.max("rental").over(so_far))
        .where("payment is not null")
        .join(earlier, ["customer_id", "day"])
        .withColumn("proposed", F.coalesce("same_day", "earlier"))
        .select(
            "payment.payment_id",
            "customer_id",
            F.col("at").alias("payment_date"),
            "payment.amount",
            F.col("proposed.rental_id").alias("proposed_rental_id"),
            "proposed.rental_date",
        )
    )


PAYMENT_MATCHES_SQL = """
WITH stray AS (
  SELECT DISTINCT ON (payment_id) payment_id, customer_id, payment_date, amount FROM payment p
  WHERE NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
), unpaid AS (
  SELECT * FROM rental r WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = r.rental_id)
)
SELECT DISTINCT ON (s.payment_id) s.payment_id, s.customer_id, s.payment_date, s.amount, u.rental_id AS proposed_rental_id, u.rental_date
FROM stray s LEFT JOIN unpaid u ON u.customer_id = s.customer_id AND u.rental_date <= s.payment_date
ORDER BY s.payment_id, u.rental_date DESC, u.rental_id DESC
"""
