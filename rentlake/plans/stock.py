"""What to stock and what to recommend: copies out at once, demand ahead, and films rented by the same people."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions import utc_date, utc_month

# --- copies out at once ------------------------------------------------------------------


def times_out(rental: DataFrame) -> DataFrame:
    """When each copy was out: ``inventory_id, since, until`` (null: for good), overlapping and
    touching rentals of one copy joined. A return at or before the start means it was never out."""
    out = rental.where("inventory_id is not null and (return_date is null or return_date > rental_date)").select(
        "inventory_id", F.col("rental_date").alias("since"), F.col("return_date").alias("until")
    )
    in_time = Window.partitionBy("inventory_id").orderBy("since", F.col("until").asc_nulls_last())
    earlier = in_time.rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max("until").over(earlier)
    stays_out = F.max(F.col("until").isNull()).over(earlier)
    opens = F.when(F.coalesce(stays_out, F.lit(False)), 0).when(latest >= F.col("since"), 0).otherwise(1)
    return (
        out.withColumn("opens", opens)
        .withColumn("time", F.sum("opens").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("inventory_id", "time")
        .agg(
            F.min("since").alias("since"),
            F.when(~F.max(F.col("until").isNull()), F.max("until")).alias("until"),
        )
        .select("inventory_id", "since", "until")
    )


def film_stock_peaks(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per film and store: its copies, the most that were out at one moment, and the first such
    moment.

    Every start counts one and every end takes one away; the running sum over time is the number
    out. It runs over the months first and then inside each month, so the events of a film with
    very many copies are spread over tasks."""
    copies = inventory.where("film_id is not null").select("inventory_id", "film_id", "store_id")
    title = ["film_id", "store_id"]
    stock = copies.groupBy(*title).agg(F.count(F.lit(1)).alias("copies"))
    events = (
        times_out(rental)
        .join(copies, "inventory_id")
        .select(*title, F.inline(F.array(
            F.struct(F.col("since").alias("at"), F.lit(1).alias("change")),
            F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")),
        )))
        .where("at is not null")
        .groupBy(*title, "at")
        .agg(F.sum("change").alias("change"))
        .withColumn("month", utc_month("at"))
    )
    by_month = Window.partitionBy(*title).orderBy("month")
    before = (
        events.groupBy(*title, "month")
        .agg(F.sum("change").alias("in_month"))
        .select(*title, "month", (F.sum("in_month").over(by_month) - F.col("in_month")).alias("before"))
    )
    inside = Window.partitionBy(*title, "month").orderBy("at")
    out = (
        events.withColumn("since_start", F.sum("change").over(inside))
        .join(before, [*title, "month"])
        .select(*title, "at", (F.col("before") + F.col("since_start")).alias("out"))
    )
    peak = F.min(F.struct((-F.col("out")).alias("less"), "at")).alias("peak")
    peaks = out.where("out > 0").groupBy(*title).agg(peak)
    return stock.join(peaks, title, "left").select(
        *title, "copies", F.coalesce(-F.col("peak.less"), F.lit(0)).cast("bigint").alias("peak_out"), F.col("peak.at").alias("peak_at")
    )


# --- films rented by the same people -------------------------------------------------------

#: Films of one customer that travel in one row.
FILMS_AT_ONCE = 200
#: Pairs of films that one task counts, as long as no film alone has more.
PAIRS_AT_ONCE = 4_000_000


def films_also_rented(rental: DataFrame, inventory: DataFrame, k: int = 5) -> DataFrame:
    """Per film, the ``k`` films whose renters overlap most with its own: shared customers divided by
    the customers of either. Only films with two or more shared customers count.

    Such a pair has a customer besides the one who rented the most films, so that one's films
    need no pairing, however many they are: they only add one to pairs that others make.

    The films are dealt into blocks. A block gets the whole film list of every customer who rented one
    of its films, makes the pairs, counts them and ranks them. So lists are shuffled, once for
    a block, and never the pairs, whose number grows with the square of a list."""
    rented = (
        rental.where("inventory_id is not null")
        .select("customer_id", "inventory_id")
        .distinct()
        .join(inventory.where("film_id is not null").select("inventory_id", "film_id"), "inventory_id")
        .select("customer_id", "film_id")
        .distinct()
        .checkpoint()
    )
    per_customer = rented.groupBy("customer_id").agg(F.count(F.lit(1)).alias("films")).checkpoint()
    busiest = per_customer.orderBy(F.desc("films"), "customer_id").limit(1)
    of_busiest = rented.join(busiest.select("customer_id"), "customer_id", "left_semi").select("film_id", F.lit(1).alias("busiest"))
    films = (
        rented.groupBy("film_id")
        .agg(F.count(F.lit(1)).alias("renters"))
        .join(of_busiest, "film_id", "left")
        .select("film_id", "renters", F.coalesce("busiest", F.lit(0)).alias("busiest"))
    )
    others = per_customer.join(busiest, "customer_id", "left_anti")
    pairs = others.agg(F.sum(F.col("films").cast("double") * F.col("films"))).first()[0] or 0
    blocks = int(pairs // PAIRS_AT_ONCE) + 1

    part = F.pmod(F.xxhash64("film_id"), F.ceil(F.col("films") / FILMS_AT_ONCE))
    block = F.pmod(F.xxhash64("film_id", F.lit("block")), F.lit(blocks)).cast("int")
    listed = rented.join(others, "customer_id").join(films, "film_id").select(
        "customer_id", part.alias("part"), block.alias("block"), F.struct("film_id", "renters", "busiest").alias("film")
    )
    one = listed.groupBy("customer_id", "block").agg(F.collect_list("film").alias("one"))
    two = listed.groupBy("customer_id", "part").agg(F.collect_list("film").alias("two"))
    # Arrays of numbers take a third of the room that an array of structs does.
    lists = one.join(two, "customer_id").select("block", "one", *[F.col(f"two.{c}").alias(c) for c in films.columns])
    shared = F.col("met") + F.col("by_busiest")
    counted = (
        lists.repartitionById(blocks, "block")
        .select("block", F.explode("one").alias("a"), *films.columns)
        .select("block", "a", F.explode(F.arrays_zip(*films.columns)).alias("b"))
        .where("a.film_id <> b.film_id")
        .select(
            "block", F.col("a.film_id").alias("film_id"), F.col("b.film_id").alias("other_film_id"),
            (F.col("a.renters") + F.col("b.renters")).alias("renters"), (F.col("a.busiest") * F.col("b.busiest")).alias("busiest"),
        )
        .groupBy("block", "film_id", "other_film_id")
        .agg(F.count(F.lit(1)).alias("met"), F.max("renters").alias("renters"), F.max("busiest").alias("by_busiest"))
        .withColumn("shared", shared)
        .where("shared >= 2")
        .withColumn("similarity", F.col("shared") / (F.col("renters") - F.col("shared")))
    )
    nearest = Window.partitionBy("film_id", "block").orderBy(F.desc("similarity"), "other_film_id")
    return counted.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "film_id", "rank", "other_film_id", "shared", "similarity"
    )


# --- demand ahead --------------------------------------------------------------------------

#: Weeks that a forecast looks back on at most.
WEEKS_BACK = 26


def rental_forecast(rental: DataFrame, inventory: DataFrame, first_day: str) -> DataFrame:
    """Per film and store, the rentals to expect in the seven days from ``first_day`` on: the weekly
    mean of the last half year, or of the time since the first rental if that is shorter.

    A film goes out a few times a week at most in most stores, so one week says little about the next,
    and a long mean misses by far less. Only rentals before ``first_day`` (UTC) are read."""
    start = F.to_date(F.lit(first_day))
    per_day = (
        rental.where(F.col("rental_date") < F.lit(dt.datetime.fromisoformat(first_day).replace(tzinfo=dt.timezone.utc)))
        .select("inventory_id", F.datediff(start, utc_date("rental_date")).alias("days_ago"))
        .where(F.col("days_ago") <= 7 * WEEKS_BACK)
    )
    days = per_day.agg(F.max("days_ago")).scalar()
    copies = inventory.where("film_id is not null").select("inventory_id", "film_id", "store_id")
    per_copy = per_day.where("inventory_id is not null").groupBy("inventory_id").agg(F.count(F.lit(1)).alias("rentals"))
    weeks = F.greatest(days, F.lit(7)) / 7  # greatest skips the null of an empty history
    return (
        copies.join(per_copy, "inventory_id", "left")
        .groupBy("film_id", "store_id")
        .agg(F.coalesce(F.sum("rentals"), F.lit(0)).alias("rentals"))
        .select("film_id", "store_id", (F.col("rentals") / weeks).alias("forecast"))
    )


# --- the same results in plain SQL ---------------------------------------------------------

FILM_STOCK_PEAKS_SQL = """
WITH copies AS (SELECT inventory_id, film_id, store_id FROM inventory WHERE film_id IS NOT NULL),
spans AS (
  SELECT c.film_id, c.store_id, c.inventory_id, r.rental_date AS since, coalesce(r.return_date, TIMESTAMP '9999-01-01') AS until
  FROM rental r JOIN copies c ON c.inventory_id = r.inventory_id
  WHERE r.return_date IS NULL OR r.return_date > r.rental_date
), moments AS (SELECT DISTINCT film_id, store_id, since AS moment FROM spans),
counted AS (
  SELECT m.film_id, m.store_id, m.moment, count(DISTINCT s.inventory_id) AS n
  FROM moments m JOIN spans s ON s.film_id = m.film_id AND s.store_id = m.store_id AND s.since <= m.moment AND s.until > m.moment
  GROUP BY 1, 2, 3
), peaks AS (SELECT DISTINCT ON (film_id, store_id) film_id, store_id, n, moment FROM counted ORDER BY film_id, store_id, n DESC, moment)
SELECT c.film_id, c.store_id, count(*) AS copies, coalesce(max(p.n), 0) AS peak_out, max(p.moment) AS peak_at
FROM copies c LEFT JOIN peaks p ON p.film_id = c.film_id AND p.store_id = c.store_id GROUP BY 1, 2
"""

FILMS_ALSO_RENTED_SQL = """
WITH rented AS (
  SELECT DISTINCT r.customer_id, i.film_id FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id WHERE i.film_id IS NOT NULL
), renters AS (SELECT film_id, count(*) AS n FROM rented GROUP BY 1),
pairs AS (
  SELECT a.film_id, b.film_id AS other_film_id, count(*) AS shared
  FROM rented a JOIN rented b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id GROUP BY 1, 2 HAVING count(*) >= 2
), ranked AS (
  SELECT p.film_id, p.other_film_id, p.shared, p.shared / CAST(x.n + y.n - p.shared AS DOUBLE) AS similarity
  FROM pairs p JOIN renters x ON x.film_id = p.film_id JOIN renters y ON y.film_id = p.other_film_id
)
SELECT film_id, CAST(rank AS INTEGER) AS rank, other_film_id, shared, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY similarity DESC, other_film_id) AS rank FROM ranked
) WHERE rank <= 5
"""
