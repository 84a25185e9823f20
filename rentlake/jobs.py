"""Every report and load, bound to a folder of tables and runnable by name.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds one
``<table>.parquet`` per table, and returns a DataFrame. Reports are lazy; loads and
streams write below the session's shared folder (see ``rentlake.session``) and return
what they stored, read back.

Run one from the command line::

    python -m rentlake.jobs films_per_category /data/rental --show 20
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.plans import activity, catalog, customers, documents, facts, ingestion, payments, profile, quarantine, sales, stock, warehouse
from rentlake.session import new_work_dir
from rentlake.sinks import read_purchases_avro, read_sales_csv
from rentlake.sources.tables import read_csv_table, write_csv_table
from rentlake.sources import Tables

# --- catalogue -----------------------------------------------------------------------


def films_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog.films_per_category(t.film, t.film_category, t.category)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog.preview_rows(t.film, t.film_category, t.category)


def films_per_category_with_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog.films_per_category_with_empty(t.film, t.film_category, t.category)


def films_without_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog.films_without_category(t.film, t.film_category, t.category)


def films_not_in_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog.films_not_in_inventory(t.film, t.inventory)


def films_in_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog.films_in_inventory(t.film, t.inventory)


def film_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.film_copies(Tables(spark, data_dir).inventory)


def top_actors_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog.top_actors_in_category(t.film, t.film_actor, t.actor, t.film_category, t.category)


def top_actors_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog.top_actors_per_category(t.film, t.film_actor, t.actor, t.film_category, t.category)


def actor_film_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog.actor_film_counts(t.actor, t.film_actor, t.film)


def actor_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.actor_namesakes(Tables(spark, data_dir).actor)


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.duplicate_titles(Tables(spark, data_dir).film)


def orphan_bridge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog.orphan_bridge_rows(t.film_actor, t.film_category, t.film, t.actor, t.category)


# --- rental activity -----------------------------------------------------------------


def top_actors_by_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.top_actors_by_rentals(t.rental, t.inventory, t.film_actor, t.actor)


def top_actors_by_rentals_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.top_actors_by_rentals_by_id(t.rental, t.inventory, t.film_actor, t.actor)


def category_rental_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.category_rental_counts(t.rental, t.inventory, t.film_category, t.category)


def rental_duration_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.rental_duration_by_category(t.rental, t.inventory, t.film_category, t.category)


def film_rental_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.film_rental_counts(t.rental, t.inventory, t.film)


def films_never_rented(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.films_never_rented(t.film, t.inventory, t.rental)


def daily_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_rentals(Tables(spark, data_dir).rental)


def open_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.open_rentals(Tables(spark, data_dir).rental)


def unrented_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.unrented_inventory(t.inventory, t.rental)


def customer_first_rental_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.customer_first_rental_cohorts(Tables(spark, data_dir).rental)


def approx_distinct_customers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_distinct_customers_per_month(Tables(spark, data_dir).rental)


# --- payments ------------------------------------------------------------------------


def top_category_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return payments.top_category_by_revenue(t.payment, t.rental, t.inventory, t.film_category, t.category)


def category_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return payments.category_revenue_ranking(t.payment, t.rental, t.inventory, t.film_category, t.category)


def top_films_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return payments.top_films_by_revenue(t.payment, t.rental, t.inventory, t.film)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.monthly_revenue(Tables(spark, data_dir).payment)


def customer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.customer_spend_ranking(Tables(spark, data_dir).payment)


def store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return payments.store_revenue(t.payment, t.rental, t.inventory)


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return payments.orphan_payments(t.payment, t.rental)


def rentals_without_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return payments.rentals_without_payment(t.rental, t.payment)


def duplicate_payment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.duplicate_payment_rows(Tables(spark, data_dir).payment)


def split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.split_payments(Tables(spark, data_dir).payment)


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.approx_payment_quantiles(Tables(spark, data_dir).payment)


def store_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return payments.store_monthly_revenue(t.payment, t.rental, t.inventory)


def staff_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return payments.staff_activity(t.rental, t.payment)


def late_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return payments.late_payments(t.payment, t.rental)


def payment_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return payments.payment_matches(t.payment, t.rental)


# --- sales API responses -------------------------------------------------------------


def classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.classify_pages(Tables(spark, data_dir).api_pages)


def page_retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.page_retry_summary(Tables(spark, data_dir).api_pages)


def run_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.run_outcome(Tables(spark, data_dir).api_pages)


def latest_run_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.latest_run_per_day(Tables(spark, data_dir).api_pages)


def decode_json_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.decode_json_pages(Tables(spark, data_dir).api_pages)


def daily_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_sales_totals(Tables(spark, data_dir).api_pages)


def sales_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_per_product(Tables(spark, data_dir).api_pages)


def top_clients_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_clients_by_spend(Tables(spark, data_dir).api_pages)


def feed_page_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.feed_page_latency(Tables(spark, data_dir).api_pages)


def client_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.client_name_variants(Tables(spark, data_dir).api_pages)


def records_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.records_date_mismatch(Tables(spark, data_dir).api_pages)


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.repeated_records(Tables(spark, data_dir).api_pages)


def reload_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.reload_differences(Tables(spark, data_dir).api_pages)


def approx_distinct_clients_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.approx_distinct_clients_per_day(Tables(spark, data_dir).api_pages)


# --- customers and stock -------------------------------------------------------------


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customers.revenue_by_country(t.payment, t.rental_customer, t.address, t.city, t.country)


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customers.customer_profiles(
        t.rental_customer, t.address, t.city, t.country, t.rental, t.payment, t.inventory, t.film_category, t.category
    )


def customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customers.customer_scores(t.rental, t.payment)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer states in two batches that are mixed in time, as late ones arrive, then
    the first batch again, and return the stored history."""
    changes = Tables(spark, data_dir).customer_changes
    table = f"{new_work_dir(spark, 'customer_history')}/history"
    late = F.xxhash64("customer_id", "last_update") % 2 == 0
    for batch in (changes.where(~late), changes.where(late), changes.where(~late)):
        history = customers.load_customer_history(spark, batch, table)
    return history


def film_stock_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stock.film_stock_peaks(t.inventory, t.rental)


def rental_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stock.rental_forecast(t.rental, t.inventory, FORECAST_WEEK)


def films_also_rented(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stock.films_also_rented(t.rental, t.inventory)


def rental_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide rental table, load one of its months again, and return what is stored."""
    t = Tables(spark, data_dir)
    table = f"{new_work_dir(spark, 'rental_facts')}/facts"
    wide = facts.rental_facts(t.rental, t.inventory, t.film, t.film_category, t.category, t.payment)
    facts.load_rental_facts(spark, wide, table)
    return facts.load_rental_facts(spark, wide, table, months=[RELOADED_MONTH])


def film_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every film as a JSON document and return what is stored."""
    t = Tables(spark, data_dir)
    texts = documents.film_documents(t.film, t.film_category, t.category, t.film_actor, t.actor, t.inventory)
    return documents.write_film_documents(spark, texts, f"{new_work_dir(spark, 'film_documents')}/documents")


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profile.extract_profile({name: t.as_delivered(name) for name in RENTAL_EXTRACTS})


# --- loads ---------------------------------------------------------------------------

# The tables that the shop's database exports.
RENTAL_EXTRACTS = [
    "film", "actor", "film_actor", "film_category", "category", "inventory",
    "rental", "payment", "rental_customer", "address", "city", "country",
]
# First day of the week that ``rental_forecast`` looks ahead to.
FORECAST_WEEK = "2024-06-24"
# The month that ``rental_facts`` loads again.
RELOADED_MONTH = "2024-03"

# Request days read back by ``read_sales_partitions``.
READ_BACK_START, READ_BACK_END = "2024-01-10", "2024-01-11"
# The period whose unloaded feed-days ``backfill_missing_dates`` lists.
BACKFILL_START, BACKFILL_END = "2024-01-01", "2024-01-30"


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingestion.validate_requests(Tables(spark, data_dir).load_requests)


def conform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every decoded record to the purchase schema; rejects also go to a quarantine table
    below the shared folder. ``ingestion.quarantine_rejects`` writes them to a table of the
    caller's choice."""
    api_pages = Tables(spark, data_dir).api_pages
    ingestion.quarantine_rejects(api_pages, f"{new_work_dir(spark, 'conform_records')}/quarantine")
    return sales.conform_records(api_pages)


def quarantine_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rejects of the first half of all runs, then those of all runs, whose newer ones
    replace their days; return the backlog."""
    api_pages = Tables(spark, data_dir).api_pages
    table = f"{new_work_dir(spark, 'quarantine_backlog')}/backlog"
    half = api_pages.agg(F.percentile_approx("run_id", 0.5)).first()[0]
    quarantine.load_quarantine(spark, api_pages.where(F.col("run_id") <= half), table)
    return quarantine.load_quarantine(spark, api_pages, table)


def sales_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first half of all runs into a warehouse, then all runs, whose newer ones replace
    their days; return the facts."""
    api_pages = Tables(spark, data_dir).api_pages
    folder = f"{new_work_dir(spark, 'sales_facts')}/warehouse"
    half = api_pages.agg(F.percentile_approx("run_id", 0.5)).first()[0]
    warehouse.load_sales_facts(spark, api_pages.where(F.col("run_id") <= half), folder)
    return warehouse.load_sales_facts(spark, api_pages, folder)


def raw_page_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land raw pages below a fresh folder and return the stored manifest."""
    t = Tables(spark, data_dir)
    base = new_work_dir(spark, "raw_page_landing")
    manifest = ingestion.land_raw_pages(spark, t.load_requests, t.api_pages, base)
    manifest.write.mode("overwrite").parquet(f"{base}/_manifest")
    return spark.read.parquet(f"{base}/_manifest")


def sales_avro_load(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "sales_avro_load")
    ingestion.load_sales_avro(Tables(spark, data_dir).api_pages, out)
    return read_purchases_avro(spark, out)


def sales_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "sales_csv_load")
    ingestion.load_sales_csv(Tables(spark, data_dir).api_pages, out)
    return read_sales_csv(spark, out)


def read_sales_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "read_sales_partitions")
    ingestion.load_sales_csv(Tables(spark, data_dir).api_pages, out)
    return ingestion.read_sales_days(spark, out, READ_BACK_START, READ_BACK_END)


def reload_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restartable CSV load as an interrupted run (stopped after its first batch
    of dates), then restart it, then run it once more; return what is stored."""
    api_pages = Tables(spark, data_dir).api_pages
    out = new_work_dir(spark, "reload_after_failure")
    ingestion.load_sales_csv_resumable(spark, api_pages, out, stop_after_batches=1)
    ingestion.load_sales_csv_resumable(spark, api_pages, out)
    ingestion.load_sales_csv_resumable(spark, api_pages, out)
    return read_sales_csv(spark, out)


def backfill_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ingestion.missing_days(t.load_requests, t.api_pages, BACKFILL_START, BACKFILL_END)


def feed_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ingestion.feed_day_coverage(t.load_requests, t.api_pages, BACKFILL_START, BACKFILL_END)


def rental_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``actor`` as CSV and load it back under its declared schema."""
    from rentlake.schemas import ACTOR

    path = f"{new_work_dir(spark, 'rental_csv_load')}/actor"
    write_csv_table(Tables(spark, data_dir).actor.select(*ACTOR.fieldNames()), path)
    return read_csv_table(spark, path, ACTOR)


def payment_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the payment extract into a clean table twice; the second run adds nothing."""
    payment = Tables(spark, data_dir).payment
    target = f"{new_work_dir(spark, 'payment_dedup')}/payment"
    ingestion.dedupe_payments_into(spark, payment, target)
    return ingestion.dedupe_payments_into(spark, payment, target)


# --- streams -------------------------------------------------------------------------


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``payment`` into per-category revenue until all files are processed."""
    from rentlake.streaming import category_revenue as cr

    t = Tables(spark, data_dir)
    work = new_work_dir(spark, "stream_category_revenue")
    cr.store_rental_categories(cr.rental_categories(t.rental, t.inventory, t.film_category, t.category), f"{work}/rental_categories")
    query = cr.start_category_revenue(t.stream("payment"), f"{work}/rental_categories", f"{work}/totals", f"{work}/_checkpoint")
    query.awaitTermination()
    return cr.read_category_revenue(spark, f"{work}/totals")


def stream_sales_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``api_pages`` into stored purchases until all files are processed."""
    from rentlake.streaming import sales_feed

    work = new_work_dir(spark, "stream_sales_records")
    sales_feed.start_sales_feed(Tables(spark, data_dir).stream("api_pages"), work, records=True, totals=False).awaitTermination()
    return sales_feed.read_records(spark, work)


def stream_daily_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``api_pages`` into per feed-day totals until all files are processed."""
    from rentlake.streaming import sales_feed

    work = new_work_dir(spark, "stream_daily_sales_totals")
    sales_feed.start_sales_feed(Tables(spark, data_dir).stream("api_pages"), work, records=False, totals=True).awaitTermination()
    return sales_feed.read_daily_totals(spark, work)


# --- command line --------------------------------------------------------------------


def names() -> list[str]:
    """Every report and load runnable by name."""
    return sorted(
        n for n, f in globals().items() if callable(f) and not n.startswith("_") and n not in ("main", "names")
        and getattr(f, "__module__", None) == __name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run one rentlake report or load by name.")
    parser.add_argument("name", help="report or load name, e.g. films_per_category, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet to this new folder instead of printing")
    parser.add_argument("--checkpoint-dir", help="shared folder for loads, streams and checkpoints")
    args = parser.parse_args(argv)
    if args.name == "list":
        print("\n".join(names()))
        return 0
    if args.name not in names():
        parser.error(f"unknown report {args.name!r}; 'list' shows them all")
    if not args.data_dir:
        parser.error("data_dir is required")
    job = globals()[args.name]
    from rentlake.session import build_session

    spark = build_session(conf={"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None)
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
