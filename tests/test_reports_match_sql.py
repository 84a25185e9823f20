"""Each report equals its plain-SQL statement, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from rentlake import jobs
from rentlake.plans import activity, catalog, customers, payments, sales, stock
from tests.compare import duck, rows_of_spark, rows_of_sql, same_rows

# (report, SQL, whether row order is part of the result)
CASES = [
    ("films_per_category", catalog.FILMS_PER_CATEGORY_SQL, True),
    ("preview_rows", catalog.PREVIEW_ROWS_SQL, True),
    ("films_per_category_with_empty", catalog.FILMS_PER_CATEGORY_WITH_EMPTY_SQL, False),
    ("films_without_category", catalog.FILMS_WITHOUT_CATEGORY_SQL, False),
    ("films_not_in_inventory", catalog.FILMS_NOT_IN_INVENTORY_SQL, False),
    ("films_in_inventory", catalog.FILMS_IN_INVENTORY_SQL, False),
    ("film_copies", catalog.FILM_COPIES_SQL, False),
    ("top_actors_per_category", catalog.TOP_ACTORS_PER_CATEGORY_SQL, False),
    ("actor_film_counts", catalog.ACTOR_FILM_COUNTS_SQL, False),
    ("actor_namesakes", catalog.ACTOR_NAMESAKES_SQL, False),
    ("duplicate_titles", catalog.DUPLICATE_TITLES_SQL, False),
    ("orphan_bridge_rows", catalog.ORPHAN_BRIDGE_ROWS_SQL, False),
    ("category_rental_counts", activity.CATEGORY_RENTAL_COUNTS_SQL, True),
    ("rental_duration_by_category", activity.RENTAL_DURATION_BY_CATEGORY_SQL, False),
    ("film_rental_counts", activity.FILM_RENTAL_COUNTS_SQL, False),
    ("films_never_rented", activity.FILMS_NEVER_RENTED_SQL, False),
    ("daily_rentals", activity.DAILY_RENTALS_SQL, False),
    ("open_rentals", activity.OPEN_RENTALS_SQL, False),
    ("unrented_inventory", activity.UNRENTED_INVENTORY_SQL, False),
    ("customer_first_rental_cohorts", activity.CUSTOMER_FIRST_RENTAL_COHORTS_SQL, False),
    ("top_films_by_revenue", payments.TOP_FILMS_BY_REVENUE_SQL, True),
    ("monthly_revenue", payments.MONTHLY_REVENUE_SQL, False),
    ("customer_spend_ranking", payments.CUSTOMER_SPEND_RANKING_SQL, True),
    ("store_revenue", payments.STORE_REVENUE_SQL, False),
    ("orphan_payments", payments.ORPHAN_PAYMENTS_SQL, False),
    ("rentals_without_payment", payments.RENTALS_WITHOUT_PAYMENT_SQL, False),
    ("duplicate_payment_rows", payments.DUPLICATE_PAYMENT_ROWS_SQL, False),
    ("split_payments", payments.SPLIT_PAYMENTS_SQL, False),
    ("late_payments", payments.LATE_PAYMENTS_SQL, False),
    ("store_monthly_revenue", payments.STORE_MONTHLY_REVENUE_SQL, False),
    ("staff_activity", payments.STAFF_ACTIVITY_SQL, False),
    ("revenue_by_country", customers.REVENUE_BY_COUNTRY_SQL, False),
    ("customer_profiles", customers.CUSTOMER_PROFILES_SQL, False),
    ("customer_scores", customers.CUSTOMER_SCORES_SQL, False),
    ("payment_matches", payments.PAYMENT_MATCHES_SQL, False),
    ("film_stock_peaks", stock.FILM_STOCK_PEAKS_SQL, False),
    ("films_also_rented", stock.FILMS_ALSO_RENTED_SQL, False),
    ("feed_page_latency", sales.FEED_PAGE_LATENCY_SQL, False),
    ("classify_pages", sales.CLASSIFY_PAGES_SQL, False),
    ("page_retry_summary", sales.PAGE_RETRY_SUMMARY_SQL, False),
    ("run_outcome", sales.RUN_OUTCOME_SQL, False),
    ("latest_run_per_day", sales.LATEST_RUN_PER_DAY_SQL, False),
    ("decode_json_pages", sales.DECODE_JSON_PAGES_SQL, False),
    ("daily_sales_totals", sales.DAILY_SALES_TOTALS_SQL, False),
    ("sales_per_product", sales.SALES_PER_PRODUCT_SQL, False),
    ("top_clients_by_spend", sales.TOP_CLIENTS_BY_SPEND_SQL, True),
    ("records_date_mismatch", sales.RECORDS_DATE_MISMATCH_SQL, False),
    ("repeated_records", sales.REPEATED_RECORDS_SQL, False),
    ("reload_differences", sales.RELOAD_DIFFERENCES_SQL, False),
    ("client_name_variants", sales.CLIENT_NAME_VARIANTS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, name, sql, ordered, folder):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    got = rows_of_spark(getattr(jobs, name)(spark, data_dir))
    want = rows_of_sql(duck(data_dir), sql)
    assert len(got) == len(want)
    assert same_rows(got, want, ordered), (got[:5], want[:5])
