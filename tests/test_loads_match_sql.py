"""Each load stores exactly what its plain-SQL statement selects from the same tables."""

from __future__ import annotations

import os

import pytest

from rentlake import jobs
from rentlake.plans import customers, facts, ingestion, sales
from tests.compare import duck, rows_of_spark, rows_of_sql, same_rows
from tests.conftest import data_root

CASES = [
    ("validate_requests", ingestion.VALIDATE_REQUESTS_SQL),
    ("backfill_missing_dates", ingestion.BACKFILL_MISSING_DATES_SQL),
    ("feed_day_coverage", ingestion.FEED_DAY_COVERAGE_SQL),
    ("sales_csv_load", ingestion.SALES_CSV_LOAD_SQL),
    ("reload_after_failure", ingestion.RELOAD_AFTER_FAILURE_SQL),
    ("read_sales_partitions", ingestion.READ_SALES_PARTITIONS_SQL),
    ("sales_avro_load", ingestion.SALES_AVRO_LOAD_SQL),
    ("rental_csv_load", ingestion.RENTAL_CSV_LOAD_SQL),
    ("customer_history", customers.CUSTOMER_HISTORY_SQL),
    ("rental_facts", facts.RENTAL_FACTS_SQL),
    ("payment_dedup", ingestion.PAYMENT_DEDUP_SQL),
    ("conform_records", sales.CONFORM_RECORDS_SQL),
    ("stream_sales_records", ingestion.SALES_AVRO_LOAD_SQL),
    ("stream_daily_sales_totals", sales.DAILY_SALES_TOTALS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_load_matches_sql(spark, name, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    got = rows_of_spark(getattr(jobs, name)(spark, data_dir))
    want = rows_of_sql(duck(data_dir), sql)
    assert len(got) == len(want)
    assert same_rows(got, want, ordered=False), (sorted(set(got) - set(want))[:3], sorted(set(want) - set(got))[:3])
