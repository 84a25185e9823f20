"""The restartable CSV load: interrupted, crashed between a write and its ledger entry,
or run twice, it ends with exactly the rows of one clean load."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from rentlake.plans import ingestion
from rentlake.sinks import read_sales_csv, write_sales_csv
from rentlake.sources import Tables
from tests.compare import rows_of_spark, same_rows
from tests.conftest import data_root


def test_interrupted_crashed_and_repeated_runs_end_in_one_clean_state(spark):
    api_pages = Tables(spark, os.path.join(data_root(), "sf0.01")).api_pages
    clean = os.path.join(tempfile.mkdtemp(prefix="clean-"), "sales")
    ingestion.load_sales_csv(api_pages, clean)
    want = rows_of_spark(read_sales_csv(spark, clean))

    out = os.path.join(tempfile.mkdtemp(prefix="resume-"), "sales")
    assert ingestion.load_sales_csv_resumable(spark, api_pages, out, stop_after_batches=1, dates_per_batch=3) == 1
    ledger = spark.read.parquet(os.path.join(out, "_loaded_days"))
    assert ledger.select("request_date").distinct().count() == 3

    # A crash after writing some days but before recording them: those days are stored
    # yet missing from the ledger, so the restart must replace them, not add to them.
    _, rows = ingestion.csv_records(api_pages)
    write_sales_csv(rows.where(F.col("request_date").isin("2024-01-05", "2024-01-06")), out)

    ingestion.load_sales_csv_resumable(spark, api_pages, out, dates_per_batch=3)
    assert ingestion.load_sales_csv_resumable(spark, api_pages, out, dates_per_batch=3) == 0
    assert same_rows(rows_of_spark(read_sales_csv(spark, out)), want, ordered=False)
