"""Days and months are UTC whatever the session time zone is."""

from __future__ import annotations

import os

import pytest

from rentlake import jobs
from tests.compare import rows_of_spark
from tests.conftest import data_root


@pytest.mark.parametrize(
    "name", ["daily_rentals", "monthly_revenue", "approx_distinct_customers_per_month", "late_payments", "rental_csv_load"]
)
def test_reports_ignore_the_session_time_zone(spark, name):
    data = os.path.join(data_root(), "sf0.01")
    utc = sorted(rows_of_spark(getattr(jobs, name)(spark, data)), key=str)
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        far_east = sorted(rows_of_spark(getattr(jobs, name)(spark, data)), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert far_east == utc
