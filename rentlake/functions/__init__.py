"""Column expressions shared by the reports. All are built-in Spark functions, so they
run inside whole-stage code generation."""
from rentlake.functions.timeparts import date_parts, hours_between, micros_between, utc_date, utc_month

__all__ = ["date_parts", "hours_between", "micros_between", "utc_date", "utc_month"]
