"""Structured Streaming jobs: category revenue from a payment stream, and stored sales
records and daily totals from a stream of API responses."""
