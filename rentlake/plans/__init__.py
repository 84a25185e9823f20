"""Reports and loads as functions from DataFrames to DataFrames.

- ``catalog``: films, categories, casts and their bridges.
- ``activity``: rentals per film, actor, category and day.
- ``payments``: revenue and payment reconciliation.
- ``sales``: the paged sales API's responses: pages, runs and records.
- ``customers``, ``stock``, ``facts``: customers over time, copies and demand, the wide rental table.
- ``profile``, ``documents``: a check of deliveries, and films as JSON for a search index.
- ``quarantine``, ``warehouse``: sales records that wait for repair, and those stored as facts.
- ``ingestion``: request validation and the raw, Avro and CSV loads.
"""
