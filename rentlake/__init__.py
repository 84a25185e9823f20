"""rentlake: film-rental analytics and sales-feed ingestion on Apache Spark.

The library is a set of functions from DataFrames to DataFrames (``rentlake.plans``),
small reusable column expressions (``rentlake.functions``) and operators
(``rentlake.operators``), readers and writers (``rentlake.sources``, ``rentlake.sinks``),
and Structured Streaming jobs (``rentlake.streaming``). ``rentlake.jobs`` binds every
report to a folder of Parquet tables so that it can be run by name.
"""

__version__ = "0.1.0"
