"""Partitioned table writers and readers for the sales loads.

Both loads replace only the partitions they write (dynamic partition overwrite), so
reloading one day never touches another. Rows are rebalanced on the partition columns
before writing, so each day lands in few files; adaptive execution splits a large day
over several tasks instead of one. Readers declare every column, partition
columns included, so that ``month=01`` stays the text ``01`` and no inference pass runs.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession

from rentlake.sources.tables import CSV_OPTIONS, CSV_READ_OPTIONS, matching_paths

# The Avro record every stored sale must fit: four required fields.
PURCHASE_AVRO_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "Purchase",
        "fields": [
            {"name": "client", "type": "string"},
            {"name": "purchase_date", "type": "string"},
            {"name": "product", "type": "string"},
            {"name": "price", "type": "int"},
        ],
    }
)

# Spark's Avro data source, addressed by class so that it also works where the short
# name "avro" is not registered.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

AVRO_READ_SCHEMA = "client string, purchase_date string, product string, price int, feed string, request_date string"
CSV_READ_SCHEMA = (
    "client string, purchase_date string, product string, price bigint, "
    "feed string, year string, month string, day string"
)


def write_purchases_avro(records: DataFrame, path: str) -> None:
    """Write (feed, request_date, client, purchase_date, product, price) as Avro under
    ``feed=/request_date=``, replacing only the feed-days present in ``records``.
    A null field or a price beyond 32 bits fails the write."""
    (
        records.select("feed", "request_date", "client", "purchase_date", "product", "price")
        .hint("rebalance", "feed", "request_date")
        .write.format(AVRO_FORMAT)
        .option("avroSchema", PURCHASE_AVRO_SCHEMA)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("feed", "request_date")
        .mode("overwrite")
        .save(path)
    )


def empty_purchase_days(days: DataFrame, path: str) -> None:
    """Replace the stored Avro partitions of the (feed, request_date) in ``days`` by empty ones."""
    schema = "client string, purchase_date string, product string, price int"
    _empty_partitions(days.select("feed", "request_date"), path, schema, AVRO_FORMAT, {})


def empty_sales_days(days: DataFrame, path: str) -> None:
    """Replace the stored CSV partitions of the (feed, year, month, day) in ``days`` by empty ones."""
    schema = "client string, purchase_date string, product string, price bigint"
    _empty_partitions(days.select("feed", "year", "month", "day"), path, schema, "csv", CSV_OPTIONS)


def _empty_partitions(days: DataFrame, path: str, schema: str, file_format: str, options: dict) -> None:
    """Dynamic partition overwrite leaves a partition alone that receives no rows. A day whose
    new load has none is therefore overwritten by itself; days never stored stay absent."""
    spark = days.sparkSession
    part = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    for day in days.distinct().toLocalIterator():
        folder = "/".join([path, *(part(name, value) for name, value in day.asDict().items())])
        if matching_paths(spark, re.sub(r"([\\{}\[\]*?])", r"\\\1", folder)):
            spark.createDataFrame([], schema).write.format(file_format).options(**options).mode("overwrite").save(folder)


def read_purchases_avro(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format(AVRO_FORMAT)
        .schema(AVRO_READ_SCHEMA)
        .load(path)
        .select("feed", "request_date", "client", "purchase_date", "product", "price")
    )


def write_sales_csv(records: DataFrame, path: str) -> None:
    """Write (feed, year, month, day, client, purchase_date, product, price) as CSV with a
    header under ``feed=/year=/month=/day=``, replacing only the days present.

    Rows are rebalanced by month, not by day: one task then makes a feed's month folder with all its
    days, and the commit moves it whole, instead of every task making that folder for a day or two."""
    (
        records.select("feed", "year", "month", "day", "client", "purchase_date", "product", "price")
        .hint("rebalance", "feed", "year", "month")
        .write.options(**CSV_OPTIONS)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("feed", "year", "month", "day")
        .mode("overwrite")
        .csv(path)
    )


def read_sales_csv(spark: SparkSession, path: str, folders: list[str] | None = None) -> DataFrame:
    """Stored CSV sales; with ``folders``, only those day folders are listed and read."""
    if folders is not None and not folders:
        return spark.createDataFrame([], CSV_READ_SCHEMA).select("feed", "year", "month", "day", "client", "purchase_date", "product", "price")
    return (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("multiLine", "true")
        .option("basePath", path)
        .schema(CSV_READ_SCHEMA)
        .csv(folders or path)
        .select("feed", "year", "month", "day", "client", "purchase_date", "product", "price")
    )
