"""Sales records as facts that point to a client table and a product table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.plans import sales
from rentlake.sources.tables import matching_paths

#: Parts that texts are numbered in. Never change it for a stored table: keys depend on it.
KEY_PARTS = 1024

FACTS = "run_id long, purchase_date string, client_key long, product_key long, price int, feed string, request_date string"


def _names(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("key long, name string").parquet(path)


def add_names(spark: SparkSession, names: DataFrame, path: str) -> DataFrame:
    """Add the texts (``name``) that the table at ``path`` lacks, each with a key of its own, and
    return the table. Keys once given stay.

    A text's hash puts it in a part, and each part numbers its texts from where it stopped:
    ``key = number * KEY_PARTS + part + 1``. So parts are numbered side by side, and no two share
    a key. One load at a time may write; a load that broke off is mended by repeating it."""
    part = F.pmod(F.xxhash64("name"), F.lit(KEY_PARTS))
    fresh = names.select("name").distinct()
    used = None
    if matching_paths(spark, path):
        known = _names(spark, path)
        fresh = fresh.join(known, "name", "left_anti")
        number = F.floor((F.col("key") - 1) / KEY_PARTS)
        used = known.groupBy(((F.col("key") - 1) % KEY_PARTS).alias("part")).agg((F.max(number) + 1).alias("used"))
    fresh = fresh.withColumn("part", part)
    fresh = fresh.join(F.broadcast(used), "part", "left") if used is not None else fresh.withColumn("used", F.lit(0))
    number = F.coalesce("used", F.lit(0)) + F.row_number().over(Window.partitionBy("part").orderBy("name")) - 1
    fresh.select((number * KEY_PARTS + F.col("part") + 1).cast("long").alias("key"), "name").write.mode("append").parquet(path)
    return _names(spark, path)


def load_sales_facts(spark: SparkSession, api_pages: DataFrame, warehouse: str) -> DataFrame:
    """Bring the warehouse up to date with ``api_pages`` and return its facts with their texts.

    ``clients`` and ``products`` hold each text once; ``facts`` is stored by feed and request day. A
    day is replaced when a newer ok run is there, also by one without records. Each stored day has
    one more row, without keys, that says which run it is from: it empties a day, and makes loading
    the same or an older run change nothing."""
    facts = f"{warehouse}/facts"
    pages, walks = sales.run_walks(api_pages)
    runs = sales.loaded_runs(sales.run_outcomes(pages, walks))
    if matching_paths(spark, facts):
        stored = spark.read.schema(FACTS).parquet(facts).where("client_key is null")
        held = stored.select("feed", "request_date", F.col("run_id").alias("held"))
        runs = runs.join(held, ["feed", "request_date"], "left").where("held is null or held < run_id").drop("held")
    runs = runs.checkpoint()
    data = sales.with_bodies(sales.walked_data_pages(pages, walks, runs), api_pages).join(runs, "run_id")
    records = (
        sales.conform(sales.records_of(data, ["run_id", "feed", "request_date"])).where("reject_reason is null").checkpoint()
    )
    keyed = records
    for name in ("client", "product"):
        table = add_names(spark, records.select(F.col(name).alias("name")), f"{warehouse}/{name}s")
        keyed = keyed.join(table.select(F.col("key").alias(f"{name}_key"), F.col("name").alias(name)), name)
    marks = runs.selectExpr(
        "run_id", "string(null) as purchase_date", "bigint(null) as client_key", "bigint(null) as product_key", "int(null) as price",
        "feed", "request_date",
    )
    (
        keyed.select(marks.columns)
        .unionByName(marks)
        .hint("rebalance", "feed", "request_date")
        .write.partitionBy("feed", "request_date")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(facts)
    )
    return read_sales_facts(spark, warehouse)


def read_sales_facts(spark: SparkSession, warehouse: str) -> DataFrame:
    """The stored facts with the client and product that their keys point to."""
    facts = spark.read.schema(FACTS).parquet(f"{warehouse}/facts").where("client_key is not null")
    for name in ("client", "product"):
        texts = _names(spark, f"{warehouse}/{name}s").select(F.col("key").alias(f"{name}_key"), F.col("name").alias(name))
        facts = facts.join(texts, f"{name}_key")
    return facts.select("feed", "request_date", "purchase_date", "client_key", "client", "product_key", "product", "price")


#: The facts without their keys, which are open.
SALES_FACTS_SQL = sales.PAGE_WALK_SQL + "SELECT feed, request_date, purchase_date, client, product, price FROM good\n"
