"""Rental money per film category, kept up to date while payments stream in.

Payments arrive as files. Each micro-batch is summed per rental, joined to the stored
rental -> category map, and added to the previous totals (one row per category). The
map is stored partitioned by rental-id range, and a micro-batch reads only the ranges
its payments name, so its cost follows the batch, not the size of the rental history.

Totals are written as one complete snapshot per micro-batch, under its batch id:
snapshot N is snapshot N-1 plus batch N. A replayed batch rewrites only its own
snapshot from the same inputs, readers take the newest one, and the source offsets live
in the checkpoint folder, so a stopped query resumes where it left off and counts no
payment twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentlake.operators import fixed_size
from rentlake.sources.tables import matching_paths

# Rental ids per stored map partition.
RANGE_WIDTH = 1_000_000

SNAPSHOT_SCHEMA = "category_name string, paid decimal(22,2), batch_id long"


def _id_range(col: str = "rental_id"):
    return F.floor(F.col(col) / F.lit(RANGE_WIDTH)).cast("long")


def rental_categories(rental: DataFrame, inventory: DataFrame, film_category: DataFrame, category: DataFrame) -> DataFrame:
    """(rental_id, category_name): one row per category of each rental's film."""
    copies = inventory.where(F.col("film_id").isNotNull()).select("inventory_id", "film_id")
    names = fixed_size(category.select("category_id", F.col("name").alias("category_name")))
    return (
        rental.where(F.col("inventory_id").isNotNull())
        .select("rental_id", "inventory_id")
        .join(copies, "inventory_id")
        .join(film_category.select("film_id", "category_id"), "film_id")
        .join(names, "category_id")
        .select("rental_id", "category_name")
    )


def store_rental_categories(mapping: DataFrame, path: str) -> None:
    """Store the rental -> category map partitioned by rental-id range."""
    mapping.withColumn("id_range", _id_range()).write.mode("overwrite").partitionBy("id_range").parquet(path)


def _previous_snapshot(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    """Totals of the newest snapshot before ``batch_id``; only its folder is opened."""
    stored = [int(p.rpartition("=")[2]) for p in matching_paths(spark, f"{out_dir}/batch_id=*")]
    earlier = [n for n in stored if n < batch_id]
    if not earlier:
        return spark.createDataFrame([], "category_name string, paid decimal(22,2)")
    return spark.read.schema("category_name string, paid decimal(22,2)").parquet(f"{out_dir}/batch_id={max(earlier)}")


def paid_per_category(per_rental: DataFrame, mapping: DataFrame) -> DataFrame:
    """The money of a micro-batch's rentals per category. The join is shuffled at any size:
    broadcasts would send every micro-batch's rentals through the driver."""
    return (
        per_rental.join(mapping.hint("merge"), ["id_range", "rental_id"])
        .groupBy("category_name")
        .agg(F.sum("paid").cast("decimal(22,2)").alias("paid"))
    )


def start_category_revenue(
    payments: DataFrame,
    map_path: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start folding ``payments`` (a streaming DataFrame) into per-category totals under
    ``out_dir``, using the map stored at ``map_path`` by ``store_rental_categories``."""
    spark = payments.sparkSession

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        per_rental = (
            batch.where(F.col("rental_id").isNotNull())
            .groupBy("rental_id")
            .agg(F.sum("amount").alias("paid"))
            .withColumn("id_range", _id_range())
            .persist()
        )
        # A handful of range numbers reaches the driver, to prune the map's folders.
        ranges = [r[0] for r in per_rental.select("id_range").distinct().collect()]
        mapping = spark.read.parquet(map_path).where(F.col("id_range").isin(ranges))
        delta = paid_per_category(per_rental, mapping)
        totals = (
            _previous_snapshot(spark, out_dir, batch_id)
            .unionByName(delta)
            .groupBy("category_name")
            .agg(F.sum("paid").cast("decimal(22,2)").alias("paid"))
        )
        (
            totals.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(out_dir)
        )
        per_rental.unpersist()

    writer = payments.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_category_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete snapshot, largest revenue first."""
    snapshots = spark.read.schema(SNAPSHOT_SCHEMA).parquet(out_dir)
    newest = snapshots.agg(F.max("batch_id")).first()[0]
    return (
        snapshots.where(F.col("batch_id") == F.lit(newest))
        .select("category_name", "paid")
        .orderBy(F.desc_nulls_last("paid"), F.asc("category_name"))
    )
