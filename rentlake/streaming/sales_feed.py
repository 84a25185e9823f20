"""Stored sales records and daily totals, kept current while API responses stream in.

Every micro-batch of responses is first landed durably, partitioned by request date and
batch id and written with dynamic partition overwrite, so replaying a batch after a
crash rewrites the same files. The feed-days the batch touched are then recomputed
from all their landed responses with the same rules as the batch loads (a run counts
once its end marker has arrived; a day keeps its newest ok run) and their output
partitions are replaced. Recomputing whole days makes each micro-batch idempotent:
a replay, a restart or a late page gives the result of one clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from rentlake.plans import ingestion, sales
from rentlake.schemas import API_PAGES
from rentlake.sinks.tables import empty_purchase_days, read_purchases_avro, write_purchases_avro
from rentlake.sources.tables import matching_paths

LANDING_SCHEMA = StructType([*API_PAGES.fields, StructField("batch_id", LongType())])


def _landed(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.schema(LANDING_SCHEMA).parquet(f"{work_dir}/responses")


def refresh_days(spark: SparkSession, responses: DataFrame, work_dir: str, records: bool, totals: bool) -> None:
    """Recompute the feed-days present in ``responses`` from everything landed so far."""
    touched = responses.select("feed", "request_date").distinct()
    # Only the request dates of this micro-batch reach the driver (a handful of keys);
    # filtering the landing on its partition column lists and reads only their folders,
    # so a micro-batch costs the same however long the stream has been running.
    dates = [r["request_date"] for r in touched.select("request_date").distinct().collect()]
    history = (
        _landed(spark, work_dir)
        .where(F.col("request_date").isin(dates))
        .join(touched, ["feed", "request_date"], "left_semi")
        .drop("batch_id")
    )
    if records:
        chosen, chosen_records, _ = ingestion.avro_candidates(history)
        write_purchases_avro(chosen_records, f"{work_dir}/records")
        empty_purchase_days(chosen.where("no_records"), f"{work_dir}/records")
    if totals:
        # One row per feed-day: all feeds share a date's folder, and those not touched are kept.
        rows, stored = sales.daily_sales_totals(history), f"{work_dir}/daily_totals"
        if matching_paths(spark, stored):
            same_dates = read_daily_totals(spark, work_dir).where(F.col("request_date").isin(dates))
            rows = rows.unionByName(same_dates.join(touched, ["feed", "request_date"], "left_anti"))
        (
            rows.hint("rebalance", "request_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("request_date")
            .parquet(stored)
        )


def start_sales_feed(
    responses: DataFrame,
    work_dir: str,
    records: bool = True,
    totals: bool = True,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining stored records and/or daily totals under ``work_dir`` from a
    streaming DataFrame of API responses."""
    spark = responses.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("request_date", "batch_id")
            .parquet(f"{work_dir}/responses")
        )
        refresh_days(spark, batch, work_dir, records, totals)
        batch.unpersist()

    writer = responses.writeStream.foreachBatch(process).option("checkpointLocation", f"{work_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_records(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_purchases_avro(spark, f"{work_dir}/records")


def read_daily_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    return (
        spark.read.schema("records bigint, total_price bigint, feed string, request_date string")
        .parquet(f"{work_dir}/daily_totals")
        .select("feed", "request_date", "records", "total_price")
    )
