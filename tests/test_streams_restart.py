"""Streams fed in several files, stopped and restarted, end in the batch result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from rentlake.plans import ingestion, payments, sales
from rentlake.sources import Tables
from rentlake.streaming import category_revenue as cr
from rentlake.streaming import sales_feed
from tests.compare import rows_of_spark, same_rows
from tests.conftest import data_root


def _split_by(df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one folder per part."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i:03d}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(spark, staged, source):
    """Copy staged part folders into the stream's source folder as single files."""
    for path in staged:
        name = os.path.basename(path)
        [part] = [f for f in os.listdir(path) if f.endswith(".parquet")]
        os.link(os.path.join(path, part), os.path.join(source, f"{name}.parquet"))


def test_sales_feed_restart_matches_batch(spark):
    data = os.path.join(data_root(), "sf0.01")
    api_pages = Tables(spark, data).api_pages
    scratch = tempfile.mkdtemp(prefix="stream-")
    staged = _split_by(api_pages, "fetched_at", 6, os.path.join(scratch, "staged"))
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    work = os.path.join(scratch, "work")

    def run():
        stream = spark.readStream.schema(api_pages.schema).option("maxFilesPerTrigger", 1).parquet(source)
        sales_feed.start_sales_feed(stream, work).awaitTermination()

    _feed(spark, staged[:2], source)
    run()  # stopped after the first files
    _feed(spark, staged[2:], source)
    run()  # restarted: picks up only the new files
    run()  # a run with nothing new changes nothing

    want_records = rows_of_spark(ingestion.avro_candidates(api_pages)[1])
    assert same_rows(rows_of_spark(sales_feed.read_records(spark, work)), want_records, ordered=False)
    want_totals = rows_of_spark(sales.daily_sales_totals(api_pages))
    assert same_rows(rows_of_spark(sales_feed.read_daily_totals(spark, work)), want_totals, ordered=False)
    assert not [f for f in os.listdir(f"{work}/daily_totals") if f.startswith("feed=")]  # one folder a date, not one a row


def test_small_files_share_a_micro_batch(spark, tmp_path):
    spark.range(40).repartition(4).write.parquet(f"{tmp_path}/numbers.parquet")
    batches = []
    stream = Tables(spark, str(tmp_path)).stream("numbers").writeStream.foreachBatch(lambda df, n: batches.append(df.count()))
    stream.option("checkpointLocation", f"{tmp_path}/progress").trigger(availableNow=True).start().awaitTermination()
    assert batches == [40]


def test_rentals_of_a_micro_batch_are_never_broadcast(spark):
    rentals = spark.range(9).selectExpr("id as rental_id", "0L as id_range", "cast(id as decimal(12,2)) as paid")
    mapping = spark.range(9).selectExpr("id as rental_id", "0L as id_range", "'x' as category_name")
    plan = cr.paid_per_category(rentals, mapping)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_category_revenue_restart_matches_batch(spark):
    data = os.path.join(data_root(), "sf0.01")
    t = Tables(spark, data)
    scratch = tempfile.mkdtemp(prefix="stream-")
    staged = _split_by(t.payment, "payment_id", 4, os.path.join(scratch, "staged"))
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    map_path = os.path.join(scratch, "map")
    cr.store_rental_categories(cr.rental_categories(t.rental, t.inventory, t.film_category, t.category), map_path)

    def run():
        stream = spark.readStream.schema(t.payment.schema).option("maxFilesPerTrigger", 1).parquet(source)
        cr.start_category_revenue(stream, map_path, os.path.join(scratch, "out"), os.path.join(scratch, "ck")).awaitTermination()

    _feed(spark, staged[:1], source)
    run()
    _feed(spark, staged[1:], source)
    run()
    run()
    got = rows_of_spark(cr.read_category_revenue(spark, os.path.join(scratch, "out")))
    want = rows_of_spark(payments.category_revenue_ranking(t.payment, t.rental, t.inventory, t.film_category, t.category))
    assert got == want
