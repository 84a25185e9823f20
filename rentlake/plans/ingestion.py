"""Loading the sales feed: request checks, raw page landing, Avro and CSV loads,
restartable reloads and backfills.

All loads read the response log (see ``rentlake.plans.sales``), whether it was recorded
by earlier fetches or produced by the paged-API source, and never move records through
the driver. Every writer replaces only the feed-days it loads, so a load can be repeated
or resumed and ends in the state of one clean run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.functions import date_parts
from rentlake.plans import sales
from rentlake.sinks import files as named_files
from rentlake.sinks.tables import (
    empty_purchase_days,
    empty_sales_days,
    read_purchases_avro,
    read_sales_csv,
    write_purchases_avro,
    write_sales_csv,
)
from rentlake.sources.tables import matching_paths

# Messages for a load request that lacks a required parameter, checked in this order.
MISSING_DATE = 'You have to set the "date" parameter'
MISSING_RAW_DIR = 'You have to set the "raw_dir" parameter'

# --- request checks ----------------------------------------------------------------------


def request_error() -> Column:
    """Why a load request is rejected (no date, else no target folder), or null."""
    return F.when(F.col("date").isNull(), F.lit(MISSING_DATE)).when(F.col("raw_dir").isNull(), F.lit(MISSING_RAW_DIR))


def validate_requests(load_requests: DataFrame) -> DataFrame:
    """Accept or reject every request; only presence is checked, not the date's form."""
    checked = load_requests.withColumn("error", request_error())
    return checked.select(
        "request_id",
        "feed",
        F.when(F.col("error").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        "error",
    )


# --- raw page landing --------------------------------------------------------------------


def _landing_plan(load_requests: DataFrame, api_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(manifest, data pages to land, without their bodies) for every request.

    An accepted request's run is the responses whose run_id is its request_id, walked
    as in ``sales.run_outcome``; its data pages before the stop are landed.
    """
    requests = load_requests.withColumn("error", request_error())
    accepted = requests.where(F.col("error").isNull()).select("request_id", "date", "raw_dir")
    pages, walks = sales.run_walks(api_pages.join(accepted.select(F.col("request_id").alias("run_id")), "run_id", "left_semi"))
    outcomes = sales.run_outcomes(pages, walks)
    stop_pages = pages.join(walks, "run_id").where(F.col("page") == F.col("walk_end")).select(
        "run_id", F.col("http_status").alias("stop_status")
    )
    walked = sales.walked_data_pages(pages, walks, accepted.select(F.col("request_id").alias("run_id")))
    landed = (
        walked.join(accepted.withColumnRenamed("request_id", "run_id"), "run_id")
        .select(
            F.col("run_id").alias("request_id"),
            "raw_dir",
            "date",
            "page",
            "attempt",
            F.concat(F.col("raw_dir"), F.lit("/"), F.col("date"), F.lit("_"), F.col("page").cast("string"), F.lit(".json")).alias("path"),
        )
    )
    files = landed.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_files"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("page", "path"))), lambda s: s["path"]), ", ").alias("files"),
    )
    run_state = outcomes.join(walks.select("run_id", "walk_end"), "run_id").join(stop_pages, "run_id", "left")
    run_error = (
        F.when(F.col("status") == "ok", F.lit(None).cast("string"))
        .when(F.col("status") == "empty", F.lit("No data: the API returned its end marker on page 1"))
        .when(
            F.col("stop_status").isNotNull(),
            F.format_string("Page %d failed with HTTP status %d", F.col("walk_end"), F.col("stop_status")),
        )
        .otherwise(F.format_string("Page %d is missing: the run has no end marker", F.col("walk_end")))
    )
    runs = run_state.select(F.col("run_id").alias("request_id"), F.col("status").alias("run_status"), run_error.alias("run_error"))
    manifest = (
        requests.select("request_id", "feed", "date", "error")
        .join(runs, "request_id", "left")
        .join(files, "request_id", "left")
        .select(
            "request_id",
            "feed",
            "date",
            F.when(F.col("run_status") == "ok", F.lit("ok")).otherwise(F.lit("error")).alias("status"),
            F.coalesce("n_files", F.lit(0)).cast("int").alias("n_files"),
            F.coalesce("files", F.lit("")).alias("files"),
            F.coalesce(
                "error",
                F.when(F.col("run_status").isNull(), F.lit("No response was recorded for this request")).otherwise(F.col("run_error")),
            ).alias("error"),
        )
    )
    return manifest, landed


def final_raw_files(landed: DataFrame, manifest: DataFrame) -> DataFrame:
    """The files left after applying the requests in request order, each with the response
    that it holds (``run_id, page, attempt``): that of the newest request that wrote it. A successful
    reload removes the higher-numbered pages of earlier runs of its date.

    Folders are compared after collapsing repeated slashes, since ``raw/x/`` and
    ``raw/x`` name the same place."""
    folder = F.regexp_replace(F.col("raw_dir"), "/+$", "")
    writes = landed.select(
        "request_id", folder.alias("folder"), "date", "page", "attempt",
        F.regexp_replace(F.col("path"), "/{2,}", "/").alias("file"),
    )
    newest = writes.groupBy("folder", "date", "page", "file").agg(
        F.max(F.struct("request_id", "attempt")).alias("_w")
    ).select("folder", "date", "page", "file", "_w.request_id", "_w.attempt")
    ok_reloads = (
        manifest.where(F.col("status") == "ok")
        .select("request_id", F.col("n_files").alias("later_pages"))
        .join(writes.select("request_id", "folder", "date").distinct(), "request_id")
        .withColumnRenamed("request_id", "later_id")
    )
    removed = newest.join(ok_reloads, ["folder", "date"]).where(
        (F.col("later_id") > F.col("request_id")) & (F.col("later_pages") < F.col("page"))
    ).select("file")
    return newest.join(removed.distinct(), "file", "left_anti").select(
        F.col("request_id").alias("run_id"), "page", "attempt", F.col("file").alias("path")
    )


def land_raw_pages(spark: SparkSession, load_requests: DataFrame, api_pages: DataFrame, base_dir: str) -> DataFrame:
    """Land every accepted request's data pages at ``<base_dir>/<raw_dir>/<date>_<page>.json``
    with their bodies unchanged, and return the per-request manifest
    (request_id, feed, date, status, n_files, files, error)."""
    manifest, landed = _landing_plan(load_requests, api_pages)
    named_files.register(spark)
    files = sales.with_bodies(final_raw_files(landed, manifest), api_pages).select("path", "body")
    files.write.format(named_files.FORMAT).mode("append").option("base", base_dir).save()
    return manifest


# --- stored sales records ----------------------------------------------------------------


def avro_candidates(api_pages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(chosen runs, their records, per-day report) for the Avro load. ``no_records`` marks
    chosen runs without any.

    A feed-day is stored from its newest ok run whose records all fit the purchase
    schema; a newer ok run that does not fit is reported and the earlier one is kept.
    """
    pages, walks = sales.run_walks(api_pages)
    outcomes = sales.run_outcomes(pages, walks)
    ok_runs = outcomes.where(F.col("status") == "ok").select("run_id", "feed", "request_date")
    walked = sales.walked_data_pages(pages, walks, ok_runs)
    records = sales.conform(sales.records_of(sales.with_bodies(walked, api_pages), ["run_id", "page"]))
    fit = records.groupBy("run_id").agg(F.count(F.col("reject_reason")).alias("rejects"))
    runs = ok_runs.join(fit, "run_id", "left").withColumn("fits", F.coalesce(F.col("rejects"), F.lit(0)) == 0)
    per_day = runs.groupBy("feed", "request_date").agg(
        F.max("run_id").alias("newest_ok_run"),
        F.max(F.when(F.col("fits"), F.col("run_id"))).alias("stored_run"),
    )
    report = per_day.select(
        "feed",
        "request_date",
        "newest_ok_run",
        "stored_run",
        F.when(F.col("stored_run") == F.col("newest_ok_run"), F.lit("written"))
        .when(F.col("stored_run").isNotNull(), F.lit("schema_error_kept_earlier"))
        .otherwise(F.lit("schema_error")).alias("status"),
    )
    chosen = per_day.where(F.col("stored_run").isNotNull()).select(F.col("stored_run").alias("run_id"), "feed", "request_date").join(
        outcomes.select("run_id", (F.col("records") == 0).alias("no_records")), "run_id"
    )
    chosen_records = records.join(chosen, "run_id").select("feed", "request_date", "client", "purchase_date", "product", "price")
    return chosen, chosen_records, report


def load_sales_avro(api_pages: DataFrame, out_dir: str) -> DataFrame:
    """Store each feed-day's purchases as Avro under ``feed=/request_date=`` and return the
    per-day report (written, or kept earlier output because the newest run broke the
    schema)."""
    chosen, records, report = avro_candidates(api_pages)
    write_purchases_avro(records, out_dir)
    empty_purchase_days(chosen.where("no_records"), out_dir)
    return report


def _csv_rows(data_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """CSV rows (with year/month/day of the request date) of data pages with bodies."""
    records = sales.records_of(data_pages, ["run_id"])
    year, month, day = date_parts(F.col("request_date"))
    return records.join(runs.select("run_id", "feed", "request_date"), "run_id").select(
        "run_id",
        "feed",
        "request_date",
        year.alias("year"),
        month.alias("month"),
        day.alias("day"),
        "client",
        "purchase_date",
        "product",
        "price",
    )


def csv_records(api_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(newest ok run per feed-day, its records as CSV rows with year/month/day of the
    request date). Every array element is kept; missing fields stay null."""
    pages, walks = sales.run_walks(api_pages)
    runs = sales.loaded_runs(sales.run_outcomes(pages, walks))
    data = sales.with_bodies(sales.walked_data_pages(pages, walks, runs), api_pages)
    return runs, _csv_rows(data, runs)


def day_manifest(api_pages: DataFrame) -> DataFrame:
    """Per feed-day in the responses: 'written' when an ok run exists (its data is
    stored), else 'empty' when the day had no sales, else 'failed' (left untouched)."""
    return _day_manifest(sales.run_outcome(api_pages))


def _day_manifest(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("feed", "request_date").agg(
        F.max(F.when(F.col("status") == "ok", F.col("run_id"))).alias("loaded_run_id"),
        F.max(F.col("status") == "empty").alias("_empty"),
    ).select(
        "feed",
        "request_date",
        "loaded_run_id",
        F.when(F.col("loaded_run_id").isNotNull(), F.lit("written"))
        .when(F.col("_empty"), F.lit("empty"))
        .otherwise(F.lit("failed")).alias("status"),
    )


def load_sales_csv(api_pages: DataFrame, out_dir: str) -> DataFrame:
    """Store each feed-day's records as CSV under ``feed=/year=/month=/day=`` in one job,
    replacing only the days loaded, and return the day manifest."""
    pages, walks = sales.run_walks(api_pages)
    outcomes = sales.run_outcomes(pages, walks)
    runs = sales.loaded_runs(outcomes)
    data = sales.with_bodies(sales.walked_data_pages(pages, walks, runs), api_pages)
    write_sales_csv(_csv_rows(data, runs), out_dir)
    empty_sales_days(_days_without_records(runs, outcomes), out_dir)
    return _day_manifest(outcomes)


def _days_without_records(runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The feed-days of ``runs`` that had pages but no record on them."""
    year, month, day = date_parts(F.col("request_date"))
    none = outcomes.where(F.col("records") == 0).select("run_id")
    return runs.join(none, "run_id", "left_semi").select("feed", year.alias("year"), month.alias("month"), day.alias("day"))


def load_sales_csv_resumable(
    spark: SparkSession,
    api_pages: DataFrame,
    out_dir: str,
    stop_after_batches: int | None = None,
    dates_per_batch: int = 7,
) -> int:
    """Load the CSV sales a few request dates at a time, recording each finished
    feed-day durably in ``<out_dir>/_loaded_days``.

    A rerun skips the feed-days already stored from the same run and rewrites the rest
    whole, so a stop or crash at any point followed by a restart, or a second run, ends
    in the state of one clean run. A newer ok run of a stored day replaces it whole.
    ``dates_per_batch`` sets how much work one write (and so one restart step) covers;
    ``stop_after_batches`` stops after that many batches, as an interrupted run would.
    Returns the number of batches loaded.
    """
    ledger = f"{out_dir}/_loaded_days"
    pages, walks = sales.run_walks(api_pages)
    # One row per run, which every batch uses several times.
    outcomes = sales.run_outcomes(pages, walks).checkpoint()
    runs = sales.loaded_runs(outcomes)
    ledger_schema = "feed string, request_date string, run_id bigint"
    if matching_paths(spark, ledger):
        done = spark.read.schema(ledger_schema).parquet(ledger)
    else:  # nothing was loaded before
        done = spark.createDataFrame([], ledger_schema)
    todo = runs.join(done, ["feed", "request_date", "run_id"], "left_anti")
    # The driver only sees the list of request dates still to load, never the records.
    dates = [r["request_date"] for r in todo.select("request_date").distinct().orderBy("request_date").collect()]
    batches = [dates[i : i + dates_per_batch] for i in range(0, len(dates), dates_per_batch)]
    loaded = 0
    for batch in batches:
        if stop_after_batches is not None and loaded >= stop_after_batches:
            break
        batch_runs = todo.where(F.col("request_date").isin(batch)).select("run_id", "feed", "request_date")
        # Bodies are read for these dates only: a filter on the log's request date
        # column, which prunes folders when the log is partitioned by it.
        bodies = api_pages.where(F.col("request_date").isin(batch))
        data = sales.with_bodies(sales.walked_data_pages(pages, walks, batch_runs), bodies)
        write_sales_csv(_csv_rows(data, batch_runs), out_dir)
        empty_sales_days(_days_without_records(batch_runs, outcomes), out_dir)
        batch_runs.select("feed", "request_date", "run_id").write.mode("append").parquet(ledger)
        loaded += 1
    return loaded


def read_sales_days(spark: SparkSession, out_dir: str, start: str, end: str) -> DataFrame:
    """Stored CSV sales of request days ``start``..``end`` (``yyyy-MM-dd``, inclusive).

    Only the folders of those days are listed and read."""
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    days = [first + dt.timedelta(n) for n in range((last - first).days + 1)]
    patterns = [f"{out_dir}/feed=*/year={d:%Y}/month={d:%m}/day={d:%d}" for d in days]
    return read_sales_csv(spark, out_dir, [f for p in patterns for f in matching_paths(spark, p)])


def missing_days(load_requests: DataFrame, api_pages: DataFrame, start: str, end: str) -> DataFrame:
    """Feed-days from ``start`` to ``end`` that no ok or empty run has loaded."""
    feeds = load_requests.where(F.col("feed").isNotNull()).select("feed").distinct()
    days = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    calendar = feeds.select("feed", F.explode(F.transform(days, lambda d: F.date_format(d, "yyyy-MM-dd"))).alias("date"))
    loaded = (
        sales.run_outcome(api_pages)
        .where(F.col("status").isin("ok", "empty"))
        .select("feed", F.col("request_date").alias("date"))
        .distinct()
    )
    return calendar.join(loaded, ["feed", "date"], "left_anti")


def dedupe_payments_into(spark: SparkSession, payment: DataFrame, target: str) -> DataFrame:
    """Merge ``payment`` into the clean table at ``target``: one row per payment_id.

    Only ids not yet in the target are appended, so rerunning with the same or
    overlapping input adds nothing; the first run creates the table."""
    clean = payment.dropDuplicates(["payment_id"])
    fresh = clean
    if matching_paths(spark, target):
        existing = spark.read.schema(payment.schema).parquet(target).select("payment_id")
        fresh = clean.join(existing, "payment_id", "left_anti").select(*payment.columns)
    fresh.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def quarantine_rejects(api_pages: DataFrame, table: str) -> None:
    """Append the records that don't fit the purchase schema to the Parquet table at ``table``,
    with their original text and the reason."""
    sales.rejected_records(api_pages).write.mode("append").parquet(table)


def read_stored_avro(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_purchases_avro(spark, out_dir)


def read_stored_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_sales_csv(spark, out_dir)


def feed_day_coverage(load_requests: DataFrame, api_pages: DataFrame, start: str, end: str) -> DataFrame:
    """Per feed, how the days from ``start`` to ``end`` stand: stored (an ok run),
    empty (no sales that day), failed (fetched, but no run finished) or never fetched."""
    feeds = load_requests.where(F.col("feed").isNotNull()).select("feed").distinct()
    days = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    calendar = feeds.select("feed", F.explode(F.transform(days, lambda d: F.date_format(d, "yyyy-MM-dd"))).alias("date"))
    per_day = (
        sales.run_outcome(api_pages)
        .groupBy("feed", F.col("request_date").alias("date"))
        .agg(
            F.max(F.col("status") == "ok").alias("_ok"),
            F.max(F.col("status") == "empty").alias("_empty"),
        )
    )
    state = (
        F.when(F.col("_ok"), F.lit("stored"))
        .when(F.col("_empty"), F.lit("empty"))
        .when(F.col("_ok").isNotNull(), F.lit("failed"))
        .otherwise(F.lit("never_fetched"))
    )
    classified = calendar.join(per_day, ["feed", "date"], "left").select("feed", state.alias("state"))
    return classified.groupBy("feed").agg(
        *[F.count(F.when(F.col("state") == s, True)).alias(f"days_{s}") for s in ("stored", "empty", "failed", "never_fetched")]
    )


FEED_DAY_COVERAGE_SQL = sales.PAGE_WALK_SQL + """
, feeds AS (SELECT DISTINCT feed FROM load_requests WHERE feed IS NOT NULL)
, days AS (SELECT strftime(d, '%Y-%m-%d') AS date
           FROM generate_series(DATE '2024-01-01', DATE '2024-01-30', INTERVAL 1 DAY) t(d))
, per_day AS (
  SELECT f.feed, d.date,
         CASE WHEN EXISTS (SELECT 1 FROM outcome o WHERE o.feed = f.feed AND o.request_date = d.date AND o.status = 'ok') THEN 'stored'
              WHEN EXISTS (SELECT 1 FROM outcome o WHERE o.feed = f.feed AND o.request_date = d.date AND o.status = 'empty') THEN 'empty'
              WHEN EXISTS (SELECT 1 FROM outcome o WHERE o.feed = f.feed AND o.request_date = d.date) THEN 'failed'
              ELSE 'never_fetched' END AS state
  FROM feeds f, days d
)
SELECT feed,
       count(*) FILTER (WHERE state = 'stored') AS days_stored,
       count(*) FILTER (WHERE state = 'empty') AS days_empty,
       count(*) FILTER (WHERE state = 'failed') AS days_failed,
       count(*) FILTER (WHERE state = 'never_fetched') AS days_never_fetched
FROM per_day GROUP BY feed
"""


# --- fetching and backfilling ------------------------------------------------------------


def accepted_requests(load_requests: DataFrame) -> DataFrame:
    """Requests that pass the checks, as fetch requests (run_id = request_id)."""
    return load_requests.where(request_error().isNull()).select(F.col("request_id").alias("run_id"), "feed", "date")


def fetch_and_land(spark: SparkSession, load_requests: DataFrame, settings, log_dir: str) -> DataFrame:
    """Fetch every accepted request's pages on the executors and append the responses to
    the log at ``log_dir``; returns the whole stored log."""
    from rentlake.sources import paged_api

    return paged_api.land_responses(paged_api.fetch_responses(accepted_requests(load_requests), settings), log_dir)


def fetched_records(responses: DataFrame, skip_failed: bool = False) -> DataFrame:
    """The records of whole days: ``feed, request_date, page`` and the four fields, for every run in
    ``responses`` that got to its end marker.

    A run that didn't gives no record at all. It raises an error that names the first such days,
    unless ``skip_failed``."""
    pages, walks = sales.run_walks(responses)
    outcomes = sales.run_outcomes(pages, walks)
    failed = outcomes.where("status = 'error'").orderBy("run_id").limit(5).collect()
    if failed and not skip_failed:
        raise RuntimeError("No end marker was reached for: " + ", ".join(f"{r.feed} {r.request_date}" for r in failed))
    whole = outcomes.where("status = 'ok'").select("run_id", "feed", "request_date")
    data = sales.with_bodies(sales.walked_data_pages(pages, walks, whole), responses)
    records = sales.records_of(data, ["run_id", "page"]).join(whole, "run_id")
    return records.select("feed", "request_date", "page", "client", "purchase_date", "product", "price")


def backfill(
    spark: SparkSession,
    load_requests: DataFrame,
    responses: DataFrame,
    start: str,
    end: str,
    settings,
    log_dir: str,
    out_dir: str,
) -> DataFrame:
    """Fetch and store each feed-day from ``start`` to ``end`` that no run has loaded yet,
    once, leaving loaded days untouched. New runs get ids above every id seen so far, so
    they count as the newest runs of their days. Returns the day manifest of the
    backfilled days."""
    from rentlake.sources import paged_api

    todo = missing_days(load_requests, responses, start, end)
    # Two scalars reach the driver: the highest run and request ids so far.
    base = max(
        responses.agg(F.max("run_id")).first()[0] or 0,
        load_requests.agg(F.max("request_id")).first()[0] or 0,
    )
    # Unique ids above ``base``; checkpointed so that every later use sees the same ids.
    runs = todo.select((F.lit(base + 1) + F.monotonically_increasing_id()).alias("run_id"), "feed", "date").checkpoint(eager=True)
    fetched = paged_api.land_responses(paged_api.fetch_responses(runs, settings), log_dir)
    new_days = fetched.join(runs.select("run_id"), "run_id", "left_semi")
    load_sales_csv(new_days, out_dir)
    return day_manifest(new_days)


# --- the same results in plain SQL (tables registered under their own names) ----------

VALIDATE_REQUESTS_SQL = """
SELECT request_id, feed,
       CASE WHEN date IS NULL OR raw_dir IS NULL THEN 'rejected' ELSE 'accepted' END AS status,
       CASE WHEN date IS NULL THEN 'You have to set the "date" parameter'
            WHEN raw_dir IS NULL THEN 'You have to set the "raw_dir" parameter' END AS error
FROM load_requests
"""

BACKFILL_MISSING_DATES_SQL = sales.PAGE_WALK_SQL + """
, feeds AS (SELECT DISTINCT feed FROM load_requests WHERE feed IS NOT NULL)
, days AS (SELECT strftime(d, '%Y-%m-%d') AS date
           FROM generate_series(DATE '2024-01-01', DATE '2024-01-30', INTERVAL 1 DAY) t(d))
SELECT f.feed, d.date
FROM feeds f, days d
WHERE NOT EXISTS (SELECT 1 FROM outcome o
                  WHERE o.feed = f.feed AND o.request_date = d.date AND o.status IN ('ok', 'empty'))
"""

_CSV_ROWS = """
, csv_rows AS (
  SELECT feed,
         strftime(try_strptime(request_date, '%Y-%m-%d'), '%Y') AS year,
         strftime(try_strptime(request_date, '%Y-%m-%d'), '%m') AS month,
         strftime(try_strptime(request_date, '%Y-%m-%d'), '%d') AS day,
         client, purchase_date, product, price
  FROM decoded
)
"""

SALES_CSV_LOAD_SQL = sales.PAGE_WALK_SQL + _CSV_ROWS + "SELECT * FROM csv_rows\n"

RELOAD_AFTER_FAILURE_SQL = SALES_CSV_LOAD_SQL

READ_SALES_PARTITIONS_SQL = (
    sales.PAGE_WALK_SQL + _CSV_ROWS + "SELECT * FROM csv_rows WHERE year || '-' || month || '-' || day BETWEEN '2024-01-10' AND '2024-01-11'\n"
)

SALES_AVRO_LOAD_SQL = sales.PAGE_WALK_SQL + """
, ok_elements AS (
  SELECT c.run_id, unnest(from_json(c.body, '["json"]')) AS e
  FROM cls c JOIN outcome o ON o.run_id = c.run_id
  WHERE o.status = 'ok' AND c.page < o.walk_end AND c.kind = 'data'
), ok_records AS (
  SELECT run_id,
         CASE WHEN json_type(e, '$.client') = 'VARCHAR' THEN json_extract_string(e, '$.client') END AS client,
         CASE WHEN json_type(e, '$.purchase_date') = 'VARCHAR' THEN json_extract_string(e, '$.purchase_date') END AS purchase_date,
         CASE WHEN json_type(e, '$.product') = 'VARCHAR' THEN json_extract_string(e, '$.product') END AS product,
         CASE WHEN json_type(e, '$.price') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(e, '$.price') AS BIGINT) END AS price
  FROM ok_elements
), fitting AS (
  SELECT o.run_id, o.feed, o.request_date
  FROM outcome o
  WHERE o.status = 'ok'
    AND NOT EXISTS (SELECT 1 FROM ok_records r
                    WHERE r.run_id = o.run_id
                      AND (r.client IS NULL OR r.purchase_date IS NULL OR r.product IS NULL OR r.price IS NULL
                           OR r.price NOT BETWEEN -2147483648 AND 2147483647))
), chosen AS (
  SELECT feed, request_date, max(run_id) AS run_id FROM fitting GROUP BY 1, 2
)
SELECT c.feed, c.request_date, r.client, r.purchase_date, r.product, CAST(r.price AS INTEGER) AS price
FROM ok_records r JOIN chosen c ON c.run_id = r.run_id
"""

RENTAL_CSV_LOAD_SQL = "SELECT actor_id, first_name, last_name, last_update FROM actor\n"

PAYMENT_DEDUP_SQL = "SELECT DISTINCT ON (payment_id) * FROM payment\n"
