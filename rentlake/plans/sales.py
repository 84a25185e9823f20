"""The paged sales API's responses: pages, runs and the records they carry.

Input is the response log, one row per HTTP response:
``run_id, feed, request_date, page, attempt, http_status, body, fetched_at``.
A run fetches one feed-day page by page from 1; a page may be retried, and its final
response is the attempt with the greatest number.

Page kinds, from the final response:

- ``data``: status 200 and a JSON array body (``[]`` included);
- ``end``: a JSON object body with status 200 or 404 (the end marker);
- ``error``: anything else (4xx, 5xx, HTML, empty or broken bodies).

A run is walked from page 1 over data pages. It is ``ok`` when the walk reaches an end
marker after at least one data page, ``empty`` when page 1 is the end marker, and
``error`` when the walk meets an error page or a missing page. The stored records of a
feed-day come from its newest ``ok`` run.

The walk is computed with aggregations and joins keyed by run and page, never by
collecting a run's pages into one task, so a run of any length stays spread out.
JSON bodies are parsed on the JVM (``json_array_length``, ``from_json`` into
``variant``), with exact JSON types checked through ``schema_of_variant``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.operators import top_k

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

# --- pages -----------------------------------------------------------------------------


def json_type(body: Column) -> Column:
    """'[' or '{' where the whole body is one JSON array or object, else null or another character.

    Spark's JSON functions ignore what follows the first value. Here the body stands once inside an
    array and once between two fields of an object: a body that closes the array early breaks the
    object, and the other way round."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    in_array = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", strict)
    in_object = F.from_json(F.concat(F.lit('{"body":'), body, F.lit(',"end":1}')), "body string, end int", strict)
    first = F.substring(F.ltrim(F.translate(body, "\t\r\n", "   ")), 1, 1)
    return F.when((F.size(in_array) == 1) & (in_object["end"] == 1), first)


def page_kind(status: Column, body_type: Column) -> Column:
    """'data', 'end' or 'error' for one response (see the module notes)."""
    return (
        F.when((status == 200) & (body_type == "["), F.lit("data"))
        .when((body_type == "{") & status.isin(200, 404), F.lit("end"))
        .otherwise(F.lit("error"))
    )


def response_facts(api_pages: DataFrame) -> DataFrame:
    """Per response, without its body: kind and record count, computed map-side while
    scanning so that no body ever travels through a shuffle for the page walk."""
    response = ["run_id", "feed", "request_date", "page", "attempt", "http_status"]
    typed = api_pages.select(*response, "body", json_type(F.col("body")).alias("_type"))
    kinds = typed.select(*response, "body", page_kind(F.col("http_status"), F.col("_type")).alias("kind"))
    return kinds.select(
        *response, "kind", F.when(F.col("kind") == "data", F.json_array_length("body")).cast("int").alias("records")
    )


def classified_pages(api_pages: DataFrame) -> DataFrame:
    """One row per (run_id, page): the final attempt's number, status, kind and record
    count, the number of attempts, and the run's feed and request date."""
    last = F.max_by(F.struct("attempt", "http_status", "kind", "records"), "attempt")
    return (
        response_facts(api_pages)
        .groupBy("run_id", "page")
        .agg(
            F.count(F.lit(1)).cast("int").alias("attempts"),
            last.alias("_last"),
            F.min("feed").alias("feed"),
            F.min("request_date").alias("request_date"),
        )
        .select(
            "run_id",
            "page",
            "feed",
            "request_date",
            "attempts",
            F.col("_last.attempt").alias("attempt"),
            F.col("_last.http_status").alias("http_status"),
            F.col("_last.kind").alias("kind"),
            F.col("_last.records").alias("records"),
        )
    )


def with_bodies(page_rows: DataFrame, api_pages: DataFrame) -> DataFrame:
    """Attach each final response's body to ``page_rows`` (keyed by run_id, page and
    attempt); only the pages that are needed are fetched from the log."""
    bodies = api_pages.select("run_id", "page", "attempt", "body")
    return page_rows.join(bodies, ["run_id", "page", "attempt"])


def classify_pages(api_pages: DataFrame) -> DataFrame:
    """Per run and page: attempts, final status, kind and record count."""
    return classified_pages(api_pages).select("run_id", "page", "attempts", "http_status", "kind", "records")


def page_retry_summary(api_pages: DataFrame) -> DataFrame:
    """Per run: responses, distinct pages, pages retried and pages whose final response
    failed (neither data nor end marker)."""
    per_page = classified_pages(api_pages)
    return per_page.groupBy("run_id").agg(
        F.sum("attempts").cast("bigint").alias("responses"),
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("attempts") > 1, True)).alias("retried_pages"),
        F.count(F.when(F.col("kind") == "error", True)).alias("failed_pages"),
    )


# --- runs ------------------------------------------------------------------------------


def _walk_ends(pages: DataFrame) -> DataFrame:
    """Per run: ``walk_end``, the first page where the walk stops (a non-data page or a
    missing page), and what stopped it."""
    present = pages.select("run_id", "page")
    candidates = present.select("run_id", (F.col("page") + 1).alias("page")).unionByName(
        present.select("run_id").distinct().withColumn("page", F.lit(1))
    )
    first_gap = (
        candidates.join(present, ["run_id", "page"], "left_anti")
        .groupBy("run_id")
        .agg(F.min("page").alias("first_gap"))
    )
    first_stop = (
        pages.where(F.col("kind") != "data")
        .groupBy("run_id")
        .agg(F.min_by(F.struct("page", "kind"), "page").alias("_stop"))
        .select("run_id", F.col("_stop.page").alias("first_stop"), F.col("_stop.kind").alias("stop_kind"))
    )
    stops_first = F.col("first_stop").isNotNull() & (F.col("first_stop") < F.col("first_gap"))
    return first_gap.join(first_stop, "run_id", "left").select(
        "run_id",
        F.when(stops_first, F.col("first_stop")).otherwise(F.col("first_gap")).alias("walk_end"),
        F.when(stops_first, F.col("stop_kind")).alias("stop_kind"),
    )


def run_walks(api_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(classified pages, per-run walk ends) for reuse by several reports.

    The page facts feed several branches of every plan (gaps, stops, record sums, the
    pages to decode). They are checkpointed once to the shared checkpoint folder, so the
    response log's bodies are scanned and parsed once instead of once per branch; the
    facts are a few small columns per page, far smaller than the log."""
    pages = classified_pages(api_pages).checkpoint(eager=True)
    # One row per run, also used by several branches: computed once as well.
    return pages, _walk_ends(pages).checkpoint(eager=True)


def run_outcome(api_pages: DataFrame) -> DataFrame:
    """Per run: status ('ok', 'empty', 'error'), data pages walked, their records, and
    the last walked page that has a response."""
    pages, walks = run_walks(api_pages)
    return run_outcomes(pages, walks)


def run_outcomes(pages: DataFrame, walks: DataFrame) -> DataFrame:
    """Per run outcome from classified pages and their walk ends (see ``run_walks``)."""
    per_run = pages.groupBy("run_id").agg(F.min("feed").alias("feed"), F.min("request_date").alias("request_date"))
    walked_records = (
        pages.join(walks.select("run_id", "walk_end"), "run_id")
        .where(F.col("page") < F.col("walk_end"))
        .groupBy("run_id")
        .agg(F.sum("records").alias("records"))
    )
    end = F.col("walk_end")
    status = (
        F.when((F.col("stop_kind") == "end") & (end == 1), F.lit("empty"))
        .when(F.col("stop_kind") == "end", F.lit("ok"))
        .otherwise(F.lit("error"))
    )
    last_page = F.when(F.col("stop_kind").isNotNull(), end).when(end > 1, end - 1)
    return (
        per_run.join(walks, "run_id")
        .join(walked_records, "run_id", "left")
        .select(
            "run_id",
            "feed",
            "request_date",
            status.alias("status"),
            (end - 1).cast("int").alias("data_pages"),
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            last_page.cast("int").alias("last_page"),
        )
    )


def latest_run_per_day(api_pages: DataFrame) -> DataFrame:
    """Per feed and request date: runs, the newest run and its status, and the newest
    ok run (the one whose data is stored)."""
    outcomes = run_outcome(api_pages)
    return outcomes.groupBy("feed", "request_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max("run_id").alias("latest_run_id"),
        F.max_by("status", "run_id").alias("latest_status"),
        F.max(F.when(F.col("status") == "ok", F.col("run_id"))).alias("loaded_run_id"),
    )


# --- records ---------------------------------------------------------------------------


def records_of(data_pages: DataFrame, keep: list[str], original: bool = False) -> DataFrame:
    """Explode data-page bodies into one row per array element.

    ``position`` is the 0-based index in the page. Text fields are null unless they are
    JSON strings; ``price`` is null unless it is a JSON integer that fits 64 bits. Other
    fields are ignored. With ``original``, ``record`` holds the element's JSON text.
    """
    # Elements are split as text and parsed one by one, so an odd one costs no other record.
    exploded = data_pages.select(*keep, F.posexplode(F.from_json("body", "array<string>")).alias("position", "record"))
    parsed = exploded.withColumn("_variant", F.try_parse_json("record"))
    # A record that repeats a field name is no variant; there the last value counts.
    repeats = F.col("_variant").isNull() & F.col("record").startswith("{")
    parsed = parsed.withColumn("_last", F.when(repeats, F.from_json("record", "client string, purchase_date string, product string, price bigint")))

    def field(name: str, kind: str, spark_type: str) -> Column:
        value = F.try_variant_get("_variant", f"$.{name}", "variant")
        typed = F.when(F.schema_of_variant(value) == kind, F.try_variant_get("_variant", f"$.{name}", spark_type))
        return F.coalesce(typed, F.col("_last")[name]).alias(name)

    return parsed.select(
        *keep,
        F.col("position").cast("int").alias("position"),
        *(["record"] if original else []),
        *[field(name, "STRING", "string") for name in ("client", "purchase_date", "product")],
        field("price", "BIGINT", "bigint"),
    )


def decode_json_pages(api_pages: DataFrame, original: bool = False) -> DataFrame:
    """Every stored data response (status 200, JSON array body), any attempt, as one row
    per record."""
    data = api_pages.where((F.col("http_status") == 200) & (json_type(F.col("body")) == "["))
    return records_of(data, ["run_id", "page", "attempt"], original)


def reject_reason() -> Column:
    """Why a decoded record does not fit the four-field purchase schema, or null."""
    fields = ["client", "purchase_date", "product", "price"]
    missing = F.lit(False)
    for f in fields:
        missing = missing | F.col(f).isNull()
    in_range = F.col("price").between(INT_MIN, INT_MAX)
    return F.when(missing, F.lit("missing field")).when(~in_range, F.lit("price out of range"))


def conform(records: DataFrame) -> DataFrame:
    """Add ``reject_reason`` and narrow ``price`` to a 32-bit int, null unless the
    record conforms."""
    reason = reject_reason()
    return records.withColumn("reject_reason", reason).withColumn(
        "price", F.when(F.col("reject_reason").isNull(), F.col("price")).cast("int")
    )


def conform_records(api_pages: DataFrame) -> DataFrame:
    """Decoded records fitted to the purchase schema, with the reason for any reject."""
    return conform(decode_json_pages(api_pages)).select(
        "run_id", "page", "attempt", "position", "client", "purchase_date", "product", "price", "reject_reason"
    )


def rejected_records(api_pages: DataFrame) -> DataFrame:
    """Decoded records that don't fit the purchase schema: their place, their original JSON
    text and the reason."""
    return conform(decode_json_pages(api_pages, original=True)).where("reject_reason is not null").select(
        "run_id", "page", "attempt", "position", "record", "reject_reason"
    )


def walked_data_pages(pages: DataFrame, walks: DataFrame, runs: DataFrame) -> DataFrame:
    """Final data pages walked by the chosen ``runs`` (a frame with ``run_id``), without
    bodies (see ``with_bodies``)."""
    return (
        pages.join(runs.select("run_id"), "run_id")
        .join(walks.select("run_id", "walk_end"), "run_id")
        .where((F.col("page") < F.col("walk_end")) & (F.col("kind") == "data"))
        .select("run_id", "page", "attempt")
    )


def loaded_runs(outcomes: DataFrame) -> DataFrame:
    """The newest ok run of each feed-day: (feed, request_date, run_id)."""
    return (
        outcomes.where(F.col("status") == "ok")
        .groupBy("feed", "request_date")
        .agg(F.max("run_id").alias("run_id"))
    )


def loaded_records(api_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded runs, their records) where records are every element of the newest ok
    run's data pages, repeated records kept, with ``reject_reason`` and 32-bit price."""
    pages, walks = run_walks(api_pages)
    runs = loaded_runs(run_outcomes(pages, walks))
    data = with_bodies(walked_data_pages(pages, walks, runs), api_pages).join(runs, "run_id")
    records = records_of(data, ["run_id", "feed", "request_date", "page"])
    return runs, conform(records)


def conforming_loaded_records(api_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    runs, records = loaded_records(api_pages)
    return runs, records.where(F.col("reject_reason").isNull())


def daily_sales_totals(api_pages: DataFrame) -> DataFrame:
    """Per loaded feed-day: conforming records and their total price (0 when none)."""
    runs, records = conforming_loaded_records(api_pages)
    totals = records.groupBy("feed", "request_date").agg(
        F.count(F.lit(1)).alias("records"), F.sum("price").alias("total_price")
    )
    return runs.select("feed", "request_date").join(totals, ["feed", "request_date"], "left").select(
        "feed",
        "request_date",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("total_price", F.lit(0)).cast("bigint").alias("total_price"),
    )


def sales_per_product(api_pages: DataFrame) -> DataFrame:
    """Conforming loaded records and their total price per product text."""
    _, records = conforming_loaded_records(api_pages)
    return records.groupBy("product").agg(
        F.count(F.lit(1)).alias("records"), F.sum("price").cast("bigint").alias("total_price")
    )


def top_clients_by_spend(api_pages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clients with the largest total purchase price over all loaded days."""
    _, records = conforming_loaded_records(api_pages)
    per_client = records.groupBy("client").agg(
        F.count(F.lit(1)).alias("records"), F.sum("price").cast("bigint").alias("total_price")
    )
    return top_k(per_client, k, [F.desc("total_price"), F.asc("client")])


def client_name_variants(api_pages: DataFrame) -> DataFrame:
    """Client names in the loaded records that differ only by letter case or trailing
    blanks, grouped under their folded form, with every spelling and its record count;
    a worklist for cleaning the client dimension."""
    _, records = conforming_loaded_records(api_pages)
    spellings = records.groupBy("client").agg(F.count(F.lit(1)).alias("records"))
    folded = spellings.withColumn("folded_name", F.lower(F.rtrim("client")))
    return (
        folded.groupBy("folded_name")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sum("records").cast("bigint").alias("records"),
            F.sort_array(F.collect_list("client")).alias("variants"),
        )
        .where(F.col("spellings") >= 2)
    )


def feed_page_latency(api_pages: DataFrame) -> DataFrame:
    """Per feed and request day, the loaded run's number of responses and the seconds
    from its first to its last response, to spot slow or stalled API days."""
    pages, walks = run_walks(api_pages)
    runs = loaded_runs(run_outcomes(pages, walks))
    timing = api_pages.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("responses"),
        ((F.max(F.unix_micros("fetched_at")) - F.min(F.unix_micros("fetched_at"))) / F.lit(1e6)).alias("seconds"),
    )
    return runs.join(timing, "run_id").select("feed", "request_date", "run_id", "responses", "seconds")


def records_date_mismatch(api_pages: DataFrame) -> DataFrame:
    """Loaded records whose purchase date differs from their request date, counted per
    feed, request date and purchase date."""
    _, records = conforming_loaded_records(api_pages)
    return (
        records.where(F.col("purchase_date") != F.col("request_date"))
        .groupBy("feed", "request_date", "purchase_date")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def repeated_records(api_pages: DataFrame) -> DataFrame:
    """Records occurring two or more times within a feed-day's loaded run."""
    _, records = conforming_loaded_records(api_pages)
    keys = ["feed", "request_date", "client", "purchase_date", "product", "price"]
    return records.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def reload_differences(api_pages: DataFrame) -> DataFrame:
    """For each feed-day with two or more ok runs, the records that the newest one holds more or
    less often than the one before it. Nulls equal nulls; where a record stands doesn't matter."""
    pages, walks = run_walks(api_pages)
    ok = run_outcomes(pages, walks).where("status = 'ok'").select("feed", "request_date", "run_id")
    newest = ok.groupBy("feed", "request_date").agg(F.max("run_id").alias("new_run"))
    earlier = ok.join(newest, ["feed", "request_date"]).where("run_id < new_run")
    compared = earlier.groupBy("feed", "request_date", "new_run").agg(F.max("run_id").alias("old_run")).select(
        "feed", "request_date",
        F.inline(F.array(
            F.struct(F.col("new_run").alias("run_id"), F.lit(1).alias("_new"), F.lit(0).alias("_old")),
            F.struct(F.col("old_run").alias("run_id"), F.lit(0).alias("_new"), F.lit(1).alias("_old")),
        )),
    )
    data = with_bodies(walked_data_pages(pages, walks, compared), api_pages)
    records = records_of(data, ["run_id"]).join(compared, "run_id")
    return (
        records.groupBy("feed", "request_date", "client", "purchase_date", "product", "price")
        .agg(F.sum("_old").alias("old_copies"), F.sum("_new").alias("new_copies"))
        .where("old_copies <> new_copies")
    )


def approx_distinct_clients_per_day(api_pages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct clients per loaded feed-day (HyperLogLog++, relative standard
    deviation ``rsd``)."""
    runs, records = conforming_loaded_records(api_pages)
    sketches = records.groupBy("feed", "request_date").agg(F.approx_count_distinct("client", rsd).alias("approx_clients"))
    return runs.select("feed", "request_date").join(sketches, ["feed", "request_date"], "left").select(
        "feed", "request_date", F.coalesce("approx_clients", F.lit(0)).cast("bigint").alias("approx_clients")
    )


# --- the same results in plain SQL (tables registered under their own names) ----------

# Common table expressions shared by the statements below: final responses (fin, cls),
# the walk (seq, walk, outcome), the newest ok runs (loaded) and their records
# (decoded, and the conforming ones in good).
PAGE_WALK_SQL = """
WITH fin AS (
  SELECT run_id, page, CAST(count(*) AS INTEGER) AS attempts,
         arg_max(http_status, attempt) AS http_status, arg_max(body, attempt) AS body,
         min(feed) AS feed, min(request_date) AS request_date
  FROM api_pages GROUP BY run_id, page
), typed AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END AS jtype FROM fin
), cls AS (
  SELECT run_id, page, feed, request_date, attempts, http_status, body,
         CASE WHEN http_status = 200 AND jtype = 'ARRAY' THEN 'data'
              WHEN jtype = 'OBJECT' AND http_status IN (200, 404) THEN 'end'
              ELSE 'error' END AS kind,
         CASE WHEN http_status = 200 AND jtype = 'ARRAY' THEN CAST(json_array_length(body) AS INTEGER) END AS records
  FROM typed
), seq AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY page) AS rn FROM cls
), walk AS (
  SELECT run_id, min(feed) AS feed, min(request_date) AS request_date,
         coalesce(min(CASE WHEN page <> rn THEN rn WHEN kind <> 'data' THEN page END), max(page) + 1) AS walk_end
  FROM seq GROUP BY run_id
), outcome AS (
  SELECT w.run_id, w.feed, w.request_date,
         CASE WHEN e.kind = 'end' AND w.walk_end = 1 THEN 'empty'
              WHEN e.kind = 'end' THEN 'ok' ELSE 'error' END AS status,
         CAST(w.walk_end - 1 AS INTEGER) AS data_pages,
         CAST(coalesce((SELECT sum(c.records) FROM cls c
                         WHERE c.run_id = w.run_id AND c.page < w.walk_end), 0) AS BIGINT) AS records,
         CAST(CASE WHEN e.page IS NOT NULL THEN w.walk_end WHEN w.walk_end > 1 THEN w.walk_end - 1 END AS INTEGER) AS last_page,
         w.walk_end
  FROM walk w LEFT JOIN cls e ON e.run_id = w.run_id AND e.page = w.walk_end
), loaded AS (
  SELECT feed, request_date, max(run_id) AS run_id FROM outcome WHERE status = 'ok' GROUP BY 1, 2
), loaded_pages AS (
  SELECT c.run_id, l.feed, l.request_date, c.page, c.body
  FROM cls c JOIN loaded l ON l.run_id = c.run_id JOIN outcome o ON o.run_id = c.run_id
  WHERE c.page < o.walk_end AND c.kind = 'data'
), elements AS (
  SELECT run_id, feed, request_date, page, unnest(from_json(body, '["json"]')) AS e FROM loaded_pages
), decoded AS (
  SELECT run_id, feed, request_date, page,
         CASE WHEN json_type(e, '$.client') = 'VARCHAR' THEN json_extract_string(e, '$.client') END AS client,
         CASE WHEN json_type(e, '$.purchase_date') = 'VARCHAR' THEN json_extract_string(e, '$.purchase_date') END AS purchase_date,
         CASE WHEN json_type(e, '$.product') = 'VARCHAR' THEN json_extract_string(e, '$.product') END AS product,
         CASE WHEN json_type(e, '$.price') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(e, '$.price') AS BIGINT) END AS price
  FROM elements
), good AS (
  SELECT feed, request_date, client, purchase_date, product, CAST(price AS INTEGER) AS price
  FROM decoded
  WHERE client IS NOT NULL AND purchase_date IS NOT NULL AND product IS NOT NULL
    AND price BETWEEN -2147483648 AND 2147483647
)
"""

CLASSIFY_PAGES_SQL = PAGE_WALK_SQL + "SELECT run_id, page, attempts, http_status, kind, records FROM cls\n"

PAGE_RETRY_SUMMARY_SQL = PAGE_WALK_SQL + """
SELECT run_id, CAST(sum(attempts) AS BIGINT) AS responses, count(*) AS pages,
       count(*) FILTER (WHERE attempts > 1) AS retried_pages,
       count(*) FILTER (WHERE kind = 'error') AS failed_pages
FROM cls GROUP BY run_id
"""

RUN_OUTCOME_SQL = PAGE_WALK_SQL + """
SELECT run_id, feed, request_date, status, data_pages, records, last_page FROM outcome
"""

LATEST_RUN_PER_DAY_SQL = PAGE_WALK_SQL + """
SELECT feed, request_date, count(*) AS runs, max(run_id) AS latest_run_id,
       arg_max(status, run_id) AS latest_status,
       max(run_id) FILTER (WHERE status = 'ok') AS loaded_run_id
FROM outcome GROUP BY 1, 2
"""

DAILY_SALES_TOTALS_SQL = PAGE_WALK_SQL + """
SELECT l.feed, l.request_date, count(g.price) AS records, CAST(coalesce(sum(g.price), 0) AS BIGINT) AS total_price
FROM loaded l LEFT JOIN good g ON g.feed = l.feed AND g.request_date = l.request_date
GROUP BY 1, 2
"""

SALES_PER_PRODUCT_SQL = PAGE_WALK_SQL + """
SELECT product, count(*) AS records, CAST(sum(price) AS BIGINT) AS total_price FROM good GROUP BY product
"""

TOP_CLIENTS_BY_SPEND_SQL = PAGE_WALK_SQL + """
SELECT client, count(*) AS records, CAST(sum(price) AS BIGINT) AS total_price
FROM good GROUP BY client ORDER BY total_price DESC, client LIMIT 10
"""

RECORDS_DATE_MISMATCH_SQL = PAGE_WALK_SQL + """
SELECT feed, request_date, purchase_date, count(*) AS records
FROM good WHERE purchase_date <> request_date GROUP BY 1, 2, 3
"""

REPEATED_RECORDS_SQL = PAGE_WALK_SQL + """
SELECT feed, request_date, client, purchase_date, product, price, count(*) AS copies
FROM good GROUP BY 1, 2, 3, 4, 5, 6 HAVING count(*) >= 2
"""

_DECODE = """
WITH arrays AS (
  SELECT run_id, page, attempt, from_json(body, '["json"]') AS arr
  FROM api_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
), elements AS (
  SELECT run_id, page, attempt, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS position, unnest(arr) AS e
  FROM arrays
), decoded AS (
  SELECT run_id, page, attempt, position,
         CASE WHEN json_type(e, '$.client') = 'VARCHAR' THEN json_extract_string(e, '$.client') END AS client,
         CASE WHEN json_type(e, '$.purchase_date') = 'VARCHAR' THEN json_extract_string(e, '$.purchase_date') END AS purchase_date,
         CASE WHEN json_type(e, '$.product') = 'VARCHAR' THEN json_extract_string(e, '$.product') END AS product,
         CASE WHEN json_type(e, '$.price') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(e, '$.price') AS BIGINT) END AS price
  FROM elements
)
"""

DECODE_JSON_PAGES_SQL = _DECODE + "SELECT * FROM decoded\n"

CONFORM_RECORDS_SQL = _DECODE + """
SELECT run_id, page, attempt, position, client, purchase_date, product,
       CASE WHEN client IS NULL OR purchase_date IS NULL OR product IS NULL OR price IS NULL THEN NULL
            WHEN price BETWEEN -2147483648 AND 2147483647 THEN CAST(price AS INTEGER) END AS price,
       CASE WHEN client IS NULL OR purchase_date IS NULL OR product IS NULL OR price IS NULL THEN 'missing field'
            WHEN price NOT BETWEEN -2147483648 AND 2147483647 THEN 'price out of range' END AS reject_reason
FROM decoded
"""

CLIENT_NAME_VARIANTS_SQL = PAGE_WALK_SQL + """
, spellings AS (SELECT client, count(*) AS records FROM good GROUP BY client)
SELECT lower(rtrim(client)) AS folded_name, count(*) AS spellings, CAST(sum(records) AS BIGINT) AS records,
       list(client ORDER BY client) AS variants
FROM spellings GROUP BY 1 HAVING count(*) >= 2
"""

FEED_PAGE_LATENCY_SQL = PAGE_WALK_SQL + """
SELECT l.feed, l.request_date, l.run_id, count(*) AS responses,
       (max(epoch_us(a.fetched_at)) - min(epoch_us(a.fetched_at))) / CAST(1000000 AS DOUBLE) AS seconds
FROM loaded l JOIN api_pages a ON a.run_id = l.run_id
GROUP BY 1, 2, 3
"""

RELOAD_DIFFERENCES_SQL = PAGE_WALK_SQL + """
, ranked AS (
  SELECT run_id, feed, request_date, walk_end, row_number() OVER (PARTITION BY feed, request_date ORDER BY run_id DESC) AS age
  FROM outcome WHERE status = 'ok'
), compared AS (
  SELECT r.feed, r.request_date, r.age, unnest(from_json(c.body, '["json"]')) AS e
  FROM ranked r JOIN cls c ON c.run_id = r.run_id AND c.page < r.walk_end AND c.kind = 'data'
  WHERE r.age <= 2 AND EXISTS (SELECT 1 FROM ranked o WHERE o.feed = r.feed AND o.request_date = r.request_date AND o.age = 2)
), fields AS (
  SELECT feed, request_date, age,
         CASE WHEN json_type(e, '$.client') = 'VARCHAR' THEN json_extract_string(e, '$.client') END AS client,
         CASE WHEN json_type(e, '$.purchase_date') = 'VARCHAR' THEN json_extract_string(e, '$.purchase_date') END AS purchase_date,
         CASE WHEN json_type(e, '$.product') = 'VARCHAR' THEN json_extract_string(e, '$.product') END AS product,
         CASE WHEN json_type(e, '$.price') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(e, '$.price') AS BIGINT) END AS price
  FROM compared
)
SELECT feed, request_date, client, purchase_date, product, price,
       count(*) FILTER (WHERE age = 2) AS old_copies, count(*) FILTER (WHERE age = 1) AS new_copies
FROM fields GROUP BY 1, 2, 3, 4, 5, 6 HAVING old_copies <> new_copies
"""
