"""Fetching a paged sales API on the executors.

A request asks for one feed-day. Its run fetches pages 1, 2, ... until the API answers
with a JSON object (the end marker), or an error. Every HTTP
response becomes one row of the response log, in the same shape as ``api_pages``
(``run_id, feed, request_date, page, attempt, http_status, body, fetched_at``), so every
report and load in ``rentlake.plans`` applies to freshly fetched data unchanged.

Requests are spread over tasks (``fetch_responses`` fans a DataFrame of requests out with
``mapInPandas``; ``PagedApiDataSource`` makes one input partition per date). Within one
request the pages are fetched in order, since the next page is only known to exist once
the current one has been read. Fetching is the one place where Python runs per page; the
responses should be written out (``land_responses``) before they are used more than once,
because every Spark action would otherwise fetch again.

Retries: 429 and 5xx answers and network failures are retried until ``max_attempts``
attempts were made (the first and three more), with exponential back-off; 401 and 403 stop the run at once; any other answer is final.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from rentlake.schemas import API_PAGES

FORMAT = "rentlake_paged_api"
NETWORK_ERROR = 599  # status recorded when no HTTP answer arrived (timeout, refused)
COLUMNS = API_PAGES.fieldNames()
RESPONSES_AT_ONCE = 100  # held in memory before they are handed on


@dataclass
class FetchSettings:
    """How to reach the API. ``token_env`` names an environment variable, read on the
    executor, that holds the value of the ``Authorization`` header. Paging goes on until the
    end marker or a failure; a run that needs more than ``max_pages``, where given, fails."""

    url: str = ""
    token_env: str | None = None
    transport: str = "http"
    max_pages: int | None = None
    max_attempts: int = 4
    timeout: float = 30.0
    backoff: float = 1.0

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> FetchSettings:
        return cls(**json.loads(text))


class HttpTransport:
    """GET ``url?date=..&page=..`` with the token header; returns (status, body)."""

    def __init__(self, settings: FetchSettings):
        self.settings = settings
        token = os.environ.get(settings.token_env, "") if settings.token_env else ""
        self.headers = {"Authorization": token} if token else {}

    def get(self, feed: str, date: str, page: int, attempt: int) -> tuple[int, str]:
        query = urllib.parse.urlencode({"date": date, "page": page})
        url = self.settings.url.format(feed=urllib.parse.quote(feed or ""))
        request = urllib.request.Request(f"{url}?{query}", headers=self.headers)
        try:
            with urllib.request.urlopen(request, timeout=self.settings.timeout) as answer:
                return answer.status, answer.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as failure:
            return failure.code, failure.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError) as failure:
            return NETWORK_ERROR, str(failure)


class FileTransport:
    """Replays recorded answers from ``<root>/<feed>/<date>/<page>.<attempt>``: the first
    line is the status, the rest the body. A later attempt without its own file repeats
    the last recorded one; a page without any file answers 404 with an end marker."""

    def __init__(self, root: str):
        self.root = root

    def get(self, feed: str, date: str, page: int, attempt: int) -> tuple[int, str]:
        folder = os.path.join(self.root, feed or "", date)
        for n in range(attempt, 0, -1):
            path = os.path.join(folder, f"{page}.{n}")
            if os.path.exists(path):
                with open(path, encoding="utf-8") as f:
                    status, _, body = f.read().partition("\n")
                return int(status), body
        return 404, json.dumps({"message": "You requested page that doesn't exist"})


def make_transport(settings: FetchSettings):
    if settings.transport.startswith("files:"):
        return FileTransport(settings.transport[len("files:") :])
    return HttpTransport(settings)


def _retryable(status: int) -> bool:
    return status == 429 or status >= 500


def _is_data(status: int, body: str) -> bool:
    if status != 200:
        return False
    try:
        return isinstance(json.loads(body), list)
    except ValueError:
        return False


def fetch_run(transport, settings: FetchSettings, run_id: int, feed: str, date: str) -> Iterator[tuple]:
    """Every response of one run, in fetch order."""
    for page in itertools.count(1):
        if settings.max_pages is not None and page > settings.max_pages:
            raise RuntimeError(f"{feed} {date}: no end marker within max_pages={settings.max_pages} pages")
        for attempt in range(1, settings.max_attempts + 1):
            status, body = transport.get(feed, date, page, attempt)
            yield (run_id, feed, date, page, attempt, status, body, dt.datetime.now(dt.timezone.utc))
            if not _retryable(status) or attempt == settings.max_attempts:
                break
            time.sleep(settings.backoff * 2 ** (attempt - 1))
        if not _is_data(status, body):
            return


def fetch_responses(
    requests: DataFrame,
    settings: FetchSettings,
    partitions: int | None = None,
    transport_for: Callable[[FetchSettings], object] = make_transport,
) -> DataFrame:
    """Fetch every request (columns ``run_id, feed, date``) on the executors and return
    the response log. Requests are spread round-robin over ``partitions`` tasks. In each task
    ``transport_for`` makes what answers ``get(feed, date, page, attempt)`` with a status and a body."""
    from rentlake.session import ship_library

    ship_library()
    encoded = settings.to_json()

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conf = FetchSettings.from_json(encoded)
        transport = transport_for(conf)
        for batch in batches:
            for request in batch.itertuples(index=False):
                run = fetch_run(transport, conf, int(request.run_id), request.feed, request.date)
                while rows := list(itertools.islice(run, RESPONSES_AT_ONCE)):
                    yield pd.DataFrame(rows, columns=COLUMNS)

    spread = requests.select("run_id", "feed", "date")
    n = partitions or requests.sparkSession.sparkContext.defaultParallelism
    return spread.repartition(n).mapInPandas(fetch, API_PAGES)


def land_responses(responses: DataFrame, path: str) -> DataFrame:
    """Append fetched responses to the log at ``path`` (partitioned by request date) and
    return the stored rows, so later steps read them instead of fetching again."""
    responses.write.mode("append").partitionBy("request_date").parquet(path)
    spark = responses.sparkSession
    return spark.read.schema(API_PAGES).parquet(path).select(*COLUMNS)


class _DatePartition(InputPartition):
    def __init__(self, run_id: int, feed: str, date: str):
        super().__init__(run_id)
        self.run_id, self.feed, self.date = run_id, feed, date


class _PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.settings = FetchSettings.from_json(options["settings"])
        self.feed = options.get("feed", "")
        self.dates = [d.strip() for d in options["dates"].split(",") if d.strip()]
        self.first_run_id = int(options.get("first_run_id", "1"))

    def partitions(self):
        return [_DatePartition(self.first_run_id + i, self.feed, d) for i, d in enumerate(self.dates)]

    def read(self, partition: _DatePartition):
        transport = make_transport(self.settings)
        yield from fetch_run(transport, self.settings, partition.run_id, partition.feed, partition.date)


class PagedApiDataSource(DataSource):
    """``spark.read.format(FORMAT)`` with options ``settings`` (``FetchSettings.to_json``),
    ``feed``, ``dates`` (comma-separated ``yyyy-MM-dd``) and ``first_run_id``: one input
    partition, and one run, per date."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        return API_PAGES

    def reader(self, schema) -> DataSourceReader:
        return _PagedApiReader(self.options)


def read_dates(spark: SparkSession, settings: FetchSettings, feed: str, dates: list[str], first_run_id: int = 1) -> DataFrame:
    """The response log of one run per date of ``feed``, fetched in parallel."""
    from rentlake.session import ship_library

    ship_library()
    spark.dataSource.register(PagedApiDataSource)
    return (
        spark.read.format(FORMAT)
        .option("settings", settings.to_json())
        .option("feed", feed)
        .option("dates", ",".join(dates))
        .option("first_run_id", str(first_run_id))
        .load()
    )
