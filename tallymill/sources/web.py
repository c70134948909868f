"""Fetch feeds from their HTTP APIs, distributing the requests across executors."""

import itertools
import os
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from http.client import HTTPException
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.periods import build_calendar
from tallymill.session import ship_package
from tallymill.sources.feeds import (
    SALES_FEED,
    VENDOR_FEED,
    Feed,
    land_responses,
    record_count,
)
from tallymill.storage import materialize

Transport = Callable[[Mapping, Mapping[str, str]], tuple[int, str]]

_ATTEMPT_COLUMNS = (
    "payload_id bigint, source string, period date, fetched_at timestamp, http_status int, "
    "body string, attempt int"
)
_ATTEMPT_SCHEMA = pa.schema(
    {
        "payload_id": pa.int64(),
        "source": pa.string(),
        "period": pa.date32(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "body": pa.string(),
        "attempt": pa.int32(),
    }
)


@dataclass(frozen=True)
class Endpoint:
    """A source's API endpoint. Executors read its bearer token from the named env variable."""

    source: str
    url: str
    token_variable: str


@dataclass(frozen=True)
class Api:
    """Request settings for a feed: one request per ``step``, with the period and fixed parameters.

    If ``page_parameter`` is set, pagination starts at page 1 and ends on an empty 204 response.
    """

    feed: Feed
    step: str
    period_parameter: str
    parameters: Mapping[str, object]
    timeout_seconds: int
    page_parameter: str | None = None

    def requests(
        self,
        spark: SparkSession,
        endpoints: Sequence[Endpoint],
        first: date,
        last: date,
    ) -> DataFrame:
        """Build one request row per endpoint and period from ``first`` to ``last``."""

        def build_request(endpoint: Endpoint) -> Column:
            query = urlencode({**self.parameters, self.period_parameter: ""})
            url_prefix = f"{endpoint.url}{'&' if '?' in endpoint.url else '?'}{query}"
            return F.struct(
                F.lit(endpoint.source).alias("source"),
                F.concat(F.lit(url_prefix), F.col("period").cast("string")).alias(
                    "url"
                ),
                F.lit(endpoint.token_variable).alias("token_variable"),
                F.lit(self.timeout_seconds).alias("timeout"),
                F.lit(self.page_parameter).cast("string").alias("page_parameter"),
            )

        periods_df = build_calendar(spark, "period", first, last, self.step)
        return periods_df.select(
            "period", F.inline(F.array(*map(build_request, endpoints)))
        )


# Request parameters and timeouts (in seconds) for the sales and vendor APIs.
SALES_API = Api(SALES_FEED, "1 day", "date", {}, 60)
VENDOR_API = Api(
    VENDOR_FEED,
    "7 days",
    "week_ending",
    {"metrics": "traffic,gmv,pricing,inventory"},
    90,
)


def http_get(request: Mapping, headers: Mapping[str, str]) -> tuple[int, str]:
    """Send a GET request and return its status and body.

    This is the default transport. The token is not forwarded on redirects.
    """
    http_request = urllib.request.Request(request["url"])
    for name, value in headers.items():
        http_request.add_unredirected_header(name, value)
    try:
        response = urllib.request.urlopen(http_request, timeout=request["timeout"])
    except urllib.error.HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode(errors="replace")


def environment_token(variable: str) -> str:
    """Read a token from an environment variable.

    This is the default token provider. It keeps tokens out of query plans, logs and landed files.
    """
    if variable not in os.environ:
        raise KeyError(f"The executors lack the environment variable {variable}")
    return os.environ[variable]


@dataclass(frozen=True)
class Client:
    """HTTP client that retries on timeouts, connection errors and 408, 429 or 5xx responses.

    A page that still fails is skipped. Pagination stops after ``patience`` consecutive failed pages.
    """

    transport: Transport = http_get
    token: Callable[[str], str] = environment_token
    retries: int = 2
    pause_seconds: float = 5.0
    patience: float = 3

    def send_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send one partition's requests sequentially."""
        for batch in batches:
            for request in batch.to_pylist():
                for attempts in self._pages(request):
                    yield pa.RecordBatch.from_pylist(attempts, _ATTEMPT_SCHEMA)

    def _pages(self, request: Mapping) -> Iterator[list[dict]]:
        if request["page_parameter"] is None:
            yield list(self._attempts(request))
            return
        consecutive_failures = 0
        for page in itertools.count(1):
            url = f"{request['url']}&{urlencode({request['page_parameter']: page})}"
            *earlier_attempts, last_attempt = self._attempts({**request, "url": url})
            if last_attempt["http_status"] == 204 and not last_attempt["body"]:
                yield earlier_attempts
                return
            yield [*earlier_attempts, last_attempt]
            consecutive_failures = (
                0
                if last_attempt["http_status"] in range(200, 400)
                else consecutive_failures + 1
            )
            if consecutive_failures >= self.patience:
                return

    def _attempts(self, request: Mapping) -> Iterator[dict]:
        headers = {"Authorization": f"Bearer {self.token(request['token_variable'])}"}
        for attempt in range(self.retries + 1):
            time.sleep(self.pause_seconds * (2**attempt - 1))
            try:
                status, body = self.transport(request, headers)
            except (OSError, HTTPException):
                status, body = None, None
            yield {
                "payload_id": uuid.uuid4().int % 2**62,
                "source": request["source"],
                "period": request["period"],
                "fetched_at": datetime.now(UTC),
                "http_status": status,
                "body": body,
                "attempt": attempt + 1,
            }
            if status is not None and status < 500 and status not in (408, 429):
                return


def fetch(
    requests: DataFrame, client: Client = Client(), connections: int | None = None
) -> DataFrame:
    """Send the requests eagerly, at most ``connections`` at a time, and return one row per attempt.

    Responses are checkpointed so that downstream actions do not call the API again.
    """
    ship_package(requests.sparkSession)
    num_partitions = (
        connections or requests.sparkSession.sparkContext.defaultParallelism
    )
    return materialize(
        requests.repartition(num_partitions).mapInArrow(
            client.send_all, _ATTEMPT_COLUMNS
        )
    )


def periods_at_limit(attempts_df: DataFrame, feed: Feed, limit: int) -> list[date]:
    """Return the periods with a response that reached ``limit`` records and may be truncated."""
    at_limit_df = (
        attempts_df.filter(record_count(feed) >= limit).select("period").distinct()
    )
    return sorted(period for (period,) in at_limit_df.collect())


def land_attempts(attempts_df: DataFrame, feed: Feed, landing_dir: str) -> None:
    """Append all fetch attempts, including failures, to a feed's landing directory."""
    renamed_df = attempts_df.withColumnsRenamed(
        dict(zip(["period", "source"], feed.delivery))
    )
    land_responses(renamed_df, feed, landing_dir)
