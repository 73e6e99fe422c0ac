"""Transports that fetch responses for a DataFrame of requests, from the live service or from recordings."""

import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, struct, to_json
from pyspark.sql.pandas.types import from_arrow_schema

from nimbostar.functions.times import epoch_to_timestamp
from nimbostar.operators.lookup import join_aggregate, lookup_optional
from nimbostar.schema import DEFAULT_ZONE, ddl
from nimbostar.sources.scratch import new_scratch_path
from nimbostar.sources.tables import Table
from nimbostar.sources.work_queue import process_pending_keys

REQUEST_COLUMNS = ("site", "execution_id", "api_name", "request_url")
RESPONSE_COLUMNS = ("fetched_at", "http_status", "body", "error_message")

# Takes a URL and a timeout in seconds, and returns the status and the body.
RequestSender = Callable[[str, float], tuple[int, str]]

_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "request_url": pa.string(),
        "sent_at": pa.int64(),
        "http_status": pa.int32(),
        "body": pa.string(),
        "error_message": pa.string(),
    }
)
_STORED_RESPONSE_SCHEMA = "_request string, fetched_at timestamp_ntz, http_status int, body string, error_message string"


class Transport(Protocol):
    def fetch(
        self, requests: DataFrame, checkpoint_dir: str | None = None
    ) -> DataFrame:
        """Add ``RESPONSE_COLUMNS`` to every request, whether or not it succeeds.

        A request has ``site``, ``execution_id``, ``api_name`` and ``request_url``. ``http_status`` is
        null if no HTTP response was received, and ``fetched_at`` is also null if the request was never sent.

        A transport may save its responses in ``checkpoint_dir`` and resume from them when given the same directory.
        """


@dataclass(frozen=True)
class RecordedTransport:
    """Replays recorded responses with a join, so there is no network latency or rate limiting."""

    responses: DataFrame

    def runs(self) -> DataFrame:
        """Return the recorded runs: ``site``, ``execution_id`` and an ``attempt`` number that orders them."""
        return self.responses.groupBy("site", "execution_id").agg(
            F.min("response_id").alias("attempt")
        )

    def fetch(
        self, requests: DataFrame, checkpoint_dir: str | None = None
    ) -> DataFrame:
        """Join each request to its latest response. IDs are matched first, so bodies are shuffled only once."""
        join_keys = ["site", "execution_id", "api_name"]
        latest_ids = self.responses.groupBy(*join_keys).agg(
            F.max("response_id").alias("response_id")
        )
        matched = join_aggregate(requests, latest_ids, join_keys, "left")
        return lookup_optional(
            matched, self.responses, "response_id", *RESPONSE_COLUMNS
        ).drop("response_id")


@dataclass(frozen=True)
class ResumableTransport:
    """Uses the work queue to add checkpointing to a transport that has none.

    The inner transport receives each distinct request once, in chunks of about ``chunk_requests``. Each chunk's
    responses are committed before the next starts. Requests are deduplicated on all ``REQUEST_COLUMNS`` (null-safe),
    so a restart skips completed work only if it reuses its execution IDs, as a replay of recorded runs does.
    """

    inner: Transport
    chunk_requests: int = 1_000_000

    def fetch(
        self, requests: DataFrame, checkpoint_dir: str | None = None
    ) -> DataFrame:
        spark = requests.sparkSession
        keyed_df = requests.withColumn("_request", to_json(struct(*REQUEST_COLUMNS)))
        response_table = Table(
            spark,
            checkpoint_dir or new_scratch_path(spark, "answers"),
            _STORED_RESPONSE_SCHEMA,
        )
        responses = process_pending_keys(
            keyed_df.select("_request"), self._ask, response_table, self.chunk_requests
        )
        return lookup_optional(keyed_df, responses, "_request", *RESPONSE_COLUMNS).drop(
            "_request"
        )

    def _ask(self, keys: DataFrame) -> DataFrame:
        requests = keys.withColumn(
            "_fields", from_json("_request", ddl(REQUEST_COLUMNS, "string"))
        )
        return self.inner.fetch(requests.select("_request", "_fields.*")).select(
            "_request", *RESPONSE_COLUMNS
        )


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the response status and body."""
    if urllib.parse.urlsplit(url).scheme not in ("http", "https"):
        raise ValueError("the service URL must start with http or https")
    try:
        response = urllib.request.urlopen(
            urllib.parse.quote(url, safe="%/:?&=,"), timeout=timeout
        )
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class HttpTransport:
    """Calls the live service once per distinct URL, without retries.

    ``pause`` is the mean interval in seconds between requests across the cluster. URLs are distributed over
    ``connections`` tasks, and each task spaces its requests ``pause * connections`` apart, so the rate limit holds
    for any number of executors. Keep ``spark.speculation`` off, or two copies of a task may run concurrently.

    Responses are committed in chunks of about ``chunk_requests`` per connection. A retried task resends that many
    requests, and a job restarted with the same ``checkpoint_dir`` fetches only the unfinished chunks.

    Executors read the access key from the environment variable named by ``key_variable``. The key never appears in
    a query plan, serialized task or table, and is redacted from response bodies and error messages.
    """

    key_variable: str | None = "NIMBOSTAR_ACCESS_KEY"
    timeout: float = 30.0
    pause: float = 0.1
    connections: int = 8
    zone: str = DEFAULT_ZONE
    send: RequestSender = http_get
    chunk_requests: int = 100

    def fetch(
        self, requests: DataFrame, checkpoint_dir: str | None = None
    ) -> DataFrame:
        spark = requests.sparkSession
        schema = from_arrow_schema(_RESPONSE_ARROW_SCHEMA).toDDL()
        client = _RateLimitedClient(
            self.send, self.key_variable, self.timeout, self.pause, self.connections
        )
        responses = process_pending_keys(
            requests.select("request_url").dropna(),
            lambda urls: urls.repartition(self.connections).mapInArrow(
                client.ask_all, schema
            ),
            Table(spark, checkpoint_dir or new_scratch_path(spark, "answers"), schema),
            self.connections * self.chunk_requests,
        )
        timestamped_df = responses.withColumn(
            "fetched_at", epoch_to_timestamp("sent_at", self.zone)
        )
        return lookup_optional(
            requests, timestamped_df, "request_url", *RESPONSE_COLUMNS
        )


class _RateLimitedClient(NamedTuple):
    """The executor-side client that ``HttpTransport`` runs in each task."""

    send: RequestSender
    key_variable: str | None
    timeout: float
    pause: float
    connections: int

    def ask_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        access_key = os.environ.get(self.key_variable) if self.key_variable else ""
        if access_key is None:
            raise RuntimeError(
                f"the executors have no access key in {self.key_variable}"
            )
        next_request_at = (
            time.monotonic() + self.pause * TaskContext.get().partitionId()
        )
        for batch in batches:
            responses = []
            for url in batch["request_url"].to_pylist():
                time.sleep(max(next_request_at - time.monotonic(), 0))
                next_request_at = time.monotonic() + self.pause * self.connections
                responses.append(
                    {
                        "request_url": url,
                        "sent_at": int(time.time()),
                        **self.ask(url, access_key),
                    }
                )
            yield pa.RecordBatch.from_pylist(responses, _RESPONSE_ARROW_SCHEMA)
        # Wait out the final interval so the next chunk's task also respects this connection's rate limit.
        time.sleep(max(next_request_at - time.monotonic(), 0))

    def ask(self, url: str, access_key: str) -> dict:
        encoded_key = urllib.parse.quote(access_key, safe="")

        def redact_key(text: str) -> str:
            return (
                text.replace(encoded_key, "***").replace(access_key, "***")
                if access_key
                else text
            )

        try:
            status, body = self.send(
                url.replace("?", f"?key={encoded_key}&", 1) if access_key else url,
                self.timeout,
            )
        except Exception as error:
            return {"error_message": redact_key(f"{type(error).__name__}: {error}")}
        return {"http_status": status, "body": redact_key(body)}
