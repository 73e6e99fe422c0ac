"""Tests for ResumableTransport, which wraps any transport in a work queue. Requests and responses are synthetic."""

from dataclasses import dataclass, field
from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from nimbostar.queries.snapshot import SCHEMAS
from nimbostar.sources.transport import RecordedTransport, ResumableTransport
from tests.support import table, collect_sorted_tuples

REQUESTS_SCHEMA = "entry_id int, site string, execution_id string, api_name string, request_url string"
NAMES = ["", 'Quote " and \\', "Đà", *(f"Place {i}" for i in range(9))]


@dataclass
class CountingTransport:
    inner: RecordedTransport
    chunks_left: int
    asked: list[tuple] = field(default_factory=list)

    def fetch(self, requests: DataFrame, progress: str | None = None) -> DataFrame:
        if not self.chunks_left:
            raise InterruptedError
        self.chunks_left -= 1
        self.asked += collect_sorted_tuples(requests, "api_name")
        return self.inner.fetch(requests)


def test_restart_fetches_only_pending_requests_and_matches_wrapped_transport(
    spark, tmp_path
):
    common_fields = {
        "site": "S1",
        "execution_id": "E1",
        "fetched_at": datetime(2025, 3, 9, 2, 30),
        "http_status": 200,
    }
    response_rows = [
        common_fields | {"response_id": i, "api_name": name, "body": name.upper()}
        for i, name in enumerate(NAMES[:-1])
    ]
    recorded_transport = RecordedTransport(
        table(spark, SCHEMAS["api_responses"], response_rows)
    )
    requests_df = table(
        spark,
        REQUESTS_SCHEMA,
        [(i, "S1", "E1", name, None) for i, name in enumerate([*NAMES, *NAMES, None])],
    )
    counting_transport = CountingTransport(recorded_transport, chunks_left=2)
    progress_path = str(tmp_path / "progress")
    transport = ResumableTransport(counting_transport, chunk_requests=5)

    with pytest.raises(InterruptedError):
        transport.fetch(requests_df, progress_path)
    assert 0 < len(counting_transport.asked) <= len(NAMES)

    counting_transport.chunks_left = len(NAMES)
    responses_df = transport.fetch(requests_df, progress_path)
    assert (
        len(counting_transport.asked)
        == len(set(counting_transport.asked))
        == len(NAMES) + 1
    )
    assert collect_sorted_tuples(responses_df) == collect_sorted_tuples(
        recorded_transport.fetch(requests_df), *responses_df.columns
    )
