"""Tests for response validation, HTTP fetching and the extract stage. The service, API key and responses are fake."""

import time
import urllib.error
import urllib.request
from io import BytesIO
from pathlib import Path

import pytest
from nimbostar.plans.land import land
from nimbostar.quality.responses import detect_response_schema_drift
from nimbostar.queries.snapshot import SCHEMAS
from nimbostar.sources.feed import read_daily_feeds
from nimbostar.sources.tables import Table
from nimbostar.sources.transport import http_get
from tests.samples import DAY, deliver
from tests.support import table, collect_sorted_tuples

SERVICE_URL = "https://service.example/now.json?lang=en"


def answers(spark, bodies):
    rows = [
        {"response_id": i, "run_date": DAY, "http_status": 200, "body": body}
        for i, body in enumerate(bodies)
    ]
    return table(spark, SCHEMAS["api_responses"], rows)


def test_schema_drift_handles_deep_nesting_and_uses_last_duplicate_key(spark):
    bodies = [
        '{"a": {"b": {"c": {"d": [{"x": 1}]}}}, "e": {}}',
        '{"n": 1.5, "N": null}',
        '{"n": 2, "N": null}',
    ]
    drift_df = detect_response_schema_drift(
        answers(spark, [*bodies, '{"n": 1, "n": "1"}', "{}", "[]"])
    )
    assert collect_sorted_tuples(
        drift_df, "leaf_path", "json_type", "responses", "day_responses"
    ) == [
        ("N", "null", 2, 5),
        ("a.b.c.d", "array", 1, 5),
        ("n", "number", 2, 5),
        ("n", "string", 1, 5),
    ]


def test_http_get_returns_error_responses_and_rejects_non_http_urls(monkeypatch):
    def raise_rate_limit_error(url, timeout):
        raise urllib.error.HTTPError(url, 429, "slow down", {}, BytesIO(url.encode()))

    monkeypatch.setattr(urllib.request, "urlopen", raise_rate_limit_error)
    url_prefix = "https://service.example/?q="
    assert http_get(f"{url_prefix}Mưa%20Bé", 1) == (
        429,
        f"{url_prefix}M%C6%B0a%20B%C3%A9",
    )
    with pytest.raises(ValueError, match="http or https"):
        http_get("file:///etc/hostname", 1)
