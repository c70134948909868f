"""Offline tests for HTTP fetching. All URLs and tokens are fake."""

import dataclasses
import io
import json
import urllib.error
import urllib.request
from collections import Counter
from datetime import date

import pytest

from tallymill.plans.market.weekly_job import GMV_TABLE, run_competitor_job
from tallymill.sources import web
from tallymill.sources.feeds import VENDOR_FEED, read_responses
from tallymill.streaming.vendor_weeks import LIVE_GMV_TABLE, update_vendor_weeks
from tests.compare import assert_rows

WEEK = date(2025, 7, 6)


def test_requests_cover_every_period_and_omit_token_value(spark):
    endpoint = web.Endpoint(
        "sales", "https://sales.invalid/v1?region=eu", "SALES_TOKEN"
    )
    requests_df = web.SALES_API.requests(spark, [endpoint], WEEK, date(2025, 7, 7))
    assert_rows(
        requests_df.select("url", "token_variable", "timeout"),
        [(f"{endpoint.url}&date=2025-07-0{day}", "SALES_TOKEN", 60) for day in (6, 7)],
    )


def test_transient_errors_are_retried_twice_and_all_attempts_are_saved(
    spark, warehouse, tmp_path
):
    statuses = {
        "good": [200],
        "flaky": [None, 429, 200],
        "down": [503] * 9,
        "locked": [401] * 9,
    }
    call_counts = Counter()

    def transport(request, headers):
        source = request["source"]
        if headers != {"Authorization": f"Bearer token-of-{source}"}:
            return 403, ""
        call_counts[source] += 1
        if (status := statuses[source][call_counts[source] - 1]) is None:
            raise TimeoutError
        return status, json.dumps({"data": [{"category": "Toys", "gmv": 5}]})

    endpoints = [
        web.Endpoint(name, f"https://{name}.invalid", name) for name in statuses
    ]
    client = web.Client(transport, token="token-of-{}".format, pause_seconds=0)
    attempts_df = web.fetch(
        web.VENDOR_API.requests(spark, endpoints, WEEK, WEEK), client, 2
    )
    web.land_attempts(attempts_df, VENDOR_FEED, str(tmp_path / "landing"))

    responses_df = read_responses(spark, str(tmp_path / "landing"), VENDOR_FEED)
    expected_attempts = [("good", 1), ("flaky", 3), ("down", 3), ("locked", 1)]
    assert_rows(responses_df.groupBy("vendor_source").count(), expected_attempts)
    assert responses_df.select("payload_id").distinct().count() == 8
    run_competitor_job(responses_df, warehouse)
    expected_totals = [(WEEK, "Toys", name, 5.0) for name in ("good", "flaky")]
    assert_rows(GMV_TABLE.read(warehouse), expected_totals)
    update_vendor_weeks(
        str(tmp_path / "landing"), warehouse, str(tmp_path / "checkpoint")
    )
    assert_rows(LIVE_GMV_TABLE.read(warehouse).drop("records"), expected_totals)


def test_pagination_continues_past_failed_page_and_stops_after_repeated_failures(spark):
    def transport(request, headers):
        page = int(request["url"].rpartition("&page=")[2])
        if request["source"] == "dead" or page == 2:
            return 404, ""
        return (200, f"page {page}") if page <= 4 else (204, "")

    endpoints = [
        web.Endpoint(name, f"https://{name}.invalid", name) for name in ("live", "dead")
    ]
    api = dataclasses.replace(web.SALES_API, page_parameter="page")
    attempts_df = web.fetch(
        api.requests(spark, endpoints, WEEK, WEEK), web.Client(transport, str)
    )
    expected_pages = [("live", body) for body in ("page 1", "", "page 3", "page 4")]
    assert_rows(
        attempts_df.select("source", "body"), expected_pages + [("dead", "")] * 3
    )


def test_http_get_returns_error_response_and_omits_token_on_redirect(monkeypatch):
    def fake_urlopen(http_request, timeout):
        assert (timeout, http_request.headers) == (9, {})
        assert http_request.unredirected_hdrs == {"Authorization": "Bearer x"}
        raise urllib.error.HTTPError(
            http_request.full_url, 429, "", {}, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    request = {"url": "https://sales.invalid", "timeout": 9}
    assert web.http_get(request, {"Authorization": "Bearer x"}) == (429, "slow down")


def test_missing_token_error_includes_env_var_name(monkeypatch):
    monkeypatch.delenv("SALES_TOKEN", raising=False)
    with pytest.raises(KeyError, match="SALES_TOKEN"):
        web.environment_token("SALES_TOKEN")
