"""Tests for downloading, validating and landing the paginated feed. All responses are synthetic."""

import io
import json
import random
import urllib.error
import urllib.request
from collections import Counter

import pytest

from tests.support import make_timestamp, make_extract_df, collect_sorted_rows
from voltledger.jobs.landing import append_new_records
from voltledger.session import session_settings
from voltledger.sources.download import HttpPageFetcher, PagingConfig


def page(*names: str) -> str:
    return json.dumps({"result": {"records": [{"SigAgente": name} for name in names]}})


def make_responses_df(spark, *attempts: tuple):
    """Build an API responses DataFrame from (offset, body[, status[, resource_id]]) tuples."""

    def make_response(response_id, offset, body, status=200, resource_id="r"):
        return {
            "response_id": response_id,
            "resource_id": resource_id,
            "page_offset": offset,
            "fetched_at": make_timestamp(0),
            "http_status": status,
            "response_body": body,
        }

    return make_extract_df(
        spark,
        "api_pages",
        [make_response(i, *attempt) for i, attempt in enumerate(attempts)],
    )


def test_landing_resumes_without_data_loss_or_duplicates(spark, tmp_path, findings):
    responses_df = make_responses_df(
        spark, (0, page("a", "a")), (3, page("d")), (1, page("a", "c"))
    )
    landing_dir = tmp_path / "landing"
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        assert (
            append_new_records(
                responses_df.filter("response_id < 2"), str(landing_dir), findings
            ).count()
            == 2
        )
    # Simulate an interrupted run that committed only some of its files.
    min(landing_dir.glob("*.parquet")).unlink()
    for _ in range(2):
        landed_df = append_new_records(responses_df, str(landing_dir), findings)
        assert collect_sorted_rows(landed_df, "record_no", "sigagente") == list(
            enumerate("aacd")
        )


def make_fake_service(
    record_counts: dict[str, int], max_page_size: int, failing_offset: int | None = None
):
    """Return a fake fetcher that caps page size and fails the first two attempts at every third offset."""
    n_attempts = Counter()

    def fetch(resource_id, offset, limit):
        n_attempts[resource_id, offset] += 1
        if offset == failing_offset or (
            offset % 3 == 0 and n_attempts[resource_id, offset] <= 2
        ):
            return [(None, None), (200, '{"result": {"rec'), (503, "busy")][
                offset % 9 // 3
            ]
        record_numbers = range(
            offset, min(offset + min(limit, max_page_size), record_counts[resource_id])
        )
        return 200, json.dumps(
            {"result": {"records": [{"SigAgente": n} for n in record_numbers]}}
        )

    return fetch


PAGING = PagingConfig(
    page_size=10, max_attempts=3, first_wait_seconds=0, max_connections=4
)


def make_initial_offsets(spark, resource_ids):
    rows = [(resource_id, 0) for resource_id in resource_ids]
    return spark.createDataFrame(rows, "resource_id string, next_offset long")


def test_fetcher_sends_pagination_params_and_returns_errors_as_failed_attempts(
    monkeypatch,
):
    response = io.BytesIO("olá".encode())
    response.status = 200
    outcomes = iter(
        [response, urllib.error.HTTPError("", 429, "", None, None), TimeoutError()]
    )
    requests = []

    def fake_urlopen(url, timeout):
        requests.append((url, timeout))
        outcome = next(outcomes)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    fetch = HttpPageFetcher("https://feed.invalid/search")
    attempts = [fetch("a b", 5, PagingConfig().page_size) for _ in range(3)]
    assert attempts == [(200, "olá"), (429, None), (None, None)]
    assert requests[0] == (
        "https://feed.invalid/search?resource_id=a+b&limit=32000&offset=5",
        60,
    )
