"""Download the paginated feed on the executors.

The API does not report a resource's total record count, so the download runs in rounds.
Each round requests twice as many consecutive offset ranges as the previous one, in parallel, until
a range returns an empty page. Offset pagination assumes the source does not change mid-download.
"""

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce
from http.client import HTTPException, HTTPResponse
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
)
from pyspark.sql.pandas.types import from_arrow_schema

from voltledger.scratch import materialize

# Takes a resource ID, offset and limit; returns the HTTP status and body, each None if unavailable.
PageFetcher = Callable[[str, int, int], tuple[int | None, str | None]]

_ATTEMPT_SCHEMA = pa.schema(
    {
        "resource_id": pa.string(),
        "page_offset": pa.int64(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "response_body": pa.string(),
        "range_end": pa.int64(),
        "stopped": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PagingConfig:
    """Page size, concurrency and retry settings. Retries use exponential backoff."""

    page_size: int = 32_000
    max_attempts: int = 5
    first_wait_seconds: float = 1.0
    max_connections: int = 16


DEFAULT_PAGING = PagingConfig()


@dataclass(frozen=True)
class HttpPageFetcher:
    """Fetch a page via GET, with ``resource_id``, ``limit`` and ``offset`` as query parameters.

    Pass an ``opener`` to replace ``urlopen``, for example to sign requests or use a proxy.
    """

    url: str
    timeout_seconds: float = 60
    opener: Callable[..., HTTPResponse] | None = None

    def __call__(
        self, resource_id: str, offset: int, limit: int
    ) -> tuple[int | None, str | None]:
        params = {"resource_id": resource_id, "limit": limit, "offset": offset}
        query = urllib.parse.urlencode(params)
        request_url = f"{self.url}{'&' if '?' in self.url else '?'}{query}"
        open_url = self.opener or urllib.request.urlopen
        try:
            with open_url(request_url, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode()
        except urllib.error.HTTPError as exc:
            return exc.code, None
        except (OSError, HTTPException, UnicodeDecodeError):
            return None, None


def download_pages(
    resources_df: DataFrame,
    fetch_page: PageFetcher,
    paging: PagingConfig = DEFAULT_PAGING,
) -> DataFrame:
    """Fetch each ``resource_id`` starting at its ``next_offset``, and return one row per attempt.

    A page that exhausts its retries stops only its own resource and appears as a gap in the feed
    report. Pass that report's incomplete rows back to this function to resume.
    """
    round_dfs = []
    for round_index in count():
        range_index = explode(sequence(lit(0).cast("long"), lit(2**round_index - 1)))
        start = col("next_offset") + col("nth") * paging.page_size
        ranges_df = resources_df.withColumn("nth", range_index).select(
            "resource_id", start.alias("start")
        )
        # Checkpoint the responses so that a later executor failure does not repeat any requests.
        attempts_df = materialize(
            ranges_df.repartition(paging.max_connections).mapInArrow(
                partial(_fetch_ranges, fetch_page, paging),
                from_arrow_schema(_ATTEMPT_SCHEMA),
            )
        )
        round_dfs.append(attempts_df.drop("range_end", "stopped"))
        resources_df = (
            attempts_df.groupBy("resource_id")
            .agg(
                F.max("range_end").alias("next_offset"),
                bool_or("stopped").alias("stopped"),
            )
            .where(~col("stopped"))
        )
        if resources_df.isEmpty():
            responses_df = reduce(DataFrame.unionByName, round_dfs)
            return responses_df.select(
                monotonically_increasing_id().alias("response_id"), "*"
            )


def _fetch_ranges(
    fetch_page: PageFetcher, paging: PagingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset_range in batch.to_pylist():
            for attempt in _fetch_range(fetch_page, paging, **offset_range):
                yield pa.RecordBatch.from_pylist([attempt], _ATTEMPT_SCHEMA)


def _fetch_range(
    fetch_page: PageFetcher, paging: PagingConfig, resource_id: str, start: int
) -> Iterator[dict]:
    """Fetch one offset range, advancing by records received since the API may cap the page size."""
    offset = start
    end = start + paging.page_size
    n_failures = 0
    while offset < end:
        status, body = fetch_page(resource_id, offset, end - offset)
        n_records = _count_records(status, body)
        n_failures = n_failures + 1 if n_records is None else 0
        should_stop = n_records == 0 or n_failures == paging.max_attempts
        attempt = (
            resource_id,
            offset,
            datetime.now(UTC),
            status,
            body,
            end,
            should_stop,
        )
        yield dict(zip(_ATTEMPT_SCHEMA.names, attempt))
        if should_stop:
            return
        if n_failures:
            time.sleep(paging.first_wait_seconds * 2 ** (n_failures - 1))
        else:
            offset += n_records


def _count_records(status: int | None, body: str | None) -> int | None:
    try:
        records = json.loads(body)["result"]["records"]
    except (ValueError, TypeError, KeyError):
        return None
    return len(records) if status == 200 and isinstance(records, list) else None
