"""Shared fixtures for the corpus operator tests."""

from collections.abc import Callable

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample(sample_dir) -> Callable[..., list[tuple]]:
    """Return a function that reads selected columns of a sample table as tuples, without Spark."""

    def read_columns(table_name: str, *columns: str) -> list[tuple]:
        rows = pq.read_table(
            f"{sample_dir}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
        return [tuple(row.values()) for row in rows]

    return read_columns
