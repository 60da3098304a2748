"""Test cases that compare each built-in query with its reference SQL, grouped by input dataset.

* ``sample``: the shared sample data.
* ``awkward``: hot keys, ties and unusual names, run in a non-UTC time zone with all size
  thresholds exceeded to exercise the salted, sliced and split code paths.
* ``refused``: similar edge-case data with default thresholds, plus a file that blocks the load.
* ``empty``: no rows.
"""

from importlib import import_module
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import SparkSession

from tests.support import LARGE_DATA_CONF
from voltledger.plans.catalog import discover_queries

QUERIES = discover_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}
LOAD_QUERIES = (
    "read_csv_folder",
    "full_load",
    "load_verify_and_list",
    "reload_after_stop",
)
EDGE_CASE_SPARK_CONF = {
    **LARGE_DATA_CONF,
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}


class ComparisonCase(NamedTuple):
    """A query paired with the set of extracts it runs on."""

    extracts: str
    query: str

    def run(self, spark: SparkSession, data_dir: str) -> pa.Table:
        """Run the query in an isolated Spark session and return the result as an Arrow table."""
        session = spark.newSession()
        for key, value in (
            EDGE_CASE_SPARK_CONF if self.extracts == "awkward" else {}
        ).items():
            session.conf.set(key, value)
        return QUERIES[self.query](session, data_dir).toArrow()


COMPARISON_CASES = [
    *[ComparisonCase("refused", query) for query in LOAD_QUERIES],
    *[
        ComparisonCase(extracts, query)
        for extracts in ("sample", "awkward", "empty")
        for query in SQL
    ],
]
