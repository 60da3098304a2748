"""Materialize intermediate results on shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from voltledger.storage.folders import Folder, escape_glob_path

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one.

    It then gets a temporary folder, which is removed when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="voltledger-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` to a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_out(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` to Parquet files in the shared folder.

    Use this for large results, which benefit from compression and column pruning, and in loops:
    a checkpoint inherits its plan's size estimate, which self-joins square until planning stalls.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like :func:`write_out` whose tables are deleted when the block exits."""
    with Folder(spark, get_shared_folder(spark)).working_subfolder() as temp_folder:
        yield lambda rows: _materialize_to_parquet(
            rows, f"{temp_folder.path}/{uuid.uuid4().hex}"
        )


def materialize_and_measure(
    rows: DataFrame, materializer: Materializer = materialize, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the whole-table ``metrics`` in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materializer(rows.observe(observation, *metric_columns)), observation.get


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob_path(path))
