"""Read the inbox, the landing directory for incoming CSV files.

File names are chosen upstream. Spark's built-in readers skip names that start with an underscore,
cannot open names containing a colon, and hold the full listing in one process. Instead, tasks list
the directory and read the bytes through Arrow file systems, and Spark parses the result.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence

from voltledger.limits import MAX_WHOLE_FILE_BYTES
from voltledger.scratch import Materializer, materialize_and_measure, write_out
from voltledger.sources import csv_files
from voltledger.storage.findings import Findings
from voltledger.storage.folders import Folder

log = logging.getLogger(__name__)

_LISTING_SCHEMA = pa.schema({"file_name": pa.string(), "n_bytes": pa.int64()})
_SPLIT_SCHEMA = "file_name string, split_start long, file_bytes binary"
_BYTES_PER_TASK = 128 * 2**20
_BYTES_PER_BATCH = 8 * 2**20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 64 * 2**10
_MIN_READ_BYTES = 1024


@dataclass(frozen=True)
class Inbox:
    """A directory of incoming CSV files. It may be missing or empty."""

    spark: SparkSession
    path: str

    def read(
        self, findings: Findings, materializer: Materializer = write_out
    ) -> DataFrame:
        """Return the raw rows of all valid CSV files, recording invalid ones as ``skipped_files``.

        Each file is parsed once; ``materializer`` stores the rows together with the file statuses.
        """
        parsed_df, counts = materialize_and_measure(
            csv_files.parse_rows_with_status(self.passages(self.deliveries())),
            materializer,
            files=count("status"),
            csv_rows=count("row_no"),
        )
        findings.counts.update(counts)
        findings.record("skipped_files", csv_files.skipped_files(parsed_df))
        return csv_files.select_data_rows(parsed_df)

    def report(self) -> DataFrame:
        """Report the status of every file under the inbox: read, ignored, or the skip reason."""
        listing_df = write_out(self.listing())
        accepted_df = listing_df.filter(csv_files.is_accepted_file(col("file_name")))
        return csv_files.build_file_report(listing_df, self.passages(accepted_df))

    def deliveries(self) -> DataFrame:
        """Return the :meth:`listing` filtered to top-level, non-hidden CSV files."""
        return self.listing(recursive=False).filter(
            csv_files.is_accepted_file(col("file_name"))
        )

    def listing(self, recursive: bool = True) -> DataFrame:
        """List the ``file_name`` and ``n_bytes`` of every file under the inbox."""
        folder = Folder(self.spark, self.path)
        location = folder.address()
        if not folder.exists():
            log.warning("the inbox %s does not exist", self.path)

        def list_files(_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = location.connect()
            selector = FileSelector(root, allow_not_found=True, recursive=recursive)
            files = [entry for entry in fs.get_file_info(selector) if entry.is_file]
            sizes = {
                file.path.removeprefix(root).lstrip("/"): file.size for file in files
            }
            yield from pa.table(
                [list(sizes), list(sizes.values())], _LISTING_SCHEMA
            ).to_batches(10_000)

        single_partition_df = self.spark.range(1, numPartitions=1)
        return single_partition_df.mapInArrow(
            list_files, "file_name string, n_bytes long"
        )

    def passages(self, files_df: DataFrame) -> DataFrame:
        """Read the listed files as chunks. Large files are split and read in parallel."""
        max_file_bytes = MAX_WHOLE_FILE_BYTES.of(self.spark)
        is_large = col("n_bytes") > max_file_bytes
        files_df, metrics = materialize_and_measure(
            files_df,
            cost=F.sum(col("n_bytes") + _FILE_OPEN_COST_BYTES),
            n_large=count_if(is_large),
        )
        n_tasks = max(
            math.ceil((metrics["cost"] or 0) / _BYTES_PER_TASK),
            self.spark.sparkContext.defaultParallelism,
        )
        small_files_df = files_df.filter(~is_large).withColumn(
            "split_start", lit(0).cast("long")
        )
        chunks_df = csv_files.files_to_chunks(
            self._fetch(small_files_df, max_file_bytes, n_tasks)
        )
        if not metrics["n_large"]:
            return chunks_df
        split_bytes = max(max_file_bytes, _MIN_READ_BYTES)
        offsets = explode(sequence(lit(0), col("n_bytes") - 1, lit(split_bytes)))
        splits_df = self._fetch(
            files_df.filter(is_large).withColumn("split_start", offsets),
            split_bytes,
            n_tasks,
        )
        return chunks_df.unionByName(csv_files.splits_to_chunks(splits_df))

    def _fetch(self, splits_df: DataFrame, split_bytes: int, n_tasks: int) -> DataFrame:
        location = Folder(self.spark, self.path).address()

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = location.connect()
            rows, n_bytes = [], 0
            for split in (split for batch in batches for split in batch.to_pylist()):
                path = f"{root}/{split['file_name']}"
                content = _read_split_lines(fs, path, split["split_start"], split_bytes)
                rows.append(split | {"file_bytes": content})
                n_bytes += len(content)
                if n_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, n_bytes = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

        split_keys = ["file_name", "split_start"]
        repartitioned_df = splits_df.select(*split_keys).repartition(
            n_tasks, *split_keys
        )
        return repartitioned_df.mapInArrow(read_splits, _SPLIT_SCHEMA)


def _read_split_lines(fs: FileSystem, path: str, start: int, length: int) -> bytes:
    """Read the complete lines that start within a byte range, so that splits never overlap."""

    def find_next_line_start(position: int, limit: int) -> int:
        read_size = _MIN_READ_BYTES
        while 0 < position < limit:
            buffer = file.read_at(read_size, position - 1)
            if b"\n" in buffer:
                return position + buffer.index(b"\n")
            position = position + read_size
            read_size = min(2 * read_size, _BYTES_PER_BATCH)
        return min(position, limit)

    with fs.open_input_file(path) as file:
        end = min(start + length, file.size())
        aligned_start = find_next_line_start(start, end)
        if aligned_start >= end:
            return b""
        return file.read_at(
            find_next_line_start(end, file.size()) - aligned_start, aligned_start
        )
