"""An inbox archived as a table, with one row of ``file_name`` and ``file_bytes`` per file."""

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from voltledger.sources import csv_files
from voltledger.sources.inbox import Inbox
from voltledger.storage.folders import Folder


def build_archive_report(archive_df: DataFrame) -> DataFrame:
    """Report the status of every archived file without unpacking it."""
    listing_df = archive_df.select(
        "file_name", length("file_bytes").cast("long").alias("n_bytes")
    )
    accepted_df = archive_df.filter(csv_files.is_accepted_file(col("file_name")))
    return csv_files.build_file_report(
        listing_df, csv_files.files_to_chunks(accepted_df)
    )


def unpack_inbox(archive_df: DataFrame, output_dir: str) -> Inbox:
    """Extract the archived files on the executors into a new ``output_dir`` on shared storage.

    File names are preserved, except that ``..`` segments become ``%2E%2E`` to block path traversal.
    """
    destination = Folder(archive_df.sparkSession, output_dir).make_new()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = destination.connect()
        for batch in batches:
            paths = [
                f"{root}/{_escape_path_traversal(name)}"
                for name in batch["file_name"].to_pylist()
            ]
            for parent in set(map(posixpath.dirname, paths)):
                fs.create_dir(parent)
            for path, content in zip(paths, batch["file_bytes"]):
                with fs.open_output_stream(path, compression=None) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["file_name"])

    archive_df.select("file_name", "file_bytes").mapInArrow(
        write_files, "file_name string"
    ).count()
    return Inbox(archive_df.sparkSession, output_dir)


def _escape_path_traversal(name: str) -> str:
    return "/".join("%2E%2E" if part == ".." else part for part in name.split("/"))
