"""Indexed web archives (WARC 1.1) that support random access without a full scan.

Each record is a separate gzip member, so it can be decompressed from its byte range alone. The
writer stores each record's file, offset, length, URL and digest in the Parquet table ``index``,
which is committed after the files it lists. Readers filter that table, sort the selected records
by file and offset, and coalesce nearby byte ranges into a single read.

Spark builds and parses the headers. Python only handles compression and I/O.
"""

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    sha2,
    str_to_map,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    translate,
    when,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from voltledger.llm.ragged import iter_chunk_slices, to_numpy
from voltledger.llm.task_files import AtomicFileWriter
from voltledger.operators.lookup import join_lookup
from voltledger.scratch import write_out
from voltledger.storage.folders import FolderLocation, Folder, escape_glob_path

_ENTRY_SCHEMA = (
    "page_id long, url string, digest string, record_type string, record_id string"
)
_INDEX_SCHEMA = (
    f"{_ENTRY_SCHEMA}, record_bytes long, offset long, length long, file_name string"
)
_LOCATION_COLUMNS = ("file_name", "offset", "length", "record_bytes")
_PAGE_COLUMNS = ("page_id", "url", "record_type", "refers_to")
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Index rows are buffered in memory until the file is published and its name is known.
_MAX_FILE_RECORDS = 200_000
# Target uncompressed bytes per read task, and per batch held in memory.
_TASK_BYTES, _BATCH_BYTES = 256 * 2**20, 8 * 2**20


class WebArchive:
    """A folder of ``*.warc.gz`` files and their index.

    Records at most ``max_gap`` bytes apart are read together, since on most storage systems an
    extra request costs more than reading the gap.
    """

    def __init__(self, spark: SparkSession, folder: str, max_gap: int = 2**16):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.max_gap = max_gap

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        file_bytes: int = 2**30,
    ) -> None:
        """Write one record per row of ``page_id``, ``url`` and ``html``; the folder must be new.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
        becomes a response record and the others become revisit records. Null ids sort last, ties
        are broken by ascending URL, and exact duplicate rows produce duplicate records. Null html
        becomes an empty payload, and a null URL becomes ``about:blank``. Records are never split
        across files. Extra columns are ignored. Empty input produces an empty index.
        """
        destination = self.folder.make_new()
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        records = _build_records(_with_originals(pages, min_revisit_bytes), date)
        index = records.mapInArrow(
            lambda batches: _write_files(batches, destination, file_bytes),
            _INDEX_SCHEMA,
        )
        index.write.parquet(f"{self.folder.path}/index")

    def index(self) -> DataFrame:
        """Return one row per record with its metadata, ``file_name``, ``offset`` and ``length``."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(
            escape_glob_path(f"{self.folder.path}/index")
        )

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the records whose index rows match ``predicate``, or all records by default.

        Each row has ``page_id``, ``url``, ``record_type`` and ``refers_to`` from the record's
        header, and the full ``payload``. A revisit resolves to the payload of its original
        response, even if that response was not selected. Corrupt data fails the read.
        """
        selected = self.index() if predicate is None else self.index().filter(predicate)
        is_revisit = col("record_type") == "revisit"
        responses = _parse_records(
            self._fetch(selected.filter(~is_revisit).select(*_LOCATION_COLUMNS))
        )
        revisit_refs = _parse_records(
            self._fetch(selected.filter(is_revisit).select(*_LOCATION_COLUMNS))
        )
        revisit_refs = write_out(
            revisit_refs.select(*_PAGE_COLUMNS, col("original_id").alias("record_id"))
        )
        original_locations = (
            self.index()
            .join(revisit_refs.select("record_id").distinct(), "record_id", "left_semi")
            .groupBy("record_id")
            .agg(F.min(struct(*_LOCATION_COLUMNS)).alias("place"))
            .select("record_id", "place.*")
        )
        resolved_refs = join_lookup(
            revisit_refs, original_locations, ["record_id"]
        ).drop("record_id")
        revisits = self._fetch(write_out(resolved_refs), "page_id").select(
            *_PAGE_COLUMNS, _extract_payload()
        )
        return responses.select(*_PAGE_COLUMNS, "payload").unionByName(revisits)

    def _fetch(self, locations: DataFrame, *extra_partition_cols: str) -> DataFrame:
        """Replace the location columns with the ``record`` they point to.

        ``extra_partition_cols`` reduces skew when many rows request the same record.
        """
        source = self.folder.address()
        max_gap = self.max_gap
        passthrough_schema = locations.drop(*_LOCATION_COLUMNS).schema

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in iter_chunk_slices(
                    batch["record_bytes"].to_numpy(), _BATCH_BYTES
                ):
                    records = pa.array(
                        _read_members(source, batch[rows], max_gap), pa.binary()
                    )
                    yield batch[rows].append_column("record", records).drop_columns(
                        _LOCATION_COLUMNS
                    )

        sort_keys = ("file_name", "offset", *extra_partition_cols)
        # By default, Spark would size partitions by the index rows, not the records they reference.
        n_bytes = locations.agg(F.sum("record_bytes")).first()[0] or 0
        n_partitions = max(
            self.spark.sparkContext.defaultParallelism, n_bytes // _TASK_BYTES
        )
        sorted_locations = locations.repartitionByRange(
            n_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        return sorted_locations.mapInArrow(
            read_ranges,
            StructType([*passthrough_schema, StructField("record", BinaryType())]),
        )


def coalesce_ranges(
    files: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, max_gap: int
) -> list[slice]:
    """Group byte ranges, sorted by file and offset, into slices that each need a single read."""
    starts_group = (files[1:] != files[:-1]) | (
        offsets[1:] - (offsets + lengths)[:-1] > max_gap
    )
    boundaries = [0, *(np.flatnonzero(starts_group) + 1).tolist(), len(files)]
    return [
        slice(start, stop)
        for start, stop in zip(boundaries, boundaries[1:])
        if start < stop
    ]


def base32_sha1(data: Column) -> Column:
    """Return the SHA-1 digest of ``data`` in uppercase Base32, as used in web archives."""

    def hex_to_base32(hex_group: Column) -> Column:
        return lpad(conv(hex_group, 16, 32), 8, "0")

    groups = transform(regexp_extract_all(sha1(data), lit(".{10}"), 0), hex_to_base32)
    conv_alphabet = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    base32_alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return translate(array_join(groups, ""), conv_alphabet, base32_alphabet)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page`` with its payload and, for duplicate payloads, the ``original`` page."""
    page_id = col("page_id").cast("long")
    payload = coalesce(col("html").cast("binary"), lit(b""))
    page = struct(
        page_id.isNull().alias("unnumbered"),
        page_id.alias("page_id"),
        _target_uri(col("url")).alias("url"),
    )
    # Deduplicate on SHA-256 because SHA-1 is vulnerable to collision attacks.
    hashed_pages = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    duplicates = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page").alias("original"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    return join_lookup(hashed_pages, duplicates.drop("n"), ["content"], "left")


def _target_uri(url: Column) -> Column:
    """Percent-encode CR and LF in a URL to prevent header injection."""
    uri = coalesce(url.cast("string"), lit("about:blank"))
    return replace(replace(uri, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))


def _build_records(pages: DataFrame, date: str) -> DataFrame:
    def build_record_id(page_col: str) -> Column:
        id_hash = md5(concat(to_json(page_col), col("content"), lit(date)))
        return regexp_replace(
            id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    def when_revisit(value: Column | str | bytes) -> Column:
        return when(col("original") != col("page"), value)

    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    enriched_pages = pages.withColumns(
        {
            "digest": base32_sha1(col("payload")),
            "record_type": when_revisit("revisit").otherwise("response"),
            "record_id": build_record_id("page"),
            "block": concat(http_header, when_revisit(b"").otherwise(col("payload"))),
        }
    )
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": col("record_type"),
            "WARC-Record-ID": col("record_id"),
            "WARC-Date": lit(date),
            "WARC-Target-URI": col("page.url"),
            "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
            "WARC-Profile": when_revisit(_REVISIT_PROFILE),
            "WARC-Refers-To": when_revisit(build_record_id("original")),
            "WARC-Refers-To-Target-URI": when_revisit(col("original.url")),
            "WARC-Refers-To-Date": when_revisit(date),
            "Page-ID": col("page.page_id"),
            "Refers-To-Page-ID": when_revisit(col("original.page_id")),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": F.length("block"),
        },
    )
    record = concat(warc_header, "block", lit(_BLANK_LINE)).alias("record")
    page_cols = "page.page_id", "page.url"
    return enriched_pages.select(
        *page_cols, "digest", "record_type", "record_id", record
    )


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a binary header terminated by a blank line, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    text = concat_ws("\r\n", lit(first_line), *lines)
    return concat(text.cast("binary"), lit(_BLANK_LINE))


def _parse_records(records: DataFrame) -> DataFrame:
    header = substring_index(col("record").cast("string"), _BLANK_LINE.decode(), 1)
    fields = col("fields")
    return records.select(
        str_to_map(header, lit("\r\n"), lit(": ")).alias("fields"), _extract_payload()
    ).select(
        fields["Page-ID"].cast("long").alias("page_id"),
        fields["WARC-Target-URI"].alias("url"),
        fields["WARC-Type"].alias("record_type"),
        fields["Refers-To-Page-ID"].cast("long").alias("refers_to"),
        fields["WARC-Refers-To"].alias("original_id"),
        "payload",
    )


def _extract_payload() -> Column:
    """Strip the WARC header, HTTP header and trailing blank line from ``record``."""
    headers = substring_index(col("record").cast("string"), _BLANK_LINE.decode(), 2)
    start = octet_length(headers) + len(_BLANK_LINE)
    length = F.length("record") - start - len(_BLANK_LINE)
    return substring("record", start + 1, length).alias("payload")


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: FolderLocation, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    writer, index_batches, n_records = None, [], 0

    def publish_file() -> Iterator[pa.RecordBatch]:
        file_name = writer.publish(".warc.gz")
        return (
            rows.append_column("file_name", pa.repeat(file_name, len(rows)))
            for rows in index_batches
        )

    for batch in batches:
        writer = writer or AtomicFileWriter(folder)
        sizes, offsets = [], [writer.size]
        for record in batch["record"]:
            sizes.append(len(record.as_buffer()))
            writer.append(gzip.compress(record.as_buffer(), compresslevel=6, mtime=0))
            offsets.append(writer.size)
        # take() copies the rows, so the batch and its payloads can be freed.
        metadata = batch.drop_columns("record").take(np.arange(len(batch)))
        locations = {
            "record_bytes": sizes,
            "offset": offsets[:-1],
            "length": np.diff(offsets),
        }
        index_batches.append(
            pa.record_batch(dict(zip(metadata.schema.names, metadata)) | locations)
        )
        n_records += len(batch)
        if writer.size >= file_bytes or n_records >= _MAX_FILE_RECORDS:
            yield from publish_file()
            writer, index_batches, n_records = None, [], 0
    if writer:
        yield from publish_file()


def _read_members(
    folder: FolderLocation, locations: pa.RecordBatch, max_gap: int
) -> list[bytes]:
    filesystem, root = folder.connect()
    files, offsets, lengths = (
        to_numpy(locations[name]) for name in _LOCATION_COLUMNS[:3]
    )
    records = []
    for group in coalesce_ranges(files, offsets, lengths, max_gap):
        base_offset = int(offsets[group.start])
        starts, ends = (
            offsets[group] - base_offset,
            offsets[group] + lengths[group] - base_offset,
        )
        with filesystem.open_input_file(f"{root}/{files[group.start]}") as stream:
            data = stream.read_at(int(ends[-1]), base_offset)
        if len(data) < ends[-1]:
            raise EOFError(f"{files[group.start]} is shorter than its index says")
        records += [
            gzip.decompress(data[start:end]) for start, end in zip(starts, ends)
        ]
    return records
