"""Store a corpus as a flat array of token ids with Elias-Fano encoded document boundaries.

The array is split at document boundaries into ``*.tokens`` files. The Parquet table ``manifest``
lists the files in order and is written last. Each file contains:

1. the token ids, starting at byte 0 so that a trainer can memory-map them: little-endian, 16-bit
   if the vocabulary allows and 32-bit otherwise;
2. the document boundaries within the file, from 0 to its token count, Elias-Fano encoded;
3. the document ids as offsets from the first id, also Elias-Fano encoded;
4. a footer with the sizes of these sections.

For documents of 1,000 tokens, a boundary takes about 13 bits, compared with 64 uncompressed.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from voltledger.limits import get_max_parallelism
from voltledger.llm.corpus import select_id_and_text
from voltledger.llm.elias_fano import EliasFano
from voltledger.llm.ragged import (
    Ragged,
    sizes_to_offsets,
    iter_chunk_slices,
    iter_text_chunks,
)
from voltledger.llm.task_files import AtomicFileWriter
from voltledger.llm.tokens import ID_TYPE, Encoder
from voltledger.operators.ordering import running_total
from voltledger.scratch import working_tables
from voltledger.storage.folders import FolderLocation, Folder, escape_glob_path

# Byte sizes of the three sections, first document id, bytes per token id, and magic bytes.
_FOOTER_FORMAT = "<QQQqB7s"
_MAGIC_BYTES = b"EFTOK01"
_FILE_SCHEMA = "file_name string, n_docs long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, position long, start long, n_tokens long, ids binary"
_DOCUMENTS_PER_SELECT = 16_384
_TOKENS_PER_READ = 2**20


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    file_tokens: int = 2**25,
) -> None:
    """Tokenize the documents and write them to a new ``folder`` in ascending ``doc_id`` order.

    ``end_id`` is appended to each document, so a null or empty text produces only that token. Files
    roll over once they reach ``file_tokens`` tokens, and documents are never split across files.
    Null ids sort first, ties are broken by a hash of the text, and duplicate rows are preserved.
    Extra columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    encoder = Encoder(spark, tokenizer_file, end_id)
    destination = Folder(spark, folder).make_new()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for chunk in iter_text_chunks(batches):
            writer = writer or _FileWriter(destination, encoder.largest_id)
            writer.add(chunk["doc_id"], encoder.encode(chunk["text"]))
            if writer.n_tokens >= file_tokens:
                yield writer.finish()
                writer = None
        if writer:
            yield writer.finish()

    sort_keys = ("doc_id", xxhash64("text"))
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    written_files = sorted_docs.mapInArrow(write_files, _FILE_SCHEMA)
    with working_tables(spark) as materialize:
        manifest = materialize(
            written_files.withColumn("serial", monotonically_increasing_id())
        )
        manifest = _with_exclusive_prefix_sum(manifest, "n_docs", "docs_before")
        manifest = _with_exclusive_prefix_sum(manifest, "n_tokens", "tokens_before")
        manifest.drop("serial").write.parquet(f"{folder}/manifest")


def read_tokens(
    spark: SparkSession, folder: str, positions: range | None = None
) -> DataFrame:
    """Read all tokenized documents, or only those in a contiguous range of ``positions``.

    Each row has ``doc_id``, ``position`` (zero-based document index), ``start`` (zero-based token
    offset), ``n_tokens`` and ``ids``. Only the required files and token ranges are read.
    """
    source = Folder(spark, folder).address()
    manifest = spark.read.parquet(escape_glob_path(f"{folder}/manifest"))
    first, stop = lit(0), col("n_docs")
    if positions is not None:
        if positions.step != 1:
            raise ValueError("the positions must be consecutive")
        first = greatest(first, positions.start - col("docs_before"))
        stop = least(stop, positions.stop - col("docs_before"))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = source.connect()
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with filesystem.open_input_file(f"{root}/{entry['file_name']}") as stream:
                reader = _FileReader(
                    stream, entry["docs_before"], entry["tokens_before"]
                )
                for start in range(
                    entry["first"], entry["stop"], _DOCUMENTS_PER_SELECT
                ):
                    yield from reader.read(
                        start, min(start + _DOCUMENTS_PER_SELECT, entry["stop"])
                    )

    selected_files = manifest.withColumns({"first": first, "stop": stop}).filter(
        "first < stop"
    )
    partitioned_files = selected_files.repartitionByRange(
        get_max_parallelism(spark), "docs_before"
    )
    return partitioned_files.mapInArrow(read_files, _DOCUMENT_SCHEMA)


def _with_exclusive_prefix_sum(
    files: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    totals = running_total(
        files.withColumn("store", lit(0)), ["store"], ["serial"], value_col
    )
    return totals.select(
        *files.columns, (col("running_total") - col(value_col)).alias(output_col)
    )


class _FileWriter:
    """Streams token ids to a file, buffering only document ids and sizes until ``finish``."""

    def __init__(self, folder: FolderLocation, max_token_id: int):
        self._draft = AtomicFileWriter(folder)
        self._id_bytes = 2 if max_token_id < 2**16 else 4
        self._doc_ids: list[np.ndarray] = []
        self._sizes: list[np.ndarray] = []
        self.n_tokens = 0

    def add(self, doc_ids: pa.Array, token_ids: Ragged) -> None:
        self._draft.append(token_ids.values.astype(f"<u{self._id_bytes}").tobytes())
        self._doc_ids.append(doc_ids.drop_null().to_numpy().copy())
        self._sizes.append(token_ids.sizes)
        self.n_tokens += len(token_ids.values)

    def finish(self) -> pa.RecordBatch:
        doc_ids = np.concatenate(self._doc_ids)
        sizes = np.concatenate(self._sizes)
        first_id = int(doc_ids[0]) if len(doc_ids) else 0
        sections = [
            EliasFano.encode(x).to_bytes()
            for x in (sizes_to_offsets(sizes), doc_ids - first_id)
        ]
        footer = (
            self._draft.size,
            *map(len, sections),
            first_id,
            self._id_bytes,
            _MAGIC_BYTES,
        )
        self._draft.append(b"".join(sections) + struct.pack(_FOOTER_FORMAT, *footer))
        file_name = self._draft.publish(".tokens")
        entry = {
            "file_name": file_name,
            "n_docs": len(sizes),
            "n_tokens": self.n_tokens,
        }
        return pa.RecordBatch.from_pylist([entry])


class _FileReader:
    """Locates documents in a file with Elias-Fano select, without decoding all boundaries."""

    def __init__(self, stream: pa.NativeFile, docs_before: int, tokens_before: int):
        footer = stream.read_at(
            struct.calcsize(_FOOTER_FORMAT),
            stream.size() - struct.calcsize(_FOOTER_FORMAT),
        )
        *sizes, self._first_id, self._id_bytes, magic = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        if magic != _MAGIC_BYTES or sum(sizes) + len(footer) != stream.size():
            raise ValueError("not a whole token file")
        self._boundaries = EliasFano.from_bytes(stream.read_at(sizes[1], sizes[0]))
        self._doc_ids = EliasFano.from_bytes(
            stream.read_at(sizes[2], sizes[0] + sizes[1])
        )
        self._stream = stream
        self._docs_before = docs_before
        self._tokens_before = tokens_before

    def read(self, first: int, stop: int) -> Iterator[pa.RecordBatch]:
        boundaries = self._boundaries.take(np.arange(first, stop + 1)).astype(np.int64)
        for doc_slice in iter_chunk_slices(np.diff(boundaries), _TOKENS_PER_READ):
            offsets = boundaries[doc_slice.start : doc_slice.stop + 1]
            begin, end = (offsets[[0, -1]] * self._id_bytes).tolist()
            ids = np.frombuffer(
                self._stream.read_at(end - begin, begin), f"<u{self._id_bytes}"
            )
            positions = first + np.arange(doc_slice.start, doc_slice.stop)
            yield pa.record_batch(
                {
                    "doc_id": self._ids_at(positions),
                    "position": self._docs_before + positions,
                    "start": self._tokens_before + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": Ragged(
                        ids.astype(ID_TYPE), offsets - offsets[0]
                    ).as_binary(),
                }
            )

    def _ids_at(self, positions: np.ndarray) -> pa.Array:
        n_null_ids = self._boundaries.count - 1 - self._doc_ids.count
        id_offsets = self._doc_ids.take(positions[positions >= n_null_ids] - n_null_ids)
        null_ids = pa.nulls(len(positions) - len(id_offsets), pa.int64())
        return pa.concat_arrays(
            [null_ids, pa.array(id_offsets.view(np.int64) + self._first_id)]
        )
