"""Pack training sequences by power-of-two decomposition, without padding or mixing documents.

Each document is split by the binary representation of its length: 11,000 tokens become 4096 + 4096
+ 2048 + 512 + 128 + 64 + 32 + 16 + 8. Each part is a separate sequence, sequences are bucketed by
length, and a batch takes a fixed number of tokens from one bucket. The method is from Pouransari et
al., "Dataset Decomposition" (2024).

Texts are tokenized once and token ids are never shuffled: the output table is partitioned by
bucket, and sequence ids are derived from per-file row counts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_count, col, count, shiftleft, shiftright

from voltledger.llm.corpus import select_id_and_text
from voltledger.llm.ragged import Ragged, sizes_to_offsets, iter_text_chunks
from voltledger.llm.tokens import Encoder
from voltledger.operators.lookup import join_lookup
from voltledger.operators.ordering import running_total
from voltledger.storage.folders import escape_glob_path

_PIECE_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary, length long"
# The low bits of a sequence id hold its position in the bucket; the high bits hold log2(length).
_POSITION_BITS = 48


def pack_documents(
    docs: DataFrame,
    output_path: str,
    tokenizer_path: str,
    eos_id: int,
    max_length: int = 4096,
) -> DataFrame:
    """Write packed sequences to a new ``output_path`` and return them via :func:`read_sequences`.

    ``eos_id`` is appended to every document, so a null or empty text yields one sequence with only
    that token. Long texts are split into as many ``max_length`` sequences as needed. Duplicate rows
    and rows with a null id are packed like any other; extra columns are ignored.
    """
    _require_power_of_two(max_length)
    encoder = Encoder(docs.sparkSession, tokenizer_path, eos_id)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            encoded = encoder.encode(chunk["text"])
            lengths = split_into_powers_of_two(encoded.sizes, max_length)
            chunk_sequences = Ragged(encoded.values, sizes_to_offsets(lengths))
            doc_idx = encoded.row_of(chunk_sequences.offsets[:-1])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "start": chunk_sequences.offsets[:-1] - encoded.offsets[doc_idx],
                    "doc_tokens": encoded.sizes[doc_idx],
                    "ids": chunk_sequences.as_binary(),
                    "length": lengths,
                }
            )

    sequences = select_id_and_text(docs).mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
    sequences.write.partitionBy("length").parquet(output_path, compression="zstd")
    return read_sequences(docs.sparkSession, output_path)


def read_sequences(
    spark: SparkSession, path: str, batch_tokens: int = 2**19
) -> DataFrame:
    """Read the packed dataset at ``path``, returning one row per sequence.

    ``ids`` holds ``length`` token ids; ``doc_id``, ``start`` and ``doc_tokens`` locate them in the
    source document. ``sequence_id`` is unique, consecutive within a bucket and stable across reads.
    Sequences with the same ``length`` and ``batch`` total ``batch_tokens`` tokens, except in a
    bucket's last batch.
    """
    _require_power_of_two(batch_tokens)
    stored = spark.read.schema(_PIECE_SCHEMA).parquet(escape_glob_path(path))
    sequences = stored.select("*", "_metadata.file_name", "_metadata.row_index")
    row_counts = sequences.groupBy("length", "file_name").agg(count("*").alias("n"))
    file_offsets = running_total(row_counts, ["length"], ["file_name"], "n").select(
        "length", "file_name", (col("running_total") - col("n")).alias("n_before")
    )
    position = col("n_before") + col("row_index")
    exponent = bit_count(col("length") - 1).cast("long")
    return join_lookup(
        sequences, file_offsets, ["length", "file_name"], even_keys=True
    ).select(
        (shiftleft(exponent, _POSITION_BITS) + position).alias("sequence_id"),
        "length",
        shiftright(position * col("length"), batch_tokens.bit_length() - 1).alias(
            "batch"
        ),
        *("doc_id", "start", "doc_tokens", "ids"),
    )


def split_into_powers_of_two(doc_lengths: np.ndarray, max_length: int) -> np.ndarray:
    """Return a flat array of sequence lengths, ordered by document and then longest first."""
    exponents = np.arange(max_length.bit_length())[::-1]
    counts = doc_lengths[:, None] >> exponents
    counts[:, 1:] &= 1
    return np.repeat(np.tile(1 << exponents, len(doc_lengths)), counts.ravel())


def _require_power_of_two(number: int) -> None:
    if number < 1 or number.bit_count() != 1:
        raise ValueError(f"{number} is not a power of two")
