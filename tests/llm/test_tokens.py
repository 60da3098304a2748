"""Tests for tokenization, sequence packing, Elias-Fano encoding and the token store."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    reference_token_ids,
    generate_text,
    get_tokenizer_path,
)
from tests.support import collect_sorted_rows
from voltledger.llm import queries
from voltledger.llm.elias_fano import EliasFano
from voltledger.llm.packing import (
    split_into_powers_of_two,
    pack_documents,
    read_sequences,
)
from voltledger.llm.task_files import AtomicFileWriter
from voltledger.llm.token_store import read_tokens, write_tokens
from voltledger.llm.tokens import Encoder
from voltledger.storage.folders import Folder

DOCUMENT_ROWS = [
    *EDGE_CASE_DOCUMENTS,
    (-(2**63), generate_text(1, 30)),
    (2**63 - 1, generate_text(2, 30)),
    (7, generate_text(3, 40_000)),
]
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u2003\u0301'sΣİß1.😀\x00",
    "'ll",
    "<|endoftext|>",
    "Word",
]


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_encoder_matches_full_text_tokenization(spark, name, by_word):
    rng = np.random.default_rng(1)
    texts = [
        "".join(
            EDGE_CASE_FRAGMENTS[i]
            for i in rng.integers(len(EDGE_CASE_FRAGMENTS), size=n)
        )
        for n in range(300)
    ]
    encoder = Encoder(spark, get_tokenizer_path(f"{name}.json"), end_id=2)
    expected = reference_token_ids(get_tokenizer_path(f"{name}.json"), texts, 2)
    assert encoder.by_word == by_word
    for batch_slice in (slice(None), slice(100, 200)):
        assert (
            encoder.encode(pa.array(texts)[batch_slice]).as_binary().to_pylist()
            == expected[batch_slice]
        )


def test_splits_lengths_into_powers_of_two():
    assert split_into_powers_of_two(np.array([21, 1, 8, 7]), 8).tolist() == [
        8,
        8,
        4,
        1,
        1,
        8,
        4,
        2,
        1,
    ]


def test_packing_assigns_each_token_to_one_single_document_sequence(spark, tmp_path):
    output_dir = str(tmp_path / "packed")
    packed_df = pack_documents(
        documents(spark, DOCUMENT_ROWS),
        output_dir,
        get_tokenizer_path(),
        2,
        max_length=64,
    )
    expected = []
    for (doc_id, _), ids in zip(
        DOCUMENT_ROWS,
        reference_token_ids(get_tokenizer_path(), [t for _, t in DOCUMENT_ROWS], 2),
    ):
        start, n_tokens = 0, len(ids) // 4
        while start < n_tokens:
            length = min(64, 2 ** ((n_tokens - start).bit_length() - 1))
            expected.append(
                (doc_id, start, length, n_tokens, ids[4 * start : 4 * (start + length)])
            )
            start += length
    assert collect_sorted_rows(
        packed_df, "doc_id", "start", "length", "doc_tokens", "ids"
    ) == sort_rows(expected)

    reloaded_df = read_sequences(spark, output_dir, batch_tokens=256)
    assert collect_sorted_rows(
        reloaded_df, "sequence_id", "ids"
    ) == collect_sorted_rows(packed_df, "sequence_id", "ids")
    buckets = defaultdict(list)
    for length, sequence_id, batch in collect_sorted_rows(
        reloaded_df, "length", "sequence_id", "batch"
    ):
        buckets[length].append((sequence_id, batch))
    for length, sequences in buckets.items():
        first_id = sequences[0][0]
        assert sequences == [
            (first_id + i, i * length // 256) for i in range(len(sequences))
        ]
    assert len(
        {sequence[0] for sequences in buckets.values() for sequence in sequences}
    ) == len(expected)


def test_packing_accepts_empty_input_and_rejects_non_power_of_two_length(
    spark, tmp_path
):
    empty_df = documents(spark, [])
    assert pack_documents(
        empty_df, str(tmp_path / "a"), get_tokenizer_path(), 2
    ).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            empty_df, str(tmp_path / "b"), get_tokenizer_path(), 2, max_length=100
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50), max_size=700))
def test_elias_fano_round_trip(numbers):
    numbers = np.array(sorted(numbers), np.uint64)
    deserialized = EliasFano.from_bytes(EliasFano.encode(numbers).to_bytes())
    assert (
        deserialized.take(np.arange(len(numbers))[::-1]).tolist()
        == numbers[::-1].tolist()
    )


def test_elias_fano_has_near_optimal_size_and_handles_large_gaps():
    sizes = np.random.default_rng(2).integers(1, 2000, 50_000)
    sizes[20_000] = 10**7
    boundaries = np.cumsum(sizes)
    encoded = EliasFano.encode(boundaries)
    assert 8 * len(encoded.to_bytes()) / len(sizes) < np.log2(sizes.mean()) + 2.3
    assert (encoded.take(np.arange(len(sizes))) == boundaries).all()
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(np.array([2, 1]))


def test_token_store_round_trips_documents_in_id_order(spark, tmp_path, either_size):
    store_dir = tmp_path / "store"
    write_tokens(
        documents(spark, DOCUMENT_ROWS),
        str(store_dir),
        get_tokenizer_path(),
        2,
        file_tokens=10,
    )
    stored_rows = collect_sorted_rows(
        read_tokens(spark, str(store_dir)), "position", "doc_id", "ids", "start"
    )
    positions, doc_ids, ids, starts = zip(*stored_rows)
    expected = zip(
        [row[0] for row in DOCUMENT_ROWS],
        reference_token_ids(get_tokenizer_path(), [t for _, t in DOCUMENT_ROWS], 2),
    )
    assert Counter(zip(doc_ids, ids)) == Counter(expected)
    assert list(zip(doc_ids)) == sort_rows(zip(doc_ids))
    assert positions == tuple(range(len(DOCUMENT_ROWS)))
    assert starts == (0, *accumulate(len(token_bytes) // 4 for token_bytes in ids[:-1]))

    subset_df = read_tokens(spark, str(store_dir), range(3, 9))
    assert (
        collect_sorted_rows(subset_df, "position", "doc_id", "ids", "start")
        == stored_rows[3:9]
    )
    files = (
        spark.read.parquet(str(store_dir / "manifest")).orderBy("docs_before").collect()
    )
    memmaps = [
        np.memmap(store_dir / file.file_name, "<u2", "r", shape=file.n_tokens)
        for file in files
    ]
    assert np.concatenate(memmaps).astype("<u4").tobytes() == b"".join(ids)


def test_token_store_supports_32_bit_ids_and_empty_input(spark, tmp_path):
    wide_store = str(tmp_path / "wide")
    empty_store = str(tmp_path / "empty")
    write_tokens(
        documents(spark, [(1, "a b")]), wide_store, get_tokenizer_path(), 70_000
    )
    assert (
        read_tokens(spark, wide_store).first().ids
        == reference_token_ids(get_tokenizer_path(), ["a b"], 70_000)[0]
    )
    write_tokens(documents(spark, []), empty_store, get_tokenizer_path(), 2)
    assert read_tokens(spark, empty_store).isEmpty()
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, []), wide_store, get_tokenizer_path(), 2)


def test_retried_and_abandoned_attempts_publish_one_file(spark, tmp_path):
    attempts = [
        AtomicFileWriter(Folder(spark, str(tmp_path)).address()) for _ in range(3)
    ]
    for attempt in attempts:
        attempt.append(b"same bytes")
    assert attempts[0].publish(".bin") == attempts[1].publish(".bin")
    assert [file.read_bytes() for file in tmp_path.glob("[!.]*")] == [b"same bytes"]


def test_token_queries_match_reference_tokenizer(spark, sample_dir, sample):
    doc_ids, texts = zip(*sorted(sample("documents", "doc_id", "text")))
    tokens_by_doc = dict(
        zip(doc_ids, reference_token_ids(get_tokenizer_path(), texts, 2))
    )
    token_counts = [len(token_bytes) // 4 for token_bytes in tokens_by_doc.values()]
    expected = zip(
        doc_ids,
        [0, *accumulate(token_counts)],
        token_counts,
        map(zlib.crc32, tokens_by_doc.values()),
    )
    assert collect_sorted_rows(queries.stored_tokens(spark, sample_dir)) == list(
        expected
    )

    pieces = queries.packed_sequences(spark, sample_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(token_counts)
    for piece in pieces:
        expected_bytes = tokens_by_doc[piece.doc_id][
            4 * piece.start : 4 * (piece.start + piece.length)
        ]
        assert (zlib.crc32(expected_bytes), piece.offset, 4096 % piece.length) == (
            piece.ids_crc32,
            0,
            0,
        )
