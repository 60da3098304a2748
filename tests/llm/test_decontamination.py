"""Tests for benchmark overlap detection, checked against a brute-force window comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    table,
)
from tests.support import collect_sorted_rows
from voltledger.llm import queries
from voltledger.llm.decontamination import (
    OverlapConfig,
    flag_contamination,
    decontaminate,
    find_overlaps,
)

BENCHMARK_TEXT = generate_text(1000, 40)


def benchmark(spark, items):
    return table(spark, enumerate(items), "item_id long, text string")


def reference_overlap(text: str, item: str) -> tuple[int, int] | None:
    doc_hashes, item_hashes = (
        np.array([*map(hash, re.findall(r"\w+", x.lower()))]) for x in (text, item)
    )
    window_size = min(13, len(item_hashes))
    if not 7 <= window_size <= len(doc_hashes):
        return None
    mismatches = sliding_window_view(doc_hashes, window_size)[
        :, None
    ] != sliding_window_view(item_hashes, window_size)
    starts = np.flatnonzero(
        mismatches.sum(axis=2).min(axis=1) <= (2 if window_size == 13 else 1)
    )
    return (starts[0], starts[-1] + window_size) if len(starts) else None


def test_matches_two_substitutions_at_any_position_but_not_three(spark):
    words = BENCHMARK_TEXT.split()[10:23]
    substitutions = [
        *combinations(range(13), 2),
        *list(combinations(range(13), 3))[::5],
    ]
    texts = [
        " ".join("x" if i in positions else word for i, word in enumerate(words))
        for positions in substitutions
    ]
    flags_df = flag_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, [BENCHMARK_TEXT])
    )
    assert [row[1] for row in collect_sorted_rows(flags_df)] == [
        len(positions) == 2 for positions in substitutions
    ]


def test_short_items_match_one_substitution_at_any_position_but_not_two(spark):
    items = [generate_text(700 + n, n).split() for n in range(7, 13)]
    substitutions = [
        (item, positions)
        for item in items
        for k in (1, 2)
        for positions in combinations(range(len(item)), k)
    ]
    texts = [
        " ".join("x" if i in positions else word for i, word in enumerate(item))
        for item, positions in substitutions
    ]
    docs = documents(spark, enumerate(texts))
    flags_df = flag_contamination(docs, benchmark(spark, map(" ".join, items)))
    flagged_ids = [
        doc_id
        for doc_id, contaminated, _ in collect_sorted_rows(flags_df)
        if contaminated
    ]
    assert flagged_ids == [
        doc_id
        for doc_id, (_, positions) in enumerate(substitutions)
        if len(positions) == 1
    ]


def test_too_short_items_are_logged_and_match_with_lower_min_words(spark, caplog):
    short_items = ["quux", "one two three four five six"]
    benchmark_df = benchmark(spark, [*short_items, BENCHMARK_TEXT])
    texts = [
        f"{generate_text(1, 20)} {text}"
        for text in (*short_items, "one two three x five six")
    ]
    docs = documents(spark, enumerate(texts))
    assert decontaminate(docs, benchmark_df).count() == 3
    assert "2 of 3 benchmark items are too short" in caplog.text
    assert collect_sorted_rows(
        decontaminate(docs, benchmark_df, OverlapConfig(min_words=1)), "doc_id"
    ) == [(2,)]


def test_overlaps_match_brute_force_reference(spark, either_size):
    rng = random.Random(3)
    items = [generate_text(500 + n, n) for n in (0, 3, 7, 9, 12, 13, 14, 30, 50)]
    texts = []
    for seed in range(90):
        item, substitution_rate = items[seed % len(items)].upper().split(), rng.choice(
            [0, 0, 0.1, 0.3]
        )
        noisy_copy = [
            "x" if rng.random() < substitution_rate else word
            for word in item[rng.choice([0, 0, 2]) :]
        ]
        padding = [
            generate_text(seed + seed_offset, rng.choice([0, 20]))
            for seed_offset in (0, 100)
        ]
        texts.append(", ".join([padding[0], *noisy_copy, padding[1]]))
    expected = [
        (doc_id, item_id, *span)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (span := reference_overlap(text, item))
    ]
    overlaps_df = find_overlaps(
        documents(spark, enumerate(texts)), benchmark(spark, items)
    )
    assert (
        collect_sorted_rows(
            overlaps_df, "key.doc_id", "item_id", "first_word", "end_word"
        )
        == expected
    )
    assert {item_id for _, item_id, _, _ in expected} == {2, 3, 4, 5, 6, 7, 8}


def test_edge_case_rows_are_checked_independently(spark):
    words = BENCHMARK_TEXT.split()
    partial_rows = [(1, " ".join(words[:9])), (2, " ".join(words[9:18]))]
    contaminated_rows = [
        (None, BENCHMARK_TEXT),
        (906, BENCHMARK_TEXT),
        (5, BENCHMARK_TEXT),
        (5, BENCHMARK_TEXT),
        (6, f"{generate_text(1, 400_000)} {BENCHMARK_TEXT}"),
    ]
    docs = documents(spark, [*partial_rows, *EDGE_CASE_DOCUMENTS, *contaminated_rows])
    benchmark_df = benchmark(spark, [None, "", BENCHMARK_TEXT, BENCHMARK_TEXT])
    expected_clean = [
        (doc_id, False, 0) for doc_id, _ in [*partial_rows, *EDGE_CASE_DOCUMENTS]
    ]
    assert collect_sorted_rows(flag_contamination(docs, benchmark_df)) == sort_rows(
        expected_clean + [(i, True, 2) for i, _ in contaminated_rows]
    )
    clean_df = decontaminate(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(
        [*partial_rows, *EDGE_CASE_DOCUMENTS]
    )


def test_each_matching_item_is_listed_and_counted_once(spark, either_size):
    padded_items = [
        f"{generate_text(seed, 30)} {BENCHMARK_TEXT} {generate_text(seed + 1, 30)}"
        for seed in (10, 20)
    ]
    benchmark_df = benchmark(
        spark, [BENCHMARK_TEXT, BENCHMARK_TEXT, *padded_items, generate_text(30, 30)]
    )
    docs = documents(
        spark,
        enumerate(
            [
                " ".join(BENCHMARK_TEXT.split()[13:26]),
                padded_items[0],
                generate_text(20, 30),
            ]
        ),
    )
    expected = [(doc_id, item_id) for doc_id in (0, 1) for item_id in range(4)] + [
        (2, 3)
    ]
    assert (
        collect_sorted_rows(find_overlaps(docs, benchmark_df), "key.doc_id", "item_id")
        == expected
    )
    assert collect_sorted_rows(flag_contamination(docs, benchmark_df)) == [
        (0, True, 4),
        (1, True, 4),
        (2, True, 1),
    ]


def test_handles_empty_inputs(spark):
    assert flag_contamination(
        documents(spark, []), benchmark(spark, [BENCHMARK_TEXT])
    ).isEmpty()
    assert (
        decontaminate(
            documents(spark, [(1, BENCHMARK_TEXT)]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_config_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="would miss"):
        OverlapConfig(substitutions=3)


def test_contamination_query_flags_documents_containing_benchmark_items(
    spark, sample_dir, sample
):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [normalize(text).split() for (text,) in sample("benchmark", "text")]
    flags_df = queries.benchmark_contamination(spark, sample_dir)
    flagged_ids = {row.doc_id for row in flags_df.filter("contaminated").collect()}
    texts = {
        doc_id: normalize(text)
        for doc_id, text in sample("documents", "doc_id", "text")
    }
    full_match_ids = {
        i for i, text in texts.items() if any(" ".join(item) in text for item in items)
    }
    ngrams = [" ".join(item[i : i + 7]) for item in items for i in range(len(item) - 6)]
    assert full_match_ids and full_match_ids <= flagged_ids
    assert all(
        any(ngram in texts[doc_id] for ngram in ngrams) for doc_id in flagged_ids
    )
