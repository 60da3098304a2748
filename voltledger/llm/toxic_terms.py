"""Learn a lexicon of words and stems that are strongly overrepresented in toxic texts.

Insults are inflected and compounded, and a single form is often too rare to be significant.
Evidence is therefore also aggregated by shared stem, which lets a stem match forms that never
appeared in the labelled data.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    left,
    length,
    lit,
    nvl,
    sequence,
)

from voltledger.llm.fuzzy_lexicon import SUFFIX_WILDCARD, MAX_TERM_LENGTH
from voltledger.llm.ragged import iter_text_chunks
from voltledger.llm.toxic_hits import (
    SECOND_PERSON_WORDS,
    REPORTED_SPEECH_WORDS,
    split_words_with_quote_markers,
)
from voltledger.llm.words import Words
from voltledger.scratch import Materializer

# Expected fraction of texts containing a toxic term that are actually toxic.
_TERM_PRECISION = 0.9
_MIN_STEM_LETTERS = 3
# Minimum number of toxic texts supporting a stem, so that a single long text cannot create stems.
_MIN_STEM_TEXTS = 3
# Multiple-testing correction: each word yields several stems, so they need this factor higher odds.
_STEM_PENALTY = 10


def learn_toxic_terms(
    sample: DataFrame,
    toxic_rate: float,
    n_texts: int,
    max_terms: int,
    materialize: Materializer,
) -> list[str]:
    """Return the terms whose likelihood ratio (toxic vs. chance) exceeds ``n_texts + 1``.

    ``sample`` has ``text`` and ``toxic`` columns. Returns up to ``max_terms``, highest score first.
    """
    word_scores = materialize(_compute_word_log_odds(sample, toxic_rate))
    ranked_terms = (
        word_scores.select(col("word").alias("term"), "evidence")
        .unionByName(_compute_stem_log_odds(word_scores))
        .filter(col("evidence") > math.log(n_texts + 1))
        .orderBy(desc("evidence"), length("term").desc(), "term")
    )
    return list(_drop_nested_stems(row["term"] for row in ranked_terms.take(max_terms)))


def _compute_word_log_odds(sample: DataFrame, toxic_rate: float) -> DataFrame:
    """Compute toxicity log odds per ``word``; ``witness`` is the hash of a toxic text using it.

    A word counts once per text, so that long texts cannot dominate. Occurrences in toxic texts are
    also deduplicated by their neighbouring words, so that copied passages add no evidence.
    """

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = split_words_with_quote_markers(chunk["text"])
            hashes = words.hashes().values
            rows = words.codes.row_numbers()
            prev_hashes = np.roll(hashes, 1) * (np.diff(rows, prepend=-1) == 0)
            next_hashes = np.roll(hashes, -1) * (np.diff(rows, append=-1) == 0)
            first_positions = _find_first_occurrences(words)
            yield pa.record_batch(
                {
                    "word": words.vocabulary.take(words.codes.values[first_positions]),
                    "neighbours": (3 * prev_hashes + next_hashes).view(np.int64)[
                        first_positions
                    ],
                    "witness": chunk["witness"].take(rows[first_positions]),
                }
            )

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = split_words_with_quote_markers(chunk["text"])
            doc_freqs = np.bincount(
                words.codes.values[_find_first_occurrences(words)],
                minlength=len(words.vocabulary),
            )
            yield pa.record_batch({"word": words.vocabulary, "in_clean": doc_freqs})

    toxic_occurrences = (
        sample.filter("toxic")
        .withColumn("witness", F.hash("text"))
        .mapInArrow(extract_occurrences, "word string, neighbours long, witness int")
        .groupBy("word", "neighbours")
        .agg(F.min("witness").alias("witness"))
    )
    clean_counts = sample.filter("not toxic").mapInArrow(
        count_doc_frequencies, "word string, in_clean long"
    )
    precision = max(_TERM_PRECISION, (1 + toxic_rate) / 2)
    toxic_weight = math.log(precision / toxic_rate)
    clean_weight = math.log((1 - precision) / (1 - toxic_rate))
    log_odds = toxic_weight * count("neighbours") + clean_weight * nvl(
        F.sum("in_clean"), lit(0)
    )
    return (
        toxic_occurrences.unionByName(clean_counts, allowMissingColumns=True)
        .filter(length("word").between(2, MAX_TERM_LENGTH))
        .filter(~col("word").isin(*SECOND_PERSON_WORDS, *REPORTED_SPEECH_WORDS))
        .groupBy("word")
        # Cast to decimal so that downstream sums do not depend on row order.
        .agg(
            log_odds.cast("decimal(18, 3)").alias("evidence"),
            F.min("witness").alias("witness"),
        )
    )


def _find_first_occurrences(words: Words) -> np.ndarray:
    """Return the position of each word's first occurrence in each text."""
    row_word_keys = (
        words.codes.row_numbers() * len(words.vocabulary) + words.codes.values
    )
    return np.unique(row_word_keys, return_index=True)[1]


def _compute_stem_log_odds(word_scores: DataFrame) -> DataFrame:
    """Sum word log odds per stem, excluding the top-scoring word, which does not need a stem."""
    prefix_lengths = sequence(lit(_MIN_STEM_LETTERS), length("word"))
    stem = concat(left("word", col("n_letters")), lit(SUFFIX_WILDCARD))
    return (
        word_scores.filter(length("word") >= _MIN_STEM_LETTERS)
        .withColumn("n_letters", explode(prefix_lengths))
        .groupBy(stem.alias("term"))
        .agg(
            (F.sum("evidence") - F.max("evidence") - math.log(_STEM_PENALTY)).alias(
                "evidence"
            ),
            count_distinct("witness").alias("n_texts"),
        )
        .filter(col("n_texts") >= _MIN_STEM_TEXTS)
        .drop("n_texts")
    )


def _drop_nested_stems(terms: Iterable[str]) -> Iterator[str]:
    """Drop each stem that is a prefix or an extension of an earlier stem."""
    seen_stems, seen_prefixes = set(), set()
    for term in terms:
        if term.endswith(SUFFIX_WILDCARD):
            prefixes = {term[:n] for n in range(1, len(term))}
            if term[:-1] in seen_prefixes or prefixes & seen_stems:
                continue
            seen_stems.add(term[:-1])
            seen_prefixes |= prefixes
        yield term
