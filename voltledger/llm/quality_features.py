"""Surface features that separate prose from menus, noise and spam in space-delimited languages."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from voltledger.llm.ragged import Ragged, iter_text_slices, utf8_bytes
from voltledger.llm.words import split_words

_CHARACTER_CLASSES = {
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
    "exclamations": "!?",
    "punctuation": ".,;:",
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
}
_WORD_CLASSES = (
    "letterless_words",
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_pairs",
)
FEATURES = (*_CHARACTER_CLASSES, *_WORD_CLASSES, "log_words")

# Smoothing terms added to ratio denominators, so one unusual word cannot dominate a short text.
_EXTRA_WORDS, _EXTRA_BYTES = 10, 60


def extract_text_features(text: Column) -> Column:
    """Compute the :data:`FEATURES` array over a full non-null text. All but the last are ratios."""
    return arrow_udf(_compute_batch_features, "array<float>")(text)


def _compute_batch_features(texts: pa.Array) -> pa.Array:
    features = np.zeros((len(texts), len(FEATURES)), np.float32)
    for row_slice in iter_text_slices(texts):
        features[row_slice] = _compute_features(texts[row_slice])
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
    return pa.ListArray.from_arrays(offsets, features.ravel())


def _compute_features(texts: pa.Array) -> np.ndarray:
    text_bytes = utf8_bytes(texts)
    words = split_words(texts)
    codes = words.codes
    row_ids = words.codes.row_numbers()
    word_lengths = words.per_word(pc.utf8_length(words.vocabulary))
    has_letter = words.per_word(pc.match_substring_regex(words.vocabulary, r"\pL"))
    bigram_starts = np.flatnonzero(row_ids[1:] == row_ids[:-1])
    left = codes.values[bigram_starts]
    right = codes.values[bigram_starts + 1]
    word_counts = [
        codes.totals(~has_letter),
        codes.totals(has_letter & (word_lengths <= 3)),
        codes.totals(word_lengths > 20),
        np.bincount(row_ids[bigram_starts[left == right]], minlength=len(texts)),
        _count_repeats(
            row_ids[bigram_starts],
            left.astype(np.int64) * len(words.vocabulary) + right,
            len(texts),
        ),
    ]
    ratios = np.column_stack(
        [
            _count_character_classes(text_bytes)
            / (text_bytes.sizes[:, None] + _EXTRA_BYTES),
            np.column_stack(word_counts) / (codes.sizes[:, None] + _EXTRA_WORDS),
        ]
    )
    return np.column_stack([ratios, np.log1p(codes.sizes)])


def _count_character_classes(text_bytes: Ragged) -> np.ndarray:
    class_lookup = np.zeros(256, np.uint8)
    for class_id, charset in enumerate(_CHARACTER_CLASSES.values(), start=1):
        class_lookup[list(charset.encode())] = class_id
    class_ids = class_lookup[text_bytes.values]
    positions = np.flatnonzero(class_ids)
    shape = (len(text_bytes.sizes), len(_CHARACTER_CLASSES))
    flat_idx = text_bytes.row_of(positions) * shape[1] + class_ids[positions] - 1
    return np.bincount(flat_idx, minlength=shape[0] * shape[1]).reshape(shape)


def _count_repeats(row_ids: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    keys = np.sort(values * n_rows + row_ids)
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] % n_rows, minlength=n_rows)
