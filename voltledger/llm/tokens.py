"""Encode text as token ids using a ``tokenizers`` vocabulary file.

Columns named ``ids`` are binary and hold little-endian unsigned 32-bit integers, which
``numpy.frombuffer(ids, "<u4")`` reads without a copy.
"""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from voltledger.llm.ragged import Ragged, sizes_to_offsets, to_numpy
from voltledger.llm.words import Words, replace_in_punctuated, split_words

ID_TYPE = np.dtype("<u4")

# Each worker caches token ids per word. The cache stops growing once its words reach this size.
_MAX_CACHE_BYTES = 8 * 2**20
_WORDS_PER_CALL = 64
_PUNCTUATION_SPLIT_RULES = {r"^([A-Za-zÀ-ÖØ-öø-ÿ]+)([[:punct:]]+)$": r"\1 \2"}


class Encoder:
    """Encodes full texts without special tokens and appends ``end_id`` to each.

    Many tokenizers discard whitespace and encode each word and its trailing punctuation
    independently. For these, only distinct words are encoded, which gives the same ids much faster.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        tokenizer = Tokenizer.from_str(Path(tokenizer_file).read_text(encoding="utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self.end_id = end_id
        self.largest_id = max(end_id, *vocabulary.values())
        self.by_word = _encodes_words_independently(tokenizer)
        is_word_end = np.zeros(self.largest_id + 1, bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            is_word_end[
                [id_ for token, id_ in vocabulary.items() if token.endswith(suffix)]
            ] = True
        # Broadcast so executors don't need the file and each worker's cache persists across tasks.
        self._shared = spark.sparkContext.broadcast((tokenizer, is_word_end, []))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return one row of token ids per text."""
        tokenizer, _, _ = self._shared.value
        if self.by_word:
            ids = self._encode_words(_pre_tokenize(texts))
        else:
            ids = _tokenize(tokenizer, to_numpy(texts))
        terminated_ids = np.insert(ids.values, ids.offsets[1:], self.end_id)
        return Ragged(terminated_ids, ids.offsets + np.arange(len(ids.offsets)))

    def _encode_words(self, words: Words) -> Ragged:
        tokenizer, is_word_end, cache = self._shared.value
        cached_words, id_table = cache or (
            words.vocabulary[:0],
            _tokenize(tokenizer, []),
        )
        vocab_indices = pc.index_in(cached_words, words.vocabulary)
        rows = np.full(len(words.vocabulary), -1)
        rows[vocab_indices.drop_null().to_numpy()] = np.flatnonzero(
            to_numpy(vocab_indices.is_valid())
        )
        is_alpha = to_numpy(pc.utf8_is_alpha(words.vocabulary))
        alpha, non_alpha = (
            np.flatnonzero((rows < 0) & mask) for mask in (is_alpha, ~is_alpha)
        )
        rows[np.append(alpha, non_alpha)] = len(cached_words) + np.arange(
            len(alpha) + len(non_alpha)
        )
        alpha = words.vocabulary.take(alpha)
        non_alpha = words.vocabulary.take(non_alpha)
        id_table = id_table.append(
            _tokenize_alphabetic_words(tokenizer, is_word_end, to_numpy(alpha))
        )
        id_table = id_table.append(_tokenize(tokenizer, to_numpy(non_alpha)))
        if cached_words.nbytes < _MAX_CACHE_BYTES:
            cache[:] = pa.concat_arrays([cached_words, alpha, non_alpha]), id_table
        return Ragged(rows[words.codes.values], words.codes.offsets).expand(id_table)


def _pre_tokenize(texts: pa.Array) -> Words:
    words = split_words(texts)
    return words.respell(
        replace_in_punctuated(words.vocabulary, _PUNCTUATION_SPLIT_RULES)
    )


def _tokenize_alphabetic_words(
    tokenizer: Tokenizer, is_word_end: np.ndarray, words: np.ndarray
) -> Ragged:
    """Tokenize alphabetic words in space-joined batches, then split after end-of-word tokens."""
    if is_word_end.any():
        batches = np.split(words, range(_WORDS_PER_CALL, len(words), _WORDS_PER_CALL))
        ids = _tokenize(tokenizer, [" ".join(batch) for batch in batches]).values
        end_offsets = np.flatnonzero(is_word_end[ids]) + 1
        if len(end_offsets) == len(words):
            return Ragged(ids, np.append(0, end_offsets))
    return _tokenize(tokenizer, words)


def _tokenize(tokenizer: Tokenizer, texts: np.ndarray | list[str]) -> Ragged:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    rows = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    sizes = np.fromiter(map(len, rows), np.int64)
    return Ragged(
        np.fromiter(chain.from_iterable(rows), ID_TYPE), sizes_to_offsets(sizes)
    )


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = " It's  a\tÑew\nline,\r\n\x0b\x0c 12 ! end_ end?\" " + " ".join(
        added_tokens
    )
    words = _pre_tokenize(pa.array([probe]))
    per_word_ids = _tokenize(tokenizer, [*words.per_word(words.vocabulary), " \t\n"])
    return np.array_equal(per_word_ids.values, _tokenize(tokenizer, [probe]).values)
