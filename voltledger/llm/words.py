"""Dictionary-encoded tokens for a batch of texts, so each distinct word is processed only once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voltledger.llm.ragged import Ragged, sizes_to_offsets, to_numpy, utf8_bytes

# The two multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class Words:
    """Tokenized texts: ``codes`` holds one row of ``vocabulary`` indices per text."""

    vocabulary: pa.Array
    codes: Ragged

    def respell(self, replacements: pa.Array) -> "Words":
        """Replace each vocabulary entry with the zero or more tokens of its replacement."""
        tokens = split_words(replacements)
        return Words(tokens.vocabulary, self.codes.expand(tokens.codes))

    def per_word(self, vocab_values: pa.Array) -> np.ndarray:
        """Map one value per vocabulary entry to one value per token."""
        return to_numpy(vocab_values)[self.codes.values]

    def hashes(self) -> Ragged:
        """Return a 64-bit hash for each token that is stable across batches."""
        vocab_bytes = utf8_bytes(self.vocabulary)
        positions = np.arange(len(vocab_bytes.values)) - np.repeat(
            vocab_bytes.offsets[:-1], vocab_bytes.sizes
        )
        byte_hashes = mix64((positions * 256 + vocab_bytes.values + 1).view(np.uint64))
        hashes = mix64(np.add.reduceat(byte_hashes, vocab_bytes.offsets[:-1]))
        return Ragged(hashes[self.codes.values], self.codes.offsets)


def split_words(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace. ``texts`` must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(non_empty).dictionary_encode()
    offsets = sizes_to_offsets(non_empty)[token_lists.offsets.to_numpy()]
    return Words(encoded.dictionary, Ragged(encoded.indices.to_numpy(), offsets))


def split_alphanumeric_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens."""
    words = split_words(texts)
    lowercased = pc.utf8_lower(words.vocabulary)
    return words.respell(replace_in_punctuated(lowercased, {r"[^\pL\pN\pM]+": " "}))


def replace_in_punctuated(tokens: pa.Array, replacements: dict[str, str]) -> pa.Array:
    """Apply regex replacements in order, skipping purely alphanumeric tokens."""
    has_punctuation = pc.invert(pc.utf8_is_alnum(tokens))
    selected = tokens.filter(has_punctuation)
    for pattern, replacement in replacements.items():
        selected = pc.replace_substring_regex(selected, pattern, replacement)
    return pc.replace_with_mask(tokens, has_punctuation, selected)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection with full avalanche."""
    values = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)
