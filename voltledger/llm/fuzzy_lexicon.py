"""Fuzzy term matching by intersecting Levenshtein automata with a trie.

Each word has an automaton that accepts the strings within a bounded edit distance of it (Schulz and
Mihov, 2002). Its states are stored as one bitmask per edit count (Wu and Manber, 1992): bit ``i``
is set if the word's prefix of length ``i`` is reachable. The term trie is traversed once for all
words, and a branch is pruned as soon as no automaton has an active state in it.

An edit is an insertion, deletion, substitution or adjacent transposition. Leetspeak substitutions
and letter wildcards do not count as edits, unless the word has no letters (a number, for example).

A term ending in ``*`` is a prefix term. It matches every word that starts with the prefix, so one
entry covers a word's inflections and compounds.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voltledger.llm.ragged import Ragged, sizes_to_offsets, to_numpy, utf8_bytes

MAX_EDITS = 2
# A term's length plus its allowed edits must fit in a 32-bit state mask.
_STATE_LETTERS = 31
MAX_TERM_LENGTH = _STATE_LETTERS - MAX_EDITS
SUFFIX_WILDCARD = "*"
LEET_SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "69",
    "i": "1!",
    "l": "1!",
    "o": "0",
    "s": "5$",
    "t": "7",
    "z": "2",
}
LETTER_WILDCARDS = "*#"


def allowed_edits(term: str) -> int:
    """Return the edit limit: 0 up to 3 letters, 1 up to 7, else 2. Prefix terms get one fewer."""
    max_edits = min(len(term.removesuffix(SUFFIX_WILDCARD)) // 4, MAX_EDITS)
    return max(max_edits - term.endswith(SUFFIX_WILDCARD), 0)


@dataclass
class _Node:
    """A trie node.

    ``edits`` is the highest edit limit of any term in its subtree. ``lengths`` is a bitmask of the
    word lengths those terms can match.
    """

    children: dict[str, "_Node"] = field(default_factory=dict)
    terms: list[int] = field(default_factory=list)
    edits: int = 0
    lengths: int = 0


class Lexicon:
    """A trie of terms, each identified by its index in ``terms``."""

    def __init__(self, terms: Sequence[str]):
        self.terms = tuple(terms)
        self._root = _Node()
        for term_id, term in enumerate(self.terms):
            letters = term.removesuffix(SUFFIX_WILDCARD)
            if not 0 < len(letters) <= MAX_TERM_LENGTH:
                raise ValueError(
                    f"a term must have from 1 to {MAX_TERM_LENGTH} letters: {term!r}"
                )
            node, max_edits = self._root, allowed_edits(term)
            max_length = len(letters) + max_edits if letters == term else _STATE_LETTERS
            for letter in letters:
                node = node.children.setdefault(letter, _Node())
                node.edits = max(node.edits, max_edits)
                node.lengths |= 2 ** (max_length + 1) - 2 ** (len(letters) - max_edits)
            node.terms.append(term_id)

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and edit distance of each word's nearest term.

        Both are -1 if no term matches. Ties go to the term with the lowest index.
        """
        no_match = (MAX_EDITS + 1) * len(self.terms)
        best = np.full(len(words), no_match)
        automata = _LevenshteinAutomata(words)
        initial_states = np.tile(
            2 ** np.arange(1, MAX_EDITS + 2, dtype=np.uint32)[:, None] - 1, len(words)
        )
        root_frame = (
            np.arange(len(words)),
            initial_states,
            np.zeros_like(initial_states[1:]),
        )
        stack = [(edge, *root_frame) for edge in self._root.children.items()]
        while stack:
            (letter, node), word_ids, states, transpositions = stack.pop()
            states, transpositions = automata.read(
                letter, word_ids, states[: node.edits + 1], transpositions
            )
            active = np.flatnonzero(
                (states[-1] != 0) & (automata.last[word_ids] & node.lengths != 0)
            )
            word_ids, states, transpositions = (
                word_ids[active],
                states[:, active],
                transpositions[:, active],
            )
            for term_id in node.terms:
                term = self.terms[term_id]
                accepting = (
                    states
                    if term.endswith(SUFFIX_WILDCARD)
                    else states & automata.final[word_ids]
                )
                distances = (accepting == 0).sum(axis=0)
                is_match = distances <= allowed_edits(term)
                np.minimum.at(
                    best,
                    word_ids[is_match],
                    distances[is_match] * len(self.terms) + term_id,
                )
            if len(word_ids):
                stack += [
                    (edge, word_ids, states, transpositions)
                    for edge in node.children.items()
                ]
        distances, term_ids = np.divmod(best, max(len(self.terms), 1))
        return np.where(best < no_match, term_ids, -1), np.where(
            best < no_match, distances, -1
        )


class _LevenshteinAutomata:
    """Levenshtein automata for a batch of words. ``last`` holds each one's last-state bit.

    ``final`` holds the same bit, or 0 if the word is so long that only a prefix term can match it.
    """

    def __init__(self, words: pa.Array):
        fits_in_state = pc.utf8_length(words).to_numpy() <= _STATE_LETTERS
        words = pc.utf8_slice_codeunits(words, 0, _STATE_LETTERS)
        text = utf8_bytes(words).values.tobytes().decode()
        lengths = pc.utf8_length(words).to_numpy()
        code_points = Ragged(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), sizes_to_offsets(lengths)
        )
        word_ids = code_points.row_numbers()
        symbol_positions = np.flatnonzero(
            _is_in_charset(
                code_points.values,
                "".join(LEET_SUBSTITUTIONS.values()) + LETTER_WILDCARDS,
            )
        )
        has_letter = to_numpy(pc.match_substring_regex(words, r"\pL"))
        leet_positions = symbol_positions[has_letter[word_ids[symbol_positions]]]
        # Caching a bound method would create a reference cycle and retain every chunk's arrays.
        self._places_of = lru_cache(64)(
            partial(_build_position_masks, code_points, word_ids, leet_positions)
        )
        self.last = np.uint32(1) << lengths.astype(np.uint32)
        self.final = self.last * fits_in_state

    def read(
        self,
        letter: str,
        word_ids: np.ndarray,
        states: np.ndarray,
        transpositions: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance the given words' automata by one letter; return new states and transpositions.

        ``transpositions`` holds the states reachable with one more edit if the next letter
        completes an adjacent transposition.
        """
        position_masks = self._places_of(letter)[word_ids]
        next_states = states << 1 & position_masks
        for edits in range(1, len(states)):
            prev_level = states[edits - 1]
            transposed = transpositions[edits - 1] & position_masks << 1
            next_states[edits] |= (
                prev_level | (prev_level | next_states[edits - 1]) << 1 | transposed
            )
        return next_states, states[:-1] << 2 & position_masks


def _is_in_charset(code_points: np.ndarray, charset: str) -> np.ndarray:
    return np.isin(code_points, np.array([*map(ord, charset)], np.uint32), kind="sort")


def _build_position_masks(
    code_points: Ragged, word_ids: np.ndarray, leet_positions: np.ndarray, letter: str
) -> np.ndarray:
    """Return a bitmask per word of the positions holding ``letter`` or a substitute for it."""
    positions = np.flatnonzero(code_points.values == ord(letter))
    if letter.isalpha():
        is_substitute = _is_in_charset(
            code_points.values[leet_positions],
            LEET_SUBSTITUTIONS.get(letter, "") + LETTER_WILDCARDS,
        )
        positions = np.concatenate([positions, leet_positions[is_substitute]])
    matched_word_ids = word_ids[positions]
    bits = 2 << (positions - code_points.offsets[matched_word_ids])
    return np.bincount(matched_word_ids, bits, len(code_points.offsets) - 1).astype(
        np.uint32
    )
