"""Find occurrences of lexicon terms in text and weight them by their surrounding context."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voltledger.llm.fuzzy_lexicon import SUFFIX_WILDCARD, MAX_EDITS, Lexicon
from voltledger.llm.ragged import to_numpy
from voltledger.llm.words import Words, replace_in_punctuated, split_words

# A hit's form is its edit distance, or OBFUSCATED_FORM if digits or symbols replace letters.
OBFUSCATED_FORM = MAX_EDITS + 1
N_FORMS = OBFUSCATED_FORM + 1

OPENING, CLOSING = "«", "»"
# Applied in order to each whitespace-delimited token: quotation marks become separate words, other
# punctuation splits words, and obfuscation symbols are preserved only inside a word.
_NORMALIZATION_RULES = {
    r"""^[(\[]*["'“‘„«‹]+([\pL\pN])""": r"« \1",
    r"""([\pL\pN][.,!?]*)["'”’“»›]+[^\pL\pN]*$""": r"\1 »",
    r"[^\pL\pN\pM*@$!#«»]+|([«»])": r" \1 ",
    r"(^| )[*@$!#]+|[*@$!#]+( |$)": " ",
}

CONTEXT_WORDS = 5
QUOTATION_WORDS = 40
# Words that introduce reported speech or talk about a word, in English, German, French and Spanish.
REPORTED_SPEECH_WORDS = (
    "said wrote called quoted shouted posted word term insult slur "
    "sagte schrieb nannte wort beleidigung écrit traité insulte dijo llamó palabra insulto"
).split()
# Words that address the reader, in the same languages.
SECOND_PERSON_WORDS = (
    "you your yourself dich dein deine bist toi vous eres usted".split()
)
# Weight multipliers for hits that are quoted, in reported speech, or aimed directly at the reader.
QUOTED_FACTOR = 0.2
REPORTED_FACTOR = 0.4
ADDRESSED_FACTOR = 2.0


@dataclass(frozen=True)
class Hits:
    """Parallel arrays with an entry per hit; ``places`` are positions in the chunk's ``words``."""

    words: Words
    places: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    forms: np.ndarray
    context: np.ndarray


def split_words_with_quote_markers(texts: pa.Array) -> Words:
    """Split into lowercase words, normalizing quotes to :data:`OPENING` and :data:`CLOSING`."""
    words = split_words(texts)
    return words.respell(
        replace_in_punctuated(pc.utf8_lower(words.vocabulary), _NORMALIZATION_RULES)
    )


def find_hits(texts: pa.Array, lexicon: Lexicon) -> Hits:
    """Look up each distinct word once, then score the context of every matching occurrence."""
    words = split_words_with_quote_markers(texts)
    term_ids, edits = lexicon.nearest(words.vocabulary)
    is_obfuscated = (term_ids >= 0) & ~to_numpy(pc.utf8_is_alpha(words.vocabulary))
    # Obfuscation has zero edit cost, so compare spellings to distinguish it from digits in a term.
    for vocab_id in np.flatnonzero(is_obfuscated & (edits == 0)):
        spelling = lexicon.terms[term_ids[vocab_id]].removesuffix(SUFFIX_WILDCARD)
        is_obfuscated[vocab_id] = (
            not words.vocabulary[vocab_id].as_py().startswith(spelling)
        )
    positions = np.flatnonzero((term_ids >= 0)[words.codes.values])
    vocab_ids = words.codes.values[positions]
    rows = words.codes.row_of(positions)
    forms = np.where(is_obfuscated, OBFUSCATED_FORM, edits)[vocab_ids]
    return Hits(
        words,
        positions,
        rows,
        term_ids[vocab_ids],
        forms,
        _score_context(words, positions, rows),
    )


def _score_context(words: Words, positions: np.ndarray, rows: np.ndarray) -> np.ndarray:
    text_start = words.codes.offsets[rows]
    text_end = words.codes.offsets[rows + 1]

    def get_cue_distances(cues: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each hit's distance to the previous and next cue word in the same text."""
        cue_positions = np.flatnonzero(
            words.per_word(pc.is_in(words.vocabulary, pa.array(cues)))
        )
        cue_positions = np.concatenate([[-1], cue_positions, [len(words.codes.values)]])
        next_indices = np.searchsorted(cue_positions, positions)
        prev_cue = cue_positions[next_indices - 1]
        next_cue = cue_positions[next_indices]
        return (
            np.where(prev_cue >= text_start, positions - prev_cue, np.inf),
            np.where(next_cue < text_end, next_cue - positions, np.inf),
        )

    to_prev_open, to_next_open = get_cue_distances([OPENING])
    to_prev_close, to_next_close = get_cue_distances([CLOSING])
    quoted = (
        (to_prev_open < to_prev_close)
        & (to_next_close < to_next_open)
        & (to_prev_open + to_next_close <= QUOTATION_WORDS)
    )
    reported = get_cue_distances(REPORTED_SPEECH_WORDS)[0] <= CONTEXT_WORDS + np.where(
        quoted, to_prev_open, 0
    )
    addressed = (
        (np.minimum(*get_cue_distances(SECOND_PERSON_WORDS)) <= CONTEXT_WORDS)
        & ~quoted
        & ~reported
    )
    return (
        QUOTED_FACTOR**quoted * REPORTED_FACTOR**reported * ADDRESSED_FACTOR**addressed
    )
