"""PII detection and masking using built-in Spark functions, without a shuffle.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and
context words raise or lower their score. Distinctive PII types reach the default threshold in any
context. Types that look like ordinary numbers reach it only with a supporting context word nearby.

The patterns never backtrack over a run of characters and only start matching at the start of a run,
so they take linear time and constant stack space on any input.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    least,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    substr,
    transform,
    when,
)

from voltledger.llm.corpus import doc_id, sanitized_text
from voltledger.llm.spans import (
    switch_on_kind,
    find_matches,
    mask_spans,
    make_struct,
    with_context,
)

MIN_SCORE = 0.5
_CONTEXT_CHARACTERS = 40
_SUPPORT, _DOUBT = 0.3, 0.2


class Recognizer(NamedTuple):
    """Detection rules for one PII type. Context words are lowercase and space-separated."""

    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    supporting_words: str
    opposing_words: str


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits has a valid Luhn (mod 10) checksum."""
    weighted = transform(
        split(reverse(digits), ""),
        lambda digit, i: (F.ascii(digit) - ord("0")) * (i % 2 + 1),
    )
    checksum = aggregate(
        weighted, lit(0), lambda acc, x: acc + when(x > 9, x - 9).otherwise(x)
    )
    return checksum % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Check whether an IBAN has a valid mod-97 checksum. The input must not contain spaces."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    return when(
        length(_extract_digits(value)).between(12, 19),
        passes_luhn(_extract_digits(value)),
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    iban = replace(value, lit(" "))
    return when(length(iban).between(15, 34), passes_mod97(iban))


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|0000$")


_PHONE_CONTEXT_WORDS = (
    "phone telephone tel mobile cell call fax telefon téléphone teléfono telefone"
)
_NEGATIVE_CONTEXT_WORDS = "order invoice serial tracking part isbn example test"

RECOGNIZERS = {
    "email": Recognizer(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        0.8,
        "email mail contact write courriel correo",
        "example sample placeholder",
    ),
    "ip": Recognizer(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
        0.7,
        "ip address host client login adresse dirección",
        "version release build section chapter",
    ),
    "card": Recognizer(
        r"[0-9](?:[ -]?[0-9]){11,}+",
        _is_card,
        0.7,
        "card credit debit visa mastercard cvv expires karte carte tarjeta",
        _NEGATIVE_CONTEXT_WORDS,
    ),
    "phone": Recognizer(
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.7,
        _PHONE_CONTEXT_WORDS,
        _NEGATIVE_CONTEXT_WORDS,
    ),
    "iban": Recognizer(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?:[A-Z0-9]{1,3}| [0-9][A-Z0-9]{0,2})?\b",
        _is_iban,
        0.8,
        "iban account bank transfer konto compte cuenta",
        _NEGATIVE_CONTEXT_WORDS,
    ),
    "ssn": Recognizer(
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        _is_social_security_number,
        0.3,
        "ssn social taxpayer",
        _NEGATIVE_CONTEXT_WORDS,
    ),
    "local_phone": Recognizer(
        r"(?<![0-9(+]|[0-9][ .-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,5}[ .-][0-9]{4}\b",
        _is_phone,
        0.3,
        _PHONE_CONTEXT_WORDS,
        _NEGATIVE_CONTEXT_WORDS,
    ),
}


def find_pii_spans(
    text: Column,
    min_score: float = MIN_SCORE,
    recognizers: Mapping[str, Recognizer] = RECOGNIZERS,
) -> Column:
    """Return the validated PII spans (``kind``, ``start``, ``end``, ``score``) in non-null text.

    Spans are ordered by start, then by the order of ``recognizers``. Spans of different types may
    overlap. Every pattern must require a digit or an ``@``, because text with neither is skipped.
    """

    def to_scored_span(match: Column) -> Column:
        scores = {
            kind: _score_match(match, recognizer)
            for kind, recognizer in recognizers.items()
        }
        span_fields = {name: match[name] for name in ("kind", "start", "end")}
        return make_struct(**span_fields, score=switch_on_kind(match["kind"], scores))

    patterns = {kind: recognizer.pattern for kind, recognizer in recognizers.items()}
    matches = with_context(text, find_matches(text, patterns), _CONTEXT_CHARACTERS)
    candidate_spans = transform(matches, to_scored_span)
    valid_spans = F.filter(candidate_spans, lambda span: span["score"] >= min_score)
    return when(text.rlike("[0-9@]"), valid_spans).otherwise(array())


def find_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return ``doc_id`` and a ``spans`` array from :func:`find_pii_spans` for every row.

    Null or empty text has no spans, and long text is scanned in full. Duplicate rows and rows with
    a null id each get their own result. Extra columns are ignored.
    """
    return docs.select(
        doc_id(), find_pii_spans(sanitized_text(), min_score).alias("spans")
    )


def mask_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its type, such as ``[EMAIL]``.

    All rows and columns are preserved. If ``n_chars`` exists, it is updated where the text changes.
    Rows without PII, including those with null text, are unchanged.
    """
    masked_text = mask_spans(
        col("text").cast("string"), find_pii_spans(sanitized_text(), min_score)
    )
    with_masked = docs.select(struct("*").alias("row"), masked_text.alias("masked"))
    row = col("row").withField("text", col("masked"))
    if "n_chars" in docs.columns:
        masked_length = length("masked").cast(docs.schema["n_chars"].dataType)
        is_changed = col("masked") != col("row.text")
        row = row.withField(
            "n_chars", when(is_changed, masked_length).otherwise(col("row.n_chars"))
        )
    return with_masked.select(row.alias("row")).select("row.*")


def _score_match(match: Column, recognizer: Recognizer) -> Column:
    context = lower(concat_ws(" ", match["before"], match["after"]))

    def has_context_word(words: str) -> Column:
        return context.rlike(rf"(?<!\pL)(?:{'|'.join(words.split())})(?!\pL)").cast(
            "int"
        )

    adjustment = _SUPPORT * has_context_word(
        recognizer.supporting_words
    ) - _DOUBT * has_context_word(recognizer.opposing_words)
    score = F.round(least(recognizer.score + adjustment, lit(1.0)), 2)
    return when(recognizer.is_valid(match["value"]), score)
