"""Find and replace text spans using built-in Spark functions.

Spark can extract a pattern's matches but not their offsets, so offsets are derived from cumulative
sums of the match lengths and the gaps between them. Offsets are in code points, and end offsets are
exclusive. No step rescans the text for each span, so texts with many spans stay cheap to process.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

_BLOCK_SIZE = 256
_UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; Spark would recompute it in lambdas."""
    return transform(array(value), body)[0]


def find_matches(text: Column, patterns: Mapping[str, str]) -> Column:
    """Find each kind's leftmost non-overlapping matches, sorted by start and then pattern order.

    A match has ``start``, ``end``, ``kind`` and ``value``. The text must not be null, and patterns
    must not match the empty string.
    """

    def extract_matches(pattern_index: int, kind: str) -> Column:
        def with_gaps(values: Column) -> Column:
            gaps = when(size(values) > 0, split(text, patterns[kind]))
            return make_struct(
                number=lit(pattern_index), kind=lit(kind), values=values, gaps=gaps
            )

        return let(regexp_extract_all(text, lit(patterns[kind]), 0), with_gaps)

    def compute_spans(matches: Column) -> Column:
        values, gaps = matches["values"], matches["gaps"]
        offset_deltas = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(offset_deltas, lambda acc, delta: acc + delta),
            lambda end, i: make_struct(
                start=end - length(values[i]),
                number=matches["number"],
                end=end,
                kind=matches["kind"],
                value=values[i],
            ),
        )

    matches_by_kind = array(
        *[
            extract_matches(pattern_index, kind)
            for pattern_index, kind in enumerate(patterns)
        ]
    )
    non_empty_matches = F.filter(
        matches_by_kind, lambda matches: matches["gaps"].isNotNull()
    )
    return sort_array(flatten(transform(non_empty_matches, compute_spans)))


def with_context(text: Column, spans: Column, width: int) -> Column:
    """Add ``before`` and ``after`` fields to each span with up to ``width`` context characters."""

    def add_context(span: Column, utf32: Column) -> Column:
        before = _slice_utf32(
            utf32, greatest(span["start"] - width, lit(0)), span["start"]
        )
        after = _slice_utf32(utf32, span["end"], span["end"] + width)
        return span.withField("before", before).withField("after", after)

    def add_context_to_all(span_array: Column) -> Column:
        encoded = when(size(span_array) > 0, encode(text, "UTF-32"))
        return let(
            encoded,
            lambda utf32: transform(span_array, lambda span: add_context(span, utf32)),
        )

    return let(spans, add_context_to_all)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans, which must be sorted by start, with ``[KIND]``; overlaps share one mask."""

    def build_masked_text(
        span_array: Column, utf32: Column, max_ends: Column
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            mask = concat(lit("["), upper(span["kind"]), lit("]"))
            gap = _slice_utf32(utf32, prev_end, span["start"])
            return when(span["start"] >= prev_end, concat(gap, mask))

        suffix = _slice_utf32(utf32, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(span_array, build_segment), ""), suffix)

    def apply_masks(span_array: Column) -> Column:
        running_max_ends = prefix_scan(
            span_array["end"], lambda acc, end: greatest(acc, end)
        )
        masked_text = let(
            encode(text, "UTF-32"),
            lambda utf32: let(
                running_max_ends,
                lambda max_ends: build_masked_text(span_array, utf32, max_ends),
            ),
        )
        return when(size(span_array) > 0, masked_text).otherwise(text)

    return let(spans, apply_masks)


def switch_on_kind(kind: Column, cases: Mapping[str, Column]) -> Column:
    """Select the expression in ``cases`` for a span's kind without evaluating the others."""
    return coalesce(*[when(kind == name, case) for name, case in cases.items()])


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sums or maxima of a non-empty array of non-negative integers.

    Appending to an array copies it, so long arrays are processed in blocks.
    """

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, x: concat(acc, array(combine(element_at(acc, -1), x))),
        )

    def split_into_blocks(values: Column) -> Column:
        last_index = size(values) - 1
        return transform(
            sequence(lit(0), last_index, lit(_BLOCK_SIZE)),
            lambda start: transform(
                sequence(start, least(start + _BLOCK_SIZE - 1, last_index)),
                lambda i: values[i],
            ),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_totals = transform(
            blocks, lambda block: aggregate(block, lit(0), combine)
        )
        return let(
            scan(block_totals, lit(0)),
            lambda prefixes: flatten(
                transform(
                    blocks,
                    lambda block, i: F.slice(scan(block, prefixes[i]), 2, _BLOCK_SIZE),
                )
            ),
        )

    return let(let(numbers, split_into_blocks), scan_blocks)


def make_struct(**fields: Column) -> Column:
    """Build a struct column with one field per keyword argument."""
    return struct(*[value.alias(name) for name, value in fields.items()])


def _slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
    """Decode a substring from UTF-32 bytes; the fixed width avoids scanning from the start."""
    # The decoder strips a leading byte order mark, so prepend one to preserve any in the text.
    slice_bytes = substring(utf32, 4 * start + 1, 4 * (end - start))
    return decode(concat(lit(_UTF32_BOM), slice_bytes), "UTF-32")
