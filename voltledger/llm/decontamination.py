"""Detect benchmark contamination in training text with spaced seeds, allowing word substitutions.

A seed is the hash of a word n-gram, skipping the positions that a fixed mask ignores. Document
seeds are joined to benchmark seeds, and each hit is verified by comparing the surrounding words.
The masks are lossless (Kucherov et al., "Multiseed Lossless Filtration", 2005): wherever an
overlap's substitutions fall, some mask avoids them all, so there are no false negatives.

Nearly all corpus seeds have no match. A size-capped Bloom filter drops them map-side; a larger
benchmark only increases the number of false positives that reach the join.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bit_count,
    bit_xor,
    bitwise_not,
    call_function,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    reverse,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voltledger.llm.corpus import document_key, sanitized_text, exclude_by_keys
from voltledger.llm.ragged import Ragged, iter_text_chunks
from voltledger.llm.spans import let, make_struct
from voltledger.llm.words import split_alphanumeric_words, mix64
from voltledger.operators.lookup import Lookup, join_lookup
from voltledger.scratch import write_out

log = logging.getLogger(__name__)

# Items shorter than the overlap window allow one substitution if they have at least this many words.
_MIN_FUZZY_MATCH_WORDS = 7
# Lossless for one substitution in _MIN_FUZZY_MATCH_WORDS words.
_SHORT_MASKS = ("11111", "110111", "111011")
_SEED_SCHEMA = "seed long, position long, around array<long>, span int"
_SEEDS_PER_BATCH = 16_384
_BLOOM_BITS_PER_SEED = 64
# The Bloom filter has between 2**20 and 2**28 bits, so it never exceeds 32 MB.
_BLOOM_WIDTHS = (20, 28)
_BLOOM_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria: ``words`` aligned words with at most ``substitutions`` mismatches.

    Words are lowercased runs of letters and digits. In ``masks``, 0 marks an ignored position.
    Shorter benchmark items must match in full, with one substitution allowed at 7 or more words.
    Items shorter than ``min_words`` could match by chance, so they are skipped and counted in a
    warning. Set ``min_words=1`` to search for every item.
    """

    words: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")
    min_words: int = 7

    def __post_init__(self) -> None:
        if not all(len(mask) <= self.words <= 31 for mask in self.masks):
            raise ValueError(
                "an overlap must be as long as its masks, and 31 words at most"
            )
        placements = [
            {shift + i for i, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.words - len(mask) + 1)
        ]
        for substituted in combinations(range(self.words), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks would miss substitutions at words {substituted}"
                )

    def masks_for(self, n_words: int) -> tuple[str, ...]:
        """Return the masks needed to find every overlap with an item of ``n_words`` words."""
        if n_words >= self.words:
            return self.masks
        if n_words < max(self.min_words, 1):
            return ()
        is_fuzzy = self.substitutions and n_words >= _MIN_FUZZY_MATCH_WORDS
        return _SHORT_MASKS if is_fuzzy else ("1" * n_words,)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item (``item_id``, ``text``).

    ``first_word`` and ``end_word`` (exclusive) bound the overlaps in the document with that ``key``.
    Items that share a passage each get a row; items with the same ``item_id`` count as one.
    """
    _, overlaps, group_members = _find_group_overlaps(docs, benchmark, config)
    return (
        join_lookup(overlaps, group_members, ["group"])
        .groupBy("key", "item_id")
        .agg(
            F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word")
        )
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and matched item count ``n_items``.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Long texts are
    not truncated. Rows with duplicate or null ids are evaluated on their own text, and duplicate
    rows each get a result. Extra columns are ignored.
    """
    keys, overlaps, group_members = _find_group_overlaps(docs, benchmark, config)
    n_items = zeroifnull("n_items")
    return keys.join(_count_items(overlaps, group_members), "key", "left").select(
        "key.doc_id", (n_items > 0).alias("contaminated"), n_items.alias("n_items")
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag, preserving all columns."""
    _, overlaps, _ = _find_group_overlaps(docs, benchmark, config)
    return exclude_by_keys(docs, overlaps.select("key").distinct())


def _find_group_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return every row's ``key``, the overlaps by ``group``, and each group's ``item_id`` values.

    Items that share a passage are grouped so that each hit is verified once for all of them.
    The documents are read in a single pass.
    """
    items = benchmark.select(
        col("item_id").alias("key"), sanitized_text().alias("text")
    )
    masks = _select_masks(items, config)
    passage_key = ["seed", "expected"]
    passages = (
        _extract_seeds(items, config, masks)
        .dropna(subset="seed")
        .select("seed", col("around").alias("expected"), col("key").alias("item_id"))
        .distinct()
    )
    seed_lookup = Lookup(
        passages.groupBy(passage_key).agg(bit_xor(xxhash64("item_id")).alias("group"))
    )
    group_members = (
        passages.join(seed_lookup.entries, passage_key)
        .select("group", "item_id")
        .distinct()
    )
    texts = docs.select(document_key(), sanitized_text().alias("text"))
    doc_seeds = write_out(
        _extract_seeds(texts, config, masks, _build_bloom_filter(seed_lookup.entries))
    )
    overlaps = (
        seed_lookup.join_to(doc_seeds.dropna(subset="seed"), ["seed"])
        .select("key", "group", inline(_verify_windows(config)))
        .groupBy("key", "group")
        .agg(F.min("start").alias("first_word"), F.max("end").alias("end_word"))
    )
    return doc_seeds.where(isnull("seed")).select("key"), overlaps, group_members


def _count_items(overlaps: DataFrame, group_members: DataFrame) -> DataFrame:
    """Return ``n_items`` per ``key``, computed once for each distinct set of matched groups."""
    doc_groups = write_out(
        overlaps.groupBy("key").agg(sort_array(collect_set("group")).alias("met"))
    )
    exploded_groups = (
        doc_groups.select("met").distinct().select(xxhash64("met"), explode("met"))
    )
    item_counts = (
        join_lookup(
            exploded_groups.toDF("combination", "group"), group_members, ["group"]
        ).groupBy("combination")
        # Wrap the id in a struct so that a null id is counted too.
        .agg(count_distinct(struct("item_id")).alias("n_items"))
    )
    keys = doc_groups.select("key", xxhash64("met").alias("combination"))
    return join_lookup(keys, item_counts, ["combination"])


def _select_masks(items: DataFrame, config: OverlapConfig) -> list[str]:
    """Return the masks required by the item lengths, and warn about items too short to search."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            word_counts = split_alphanumeric_words(chunk["text"]).codes.sizes
            yield pa.record_batch(
                {"n_words": np.minimum(word_counts, config.words).astype(np.int32)}
            )

    length_counts = dict(
        items.mapInArrow(count_words, "n_words int")
        .groupBy("n_words")
        .count()
        .collect()
    )
    if n_short := sum(
        n for n_words, n in length_counts.items() if not config.masks_for(n_words)
    ):
        total = sum(length_counts.values())
        log.warning(
            "%d of %d benchmark items are too short to be searched", n_short, total
        )
    return sorted(
        {mask for n_words in length_counts for mask in config.masks_for(n_words)}
    )


def _extract_seeds(
    texts: DataFrame,
    config: OverlapConfig,
    masks: Sequence[str],
    bloom: Broadcast | None = None,
) -> DataFrame:
    """Extract the seeds of ``text`` that pass the Bloom filter, along with their context.

    ``around`` holds the word hashes of all windows containing the seed, starting at ``position``.
    Out-of-bounds positions are padded with 0. Each text also emits one row with a null seed.
    Without a filter, texts are treated as benchmark items and use only the masks for their length.
    """
    key_type = texts.schema["key"].dataType.simpleString()
    schema = StructType.fromDDL(f"key {key_type}, {_SEED_SCHEMA}")
    _, *seed_fields = to_arrow_schema(schema)

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            null_columns = {
                field.name: pa.nulls(len(chunk), field.type) for field in seed_fields
            }
            yield pa.record_batch({"key": chunk["key"], **null_columns})
            word_hashes = split_alphanumeric_words(chunk["text"]).hashes()
            for mask_index, mask in enumerate(masks):
                seeds = _compute_masked_hashes(word_hashes.values, mask, mask_index)
                if bloom:
                    starts = _probe_bloom_filter(seeds, bloom.value)
                else:
                    length_uses_mask = [
                        mask in config.masks_for(n) for n in range(config.words + 1)
                    ]
                    row_uses_mask = np.take(
                        length_uses_mask, word_hashes.sizes, mode="clip"
                    )
                    starts = np.flatnonzero(
                        np.repeat(row_uses_mask, word_hashes.sizes)[: len(seeds)]
                    )
                starts = starts[
                    word_hashes.row_of(starts)
                    == word_hashes.row_of(starts + len(mask) - 1)
                ]
                for offset in range(0, len(starts), _SEEDS_PER_BATCH):
                    batch_starts = starts[offset : offset + _SEEDS_PER_BATCH]
                    yield pa.record_batch(
                        {
                            "key": chunk["key"].take(word_hashes.row_of(batch_starts)),
                            "seed": seeds[batch_starts].view(np.int64),
                            **_extract_seed_context(
                                word_hashes, batch_starts, len(mask), config.words
                            ),
                        }
                    )

    return texts.mapInArrow(hash_chunks, schema)


def _compute_masked_hashes(
    word_hashes: np.ndarray, mask: str, mask_index: int
) -> np.ndarray:
    multipliers = mix64(np.arange(len(mask), dtype=np.uint64) + 64 * mask_index + 1) | 1
    seeds = np.zeros(max(len(word_hashes) - len(mask) + 1, 0), np.uint64)
    for offset, bit in enumerate(mask):
        if bit == "1":
            seeds += word_hashes[offset : offset + len(seeds)] * multipliers[offset]
    return seeds


def _extract_seed_context(
    word_hashes: Ragged, starts: np.ndarray, span: int, window_size: int
) -> dict:
    rows = word_hashes.row_of(starts)
    row_start = word_hashes.offsets[rows, None]
    row_end = word_hashes.offsets[rows + 1, None]
    indices = starts[:, None] + np.arange(span - window_size, window_size)
    context = word_hashes.values.take(indices, mode="clip") * (
        (row_start <= indices) & (indices < row_end)
    )
    offsets = np.arange(len(starts) + 1, dtype=np.int32) * indices.shape[1]
    return {
        "position": (indices - row_start)[:, 0],
        "around": pa.ListArray.from_arrays(offsets, context.view(np.int64).ravel()),
        "span": np.full(len(starts), span, np.int32),
    }


def _verify_windows(config: OverlapConfig) -> Column:
    """Return the ``start`` and ``end`` of each matching window that contains the seed hit."""

    def build_bitmask(predicate: Callable[[Column, Column], Column]) -> Column:
        flags = reverse(zip_with("expected", "around", predicate))
        return aggregate(
            flags, lit(0).cast("long"), lambda acc, x: 2 * acc + x.cast("int")
        )

    def match_window(bitmasks: Column, shift: Column) -> Column:
        window_mask = call_function(
            "shiftleft", lit(2**config.words - 1).cast("long"), shift
        )
        length, n_equal = (
            bit_count(bitmasks[x].bitwiseAND(window_mask)) for x in ("both", "equal")
        )
        is_window_match = (length == config.words) & (
            length - n_equal <= config.substitutions
        )
        max_mismatches = when(
            length >= _MIN_FUZZY_MATCH_WORDS, min(config.substitutions, 1)
        ).otherwise(0)
        is_item_match = (length == bit_count(bitmasks["item"])) & (
            length - n_equal <= max_mismatches
        )
        item_offset = bit_count(
            bitwise_not(bitmasks["item"]).bitwiseAND(bitmasks["item"] - 1)
        )
        start = col("position") + greatest(shift, item_offset)
        return when(
            is_window_match | is_item_match,
            make_struct(start=start, end=start + length),
        )

    bitmask_struct = make_struct(
        item=build_bitmask(lambda item_word, doc_word: item_word != 0),
        both=build_bitmask(
            lambda item_word, doc_word: (item_word != 0) & (doc_word != 0)
        ),
        equal=build_bitmask(
            lambda item_word, doc_word: (item_word != 0) & (item_word == doc_word)
        ),
    )
    shifts = sequence(lit(0), config.words - col("span"))
    return array_compact(
        let(bitmask_struct, lambda x: transform(shifts, lambda i: match_window(x, i)))
    )


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    hash_width = int(
        np.clip((seeds.count() * _BLOOM_BITS_PER_SEED).bit_length(), *_BLOOM_WIDTHS)
    )
    bit_indices = [
        shiftright("seed", shift).bitwiseAND(2**hash_width - 1)
        for shift in _BLOOM_SHIFTS
    ]
    sparse_bitset = (
        seeds.select(explode(array(*bit_indices)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(2**hash_width // 64, "<i8")
    bitset[sparse_bitset["word"].to_numpy()] = sparse_bitset["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitset.view(np.uint8))


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    starts = np.arange(len(seeds))
    seeds = seeds.view(np.int64)
    for shift in _BLOOM_SHIFTS:
        bit_indices = seeds >> shift & (8 * len(bloom) - 1)
        is_set = (bloom[bit_indices >> 3] >> (bit_indices & 7) & 1).astype(bool)
        starts, seeds = starts[is_set], seeds[is_set]
    return starts
