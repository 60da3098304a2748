"""Predefined corpus queries: each applies one operator to a full table with standard settings.

Each query takes ``(spark, data_dir)``. The directory contains ``<name>.parquet`` for these tables:

========== ===========================================================
documents  ``doc_id``, ``text``, ``source`` and any extra columns
labels     ``doc_id``, ``quality`` and ``toxic``, for some documents
benchmark  ``item_id`` and ``text`` of evaluation items
embeddings ``vec_id`` and ``embedding``
pages      ``page_id``, ``url`` and ``html``
========== ===========================================================

The tokenizer is loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
Queries that write files use a new scratch directory.
"""

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from voltledger.llm.decontamination import flag_contamination
from voltledger.llm.packing import pack_documents
from voltledger.llm.pii import find_pii
from voltledger.llm.quality import QualityClassifier
from voltledger.llm.search import quantize, top_k
from voltledger.llm.secret_scan import ALWAYS_REPORTED_PATTERNS, scan_secrets
from voltledger.llm.simhash import find_near_duplicate_groups
from voltledger.llm.token_store import read_tokens, write_tokens
from voltledger.llm.toxicity import ToxicityModel
from voltledger.llm.warc import WebArchive, base32_sha1
from voltledger.scratch import new_scratch_path
from voltledger.storage.folders import escape_glob_path

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named Parquet table from ``data_dir``."""
    return spark.read.parquet(escape_glob_path(f"{data_dir}/{name}.parquet"))


def get_default_tokenizer_path() -> str:
    """Return the path of the default tokenizer."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the 20% held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def train_quality_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Train a quality classifier using only the positive training labels."""
    labels = read_training_labels(docs.sparkSession, data_dir)
    return QualityClassifier.fit(docs, labels.filter(col("quality") == 1))


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Build sequences of up to 4096 token ids, each holding a single piece at ``offset`` 0."""
    output_dir = new_scratch_path(docs.sparkSession, "sequences")
    return pack_documents(
        docs, output_dir, get_default_tokenizer_path(), END_ID, max_length=4096
    ).select(
        *("doc_id", "start", "length"),
        crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id"),
        lit(0).cast("long").alias("offset"),
        *("batch", "ids"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's power-of-two pieces with their sequence ids and token checksums."""
    return build_packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity score and predicted label for each document."""
    docs = read_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(docs, read_training_labels(spark, data_dir))
    return _with_prediction(model.scores(docs), MIN_TOXICITY)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item, allowing two mismatched words."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by inner product for every fiftieth vector id."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality score and predicted label for each document."""
    classifier = train_quality_classifier(
        read_table(spark, data_dir, "documents"), data_dir
    )
    return _with_prediction(classifier.corpus_scores(), MIN_QUALITY)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read them back through the index and return each record's metadata."""
    archive = WebArchive(spark, new_scratch_path(spark, "archive"))
    archive.write(read_table(spark, data_dir, "pages"), min_revisit_bytes=0)
    return archive.read().select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(col("payload")).alias("payload_digest"),
        *("record_type", "refers_to"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets and verdicts, treating each document as a repository its source owns."""
    docs = read_table(spark, data_dir, "documents")
    spans = col("findings")
    return scan_secrets(docs, repository="doc_id", owner="source").select(
        "doc_id",
        *_summarize_spans(spans, ALWAYS_REPORTED_PATTERNS),
        *[
            _count_occurrences(spans["verdict"], verdict)
            for verdict in ("live", "shared", "example")
        ],
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read them back and return each one's metadata."""
    output_dir = new_scratch_path(spark, "tokens")
    write_tokens(
        read_table(spark, data_dir, "documents"),
        output_dir,
        get_default_tokenizer_path(),
        END_ID,
    )
    return read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII spans in each document."""
    pii_spans = find_pii(read_table(spark, data_dir, "documents"))
    return pii_spans.select(
        "doc_id", *_summarize_spans(col("spans"), ("email", "ip", "card", "phone"))
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def _summarize_spans(spans: Column, base_kinds: Iterable[str]) -> list[Column]:
    """Return a count per base kind, a hash of the base-kind spans, and all spans as a string."""

    def serialize_spans(span_array: Column) -> Column:
        parts = transform(
            span_array, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(parts, ",")

    base_spans = F.filter(spans, lambda span: span["kind"].isin(*base_kinds))
    return [
        *[_count_occurrences(spans["kind"], kind) for kind in base_kinds],
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    ]


def _count_occurrences(values: Column, target: str) -> Column:
    return (
        size(F.filter(values, lambda value: value == target))
        .cast("long")
        .alias(f"n_{target}")
    )
