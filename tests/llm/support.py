"""Synthetic documents and helpers for the corpus tests."""

import os
import random
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key row score spans fingerprint first n ids length start seed features trusted toxic "
    "masked kind value payload content page record offset rank shard batch a.b"
).split()
# Null, empty and blank texts, a duplicate row, null IDs, and one ID with two different texts.
EDGE_CASE_DOCUMENTS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (904, "one"),
    (905, "Said twice, ÉÑ 😀 and so on."),
    (905, "Said twice, ÉÑ 😀 and so on."),
    (None, "a document that has no id"),
    (None, "and another of that kind too"),
    (906, "the first text under this id"),
    (906, "quite another one under it"),
]


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences, start = [], 0
    while start < n_words:
        stop = start + rng.randint(5, 15)
        sentences.append(" ".join(words[start:stop]).capitalize() + ".")
        start = stop
    return " ".join(sentences)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with at most three partitions from tuples and a DDL schema."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    ).coalesce(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples and add the conflicting columns."""
    return add_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """Return the path to a public tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    tokenizer_path: str, texts: Iterable[str | None], end_id: int
) -> list[bytes]:
    """Encode each full text directly with the tokenizer, in the ``ids`` column's binary format."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encoded = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    return [np.array([*ids, end_id], "<u4").tobytes() for ids in encoded]
