"""From raw documents to training sequences: filter, deduplicate, decontaminate, mask and pack.

    spark-submit corpus_pipeline.py <input tables directory> <new output directory>

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` contains the tables described in :mod:`voltledger.llm.queries`. All stages but the last
preserve the input columns, regardless of their names. They process text without truncation, treat
null text as empty, and return an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from voltledger.llm.decontamination import decontaminate
from voltledger.llm.pii import mask_pii
from voltledger.llm.queries import (
    MIN_QUALITY,
    build_packed_pieces,
    train_quality_classifier,
    read_table,
)
from voltledger.llm.simhash import drop_near_duplicates
from voltledger.scratch import working_tables, write_out
from voltledger.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that score below the quality threshold.

    The threshold is inclusive. Rows with identical text get the same result regardless of ID, even
    a null one. Null labels are ignored. If there are no trusted documents, all rows are kept.
    """
    return train_quality_classifier(docs, sf_dir).keep(docs, MIN_QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ID in each near-duplicate group.

    Null IDs sort last, and exact duplicates collapse to one row. Null and blank texts form one group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Each row is checked independently, even if its ID is null or duplicated. Empty texts are kept.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a type placeholder such as ``[EMAIL]`` and update ``n_chars``.

    All rows are kept, including duplicates. Rows with no PII spans, including nulls, are unchanged.
    """
    return mask_pii(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into sequences of power-of-two length, each with its token ``ids``.

    All rows are packed, including duplicates and null IDs. Empty text yields only the end token.
    """
    return build_packed_pieces(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_overlaps),
    ("personal_data", mask_personal_details),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    *initial_stages, last_cleaning_stage, packing_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    with working_tables(spark) as materialize:
        for stage in initial_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        cleaned_df = write_out(last_cleaning_stage(spark, docs, sf_dir))
    return packing_stage(spark, cleaned_df, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
