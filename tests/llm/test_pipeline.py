"""End-to-end pipeline tests on a synthetic corpus with one case for each stage."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    reference_token_ids,
    generate_text,
    table,
    get_tokenizer_path,
    add_conflicting_columns,
)

BENCHMARK_TEXT = generate_text(999, 20)
CLEAN_DOCUMENTS = [(seed, generate_text(seed, 60 + seed)) for seed in range(120)]
DIRTY_DOCUMENTS = [
    *[
        (200 + seed, generate_text(200 + seed).replace(" ", "$$ | "))
        for seed in range(20)
    ],
    (300, CLEAN_DOCUMENTS[7][1].replace(" ", "  ")),
    (301, f"{generate_text(301)} {BENCHMARK_TEXT}"),
    (302, f"{generate_text(302)} Write to someone@example.com today."),
]


def write_tables(spark, directory, rows) -> str:
    labels = [(doc_id, 1, 0) for doc_id, _ in CLEAN_DOCUMENTS[::2]] + [
        (None, 1, 0),
        (1, None, None),
    ]
    tables = {
        "documents": documents(spark, rows),
        "labels": table(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": table(
            spark, [(1, BENCHMARK_TEXT), (None, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(directory / f"{name}.parquet"))
    return str(directory)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    sf_dir = write_tables(
        spark,
        tmp_path,
        [*CLEAN_DOCUMENTS, CLEAN_DOCUMENTS[3], *DIRTY_DOCUMENTS, *EDGE_CASE_DOCUMENTS],
    )
    tokens_by_doc = {}
    for piece in (
        corpus_pipeline.run(spark, sf_dir)
        .filter("doc_id < 900")
        .sort("start")
        .collect()
    ):
        tokens_by_doc[piece.doc_id] = tokens_by_doc.get(piece.doc_id, b"") + piece.ids
    expected = dict(CLEAN_DOCUMENTS) | {
        302: f"{generate_text(302)} Write to [EMAIL] today."
    }
    assert tokens_by_doc.keys() == expected.keys()
    assert tokens_by_doc == dict(
        zip(expected, reference_token_ids(get_tokenizer_path(), expected.values(), 2))
    )


# The last case deliberately contains invalid UTF-8.
@pytest.mark.parametrize("rows", [[], [(None, None), (7, b"caf\xe9 au lait \xff")]])
def test_stages_preserve_schema_and_rows_for_empty_or_malformed_input(
    spark, tmp_path, rows
):
    sf_dir = write_tables(spark, tmp_path, [])
    docs = add_conflicting_columns(table(spark, rows, "doc_id long, text binary"))
    docs = docs.withColumn("text", docs["text"].cast("string"))
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        result_df = stage(spark, docs, sf_dir)
        assert (result_df.dtypes, result_df.collect()) == (
            docs.dtypes,
            docs.collect(),
        ), name
    assert packing_stage(spark, docs, sf_dir).filter("start = 0").count() == len(rows)
