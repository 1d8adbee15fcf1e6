from collections import Counter

import pytest

import corpus_pipeline
from stockloom.llm.steps import store
from stockloom.sources.scratch import create_local_df
from tests.llm.corpus import (
    EDGE_DOCUMENTS,
    create_documents_df,
    reference_token_ids,
    generate_text,
)

# The email address and toxic terms are synthetic test data.
EMAIL_ADDRESS = "someone@example.com"
CLEAN_DOCUMENTS = [(n, generate_text(n, 80), "en") for n in range(100, 220)]
TOXIC_DOCUMENTS = [
    (
        n,
        f"{generate_text(n, 40)} grumblewort {generate_text(n + 50, 40)} snarfhead",
        "en",
    )
    for n in range(300, 330)
]
LOW_QUALITY_DOCUMENTS = [
    (n, generate_text(n, 80).upper().replace(" ", " | ")) for n in range(400, 410)
]
DUPLICATE_DOCUMENTS = [(500, generate_text(100, 80)), (501, generate_text(101, 83))]
PII_DOCUMENTS = [(600, f"{generate_text(600, 80)} Write to {EMAIL_ADDRESS} or Ms. Ek.")]


def write_corpus(spark, data_dir, rows) -> str:
    create_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(row[0], int(row in TOXIC_DOCUMENTS)) for row in rows[::2]]
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tokenizer, tmp_path):
    edge_rows = [row for row in EDGE_DOCUMENTS if row[0] not in (4, 6)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        CLEAN_DOCUMENTS
        + TOXIC_DOCUMENTS
        + LOW_QUALITY_DOCUMENTS
        + DUPLICATE_DOCUMENTS
        + PII_DOCUMENTS
        + edge_rows,
    )
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], data_dir)))
    *document_dfs, pieces_df = stage_dfs
    assert all(df.dtypes == document_dfs[0].dtypes for df in document_dfs)

    input_ids, high_quality_ids, non_toxic_ids, deduplicated_ids, masked_ids = [
        Counter(row.doc_id for row in df.collect()) for df in document_dfs
    ]
    assert set(input_ids - high_quality_ids) == {
        *range(400, 410),
        1,
        2,
        3,
        5,
        7,
        9,
        None,
        2**62,
    }
    assert set(high_quality_ids - non_toxic_ids) == set(range(300, 330))
    assert non_toxic_ids - deduplicated_ids == Counter([10, 10, 500, 501])
    assert masked_ids == deduplicated_ids

    masked_rows = document_dfs[-1].collect()
    assert all(
        EMAIL_ADDRESS not in row.text and row.n_chars == len(row.text)
        for row in masked_rows
    )
    expected_token_count = sum(
        len(reference_token_ids(tokenizer, row.text)) + 1 for row in masked_rows
    )
    assert sum(row.length for row in pieces_df.collect()) == expected_token_count


@pytest.mark.parametrize(
    "rows", [[], CLEAN_DOCUMENTS[:2] + DUPLICATE_DOCUMENTS + LOW_QUALITY_DOCUMENTS[:1]]
)
def test_pipeline_runs_end_to_end_on_small_or_empty_input(spark, tmp_path, rows):
    pieces_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    assert sorted(row.doc_id for row in pieces_df.collect()) == [
        row[0] for row in rows[:2]
    ]


def test_pii_masking_does_not_add_missing_length_column(spark, generated_dir):
    documents_df = spark.sql("SELECT 1L AS doc_id, 'nothing personal' AS text")
    assert (
        corpus_pipeline.replace_personal_data(
            spark, documents_df, generated_dir
        ).collect()
        == documents_df.collect()
    )
