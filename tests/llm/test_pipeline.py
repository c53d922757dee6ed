"""Test the corpus pipeline end to end. The low-quality texts and the credential are synthetic."""

import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from lotmend.session import work_table
from tests.llm.support import documents, count_ids, generate_text

CLEAN_DOCS = {i: generate_text(i, 80) for i in range(100, 160)}
LOW_QUALITY_DOCS = {
    i: " | ".join(generate_text(i).upper().split()) for i in range(200, 220)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[100], 301: f"{CLEAN_DOCS[101]} mori"}
CONTAMINATED_DOCS = {400: f"{generate_text(400, 40)} {generate_text('item', 30)}"}
DOCS_WITH_SECRETS = {
    500: f'{generate_text(500, 90)} token = "madeupvalue" {generate_text(501, 90)}'
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(i, int(i in CLEAN_DOCS)) for i in CLEAN_DOCS | LOW_QUALITY_DOCS if i % 2]
    for name, df in {
        "documents": documents(
            spark,
            (
                CLEAN_DOCS
                | LOW_QUALITY_DOCS
                | DUPLICATE_DOCS
                | CONTAMINATED_DOCS
                | DOCS_WITH_SECRETS
            ).items(),
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, generate_text("item", 30))], "item_id long, text string"
        ),
    }.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("as_if_large", [None, "filtered_joins", "shuffled_joins"])
def test_pipeline_applies_all_filters_and_redaction(
    spark, tables, tokenizer, request, as_if_large
):
    if as_if_large:
        request.getfixturevalue(as_if_large)
    reference_tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    chunks = corpus_pipeline.run(spark, tables).collect()
    texts = {
        chunk.doc_id: reference_tokenizer.decode(np.frombuffer(chunk.ids, "<u4")[:-1])
        for chunk in chunks
    }
    assert texts == CLEAN_DOCS | {
        500: DOCS_WITH_SECRETS[500].replace("madeupvalue", "[SECRET]")
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, tables, odd_docs, no_docs, name, stage
):
    result_df = work_table(stage(spark, odd_docs, tables), name)
    assert {4, 5, None} <= set(count_ids(result_df))
    assert result_df.dtypes == odd_docs.dtypes or name == "packing"
    assert work_table(stage(spark, no_docs, tables), name).collect() == []
