"""Test the pipeline on a synthetic corpus with one injected case per stage."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from offblock.sources.tables import write_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, labels, generate_text

CLEAN_DOCS = {100 + n: generate_text(100 + n, 20 + 10 * n) for n in range(60)} | {
    160: generate_text(160, 3000)
}
SPAM_DOCS = {200 + n: f"{generate_text(n, 6).upper()}!! " * 20 for n in range(20)}
INJECTED_DOCS = {
    300: CLEAN_DOCS[110].replace(" ", "", 3),
    301: f"{CLEAN_DOCS[160]} more",
    302: f"{generate_text(302, 200)} password=made-up-for-a-test {generate_text(303, 9)}",
}


def create_data_folder(spark, data_dir, rows):
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = labels(
        spark,
        [
            *((doc_id, 1) for doc_id in CLEAN_DOCS),
            *((doc_id, 0) for doc_id in SPAM_DOCS),
        ],
    )
    labels_df.withColumnRenamed("label", "quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_each_stage_and_preserves_clean_documents(
    spark, tmp_path, library_tokenizer
):
    data_dir = create_data_folder(
        spark, tmp_path, (CLEAN_DOCS | SPAM_DOCS | INJECTED_DOCS).items()
    )
    tokens_by_doc = defaultdict(list)
    for row in corpus_pipeline.run(spark, data_dir).orderBy("piece").collect():
        tokens_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    decoded = {
        doc_id: library_tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert decoded == CLEAN_DOCS | {
        302: INJECTED_DOCS[302].replace("made-up-for-a-test", "[REDACTED]")
    }


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_stages_handle_edge_cases_and_preserve_schema(spark, tmp_path, rows):
    data_dir = create_data_folder(spark, tmp_path, rows)
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    counts = []
    for name, stage in cleaning_stages:
        docs_df = write_table(stage(spark, docs_df, data_dir), f"{data_dir}/{name}")
        assert docs_df.dtypes == input_df.dtypes
        counts.append(docs_df.count())
    assert counts == ([16, 10, 10, 10] if rows else [0] * 4)
    assert (
        packing_stage(spark, docs_df, data_dir).where("piece = 0").count() == counts[-1]
    )
