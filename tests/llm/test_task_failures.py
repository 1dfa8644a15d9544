"""Test that task retries on reordered rows, as after executor loss, do not change results."""

import pytest
from pyspark import TaskContext

from offblock.llm.dedup.exact import duplicate_groups
from offblock.llm.dedup.simhash import near_duplicate_groups
from offblock.llm.ngram.scoring import score_documents
from offblock.llm.ngram.training import train_language_model
from offblock.llm.packing.sequences import chunk_documents, pack
from offblock.sources.folders import new_work_dir_path
from tests.llm.corpora import documents, generate_text


@pytest.mark.parametrize("operator", ["exact", "simhash", "language model", "packing"])
def test_task_retry_produces_same_rows(spark, tokenizer, tmp_path, operator):
    def train_and_score(df):
        model = train_language_model(df, new_work_dir_path(spark, "model"))
        return score_documents(df, model, block_bytes=2000)

    def fail_once(batches):
        if TaskContext.get().attemptNumber() == 0:
            yield from batches
            (tmp_path / "failed").touch()
            raise OSError("executor lost")
        yield from (batch[::-1] for batch in batches)

    run_operator = {
        "exact": duplicate_groups,
        "simhash": near_duplicate_groups,
        "language model": train_and_score,
        "packing": lambda df: pack(chunk_documents(df, tokenizer, end_id=2)),
    }[operator]
    input_df = documents(
        spark, ((n, generate_text(n % 50, 40)) for n in range(80))
    ).select("doc_id", "text")
    flaky_df = input_df.mapInArrow(fail_once, input_df.schema)
    assert sorted(run_operator(flaky_df).collect()) == sorted(
        run_operator(input_df).collect()
    )
    assert (tmp_path / "failed").exists()
