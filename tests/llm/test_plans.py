"""Test the predefined queries on a full dataset against Python references and held-out labels."""

import html
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from offblock.llm import plans
from offblock.llm.__main__ import main
from offblock.llm.secrets.rules import BASE_RULES
from tests.helpers import assert_matches_sql, read_table_rows
from tests.llm.test_ngram import ReferenceNgramModel
from tests.llm.test_packing import get_contiguous_bin_loads
from tests.llm.test_secrets import reference_spans
from tests.llm.test_simhash import find_near_duplicate_components, reference_simhash


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(small_dir):
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }


def pair_rows_with_texts(result_df, texts):
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    return [(row, texts[row.doc_id]) for row in rows]


def digest(text):
    return sha256(text.encode()).hexdigest()


def fold(doc_id, num_folds):
    return crc32(str(doc_id).encode()) % num_folds


def test_language_model_outperforms_unigram_baseline_on_holdout(
    spark, small_dir, texts
):
    reference_model = ReferenceNgramModel(
        [row for row in texts.items() if fold(row[0], 5) != 1], 3, float
    )
    rows = pair_rows_with_texts(plans.language_model_scores(spark, small_dir), texts)
    for row, text in rows:
        *expected_stats, expected_score = reference_model.row(text)
        assert (row.held_out, row.train_tokens) == (
            fold(row.doc_id, 5) == 1,
            reference_model.total,
        )
        assert [row.n_tokens, row.n_known, row.base_score] == pytest.approx(
            expected_stats, rel=1e-9
        )
        assert row.score == pytest.approx(expected_score, abs=0.02 * row.n_tokens)
    assert sum(row.score - row.base_score for row, _ in rows if row.held_out) > 0


def test_token_digests(spark, small_dir, texts, library_tokenizer):
    for row, text in pair_rows_with_texts(
        plans.bpe_round_trip(spark, small_dir), texts
    ):
        token_ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        assert row[1:] == (
            len(token_ids),
            digest(",".join(map(str, token_ids))),
            digest(text),
        )


@pytest.mark.parametrize(
    ("query", "label", "holdout"),
    [
        (plans.toxicity_scores, "toxic", (4, 2)),
        (plans.quality_scores, "quality", (5, 0)),
    ],
)
def test_holdout_recall_is_high_for_both_classes(
    spark, large_dir, query, label, holdout
):
    true_labels = {
        row["doc_id"]: row[label] for row in read_table_rows(large_dir, "labels")
    }
    rows = query(spark, large_dir).collect()
    assert all(
        row.held_out == (fold(row.doc_id, holdout[0]) == holdout[1]) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for class_label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == class_label
        ]
        assert predictions.count(class_label) / len(predictions) > 0.92


def test_extracts_article_text_from_each_page(spark, data_dir):
    expected = {}
    for page in read_table_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (re.sub("<[^>]*>", "", block) for block in re.split("<p>", article))
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {
        row[0]: row[1:] for row in plans.page_main_texts(spark, data_dir).collect()
    } == expected


def test_simhash_components(spark, small_dir, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    components = find_near_duplicate_components(list(fingerprints.values()), 4)
    for row, _ in pair_rows_with_texts(plans.simhash_groups(spark, small_dir), texts):
        fingerprint = fingerprints[row.doc_id]
        min_doc_id = min(
            doc_id
            for doc_id, other in fingerprints.items()
            if other in components[fingerprint]
        )
        assert (row.fingerprint, row.component_id) == (
            f"{fingerprint:016x}",
            min_doc_id,
        )


def test_packing_covers_every_token_with_little_padding(
    spark, small_dir, texts, library_tokenizer
):
    tokens_by_doc = {
        doc_id: [*library_tokenizer.encode(text).ids, 2]
        for doc_id, text in texts.items()
    }
    rows = plans.packed_pieces(spark, small_dir).collect()
    for row in rows:
        assert row.ids_crc32 == crc32(
            np.array(tokens_by_doc[row.doc_id][row.start :][: row.length], "<u4")
        )
    loads = get_contiguous_bin_loads(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert sum(loads) == sum(map(len, tokens_by_doc.values()))
    assert 0.97 * 1024 < np.mean(loads) <= max(loads) == 1024


def test_secret_digests(spark, data_dir):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for start, end, kind, _ in spans)

    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    rows = pair_rows_with_texts(plans.secret_spans(spark, data_dir), texts)
    assert any(row.n_assign for row, _ in rows)
    for row, text in rows:
        base_spans = reference_spans(text, BASE_RULES)
        counts = (
            sum(span[2] == rule.kind for span in base_spans) for rule in BASE_RULES
        )
        assert row[1:] == (
            *counts,
            digest(format_spans(base_spans)),
            format_spans(reference_spans(text)),
        )


def test_exact_duplicates_match_reference_sql(spark, data_dir):
    result_df = plans.exact_duplicates(spark, data_dir)
    assert_matches_sql(result_df, plans.EXACT_DUPLICATES_SQL, data_dir)


def test_cli_writes_result_and_does_not_overwrite(spark, small_dir, texts, tmp_path):
    command = ["exact_duplicates", small_dir, str(tmp_path / "result")]
    main(command)
    assert spark.read.parquet(command[-1]).count() == len(texts)
    with pytest.raises(FileExistsError):
        main(command)
