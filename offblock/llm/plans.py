"""Predefined queries over a directory containing the `documents`, `labels` and `pages` tables.

Each query applies one operator to a full table with production settings. Large outputs are
reported as digests so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    transform,
)

from offblock.functions.columns import alias_columns
from offblock.llm.bpe.tokenizer import Tokenizer
from offblock.llm.classifiers.quality import QualityModel, train_quality_model
from offblock.llm.classifiers.toxicity import train_toxicity_model
from offblock.llm.dedup.exact import duplicate_groups
from offblock.llm.dedup.simhash import near_duplicate_groups
from offblock.llm.extraction.extractor import default_extractor
from offblock.llm.ngram.scoring import score_documents
from offblock.llm.ngram.training import train_language_model
from offblock.llm.packing.sequences import chunk_documents, pack
from offblock.llm.secrets.rules import BASE_RULES
from offblock.llm.secrets.scan import find_secrets
from offblock.sources.folders import new_work_dir_path
from offblock.sources.tables import table_path

# Classifiers predict label 1 for scores at or above this threshold.
THRESHOLD = 0.3
END_OF_DOCUMENT_ID = 2

# Holdout split for each model, by document id: (number of folds, held-out fold).
LANGUAGE_MODEL_HOLDOUT = (5, 1)
TOXICITY_HOLDOUT = (4, 2)
QUALITY_HOLDOUT = (5, 0)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 80% of the corpus."""
    documents = _read(spark, data_dir, "documents")
    held_out = _in_fold(*LANGUAGE_MODEL_HOLDOUT)
    model = train_language_model(
        documents.where(~held_out), new_work_dir_path(spark, "language-model")
    )
    train_tokens = lit(model.summary.train_tokens).cast("long").alias("train_tokens")
    return score_documents(documents, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    round_trip = Tokenizer(spark).round_trip(col("text")).alias("coded")
    ids = col("coded.ids")
    digests = alias_columns(
        n_tokens=size(ids).cast("long"),
        ids_sha256=sha2(array_join(ids.cast("array<string>"), ","), 256),
        decoded_sha256=sha2("coded.decoded", 256),
    )
    return (
        _read(spark, data_dir, "documents")
        .select("doc_id", round_trip)
        .select("doc_id", *digests)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier and score every document."""
    documents = _read(spark, data_dir, "documents")
    held_out = _in_fold(*TOXICITY_HOLDOUT)
    model = train_toxicity_model(
        documents, _read_labels(spark, data_dir, "toxic").where(~held_out)
    )
    return _predict_held_out(documents, held_out, model.score(col("text")))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    text = default_extractor().main_text(col("html")).alias("text")
    texts = _read(spark, data_dir, "pages").select("page_id", "url", text)
    return texts.withColumn("n_chars", length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier and score every document."""
    score = quality_model(spark, data_dir).score(col("text"))
    return _predict_held_out(
        _read(spark, data_dir, "documents"), _in_fold(*QUALITY_HOLDOUT), score
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(_read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece in 1,024-token training sequences."""
    pieces = chunk_documents(
        _read(spark, data_dir, "documents"), Tokenizer(spark), END_OF_DOCUMENT_ID
    )
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the `BASE_RULES` matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(items, ",")

    kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_read(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        *alias_columns(
            base_sha256=sha2(format_spans(filter_spans(*kinds)), 256),
            spans=format_spans(col("spans")),
        ),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return duplicate_groups(_read(spark, data_dir, "documents"))


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents outside the holdout fold."""
    labels = _read_labels(spark, data_dir, "quality").where(~_in_fold(*QUALITY_HOLDOUT))
    return train_quality_model(_read(spark, data_dir, "documents"), labels)


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return _read(spark, data_dir, "labels").select("doc_id", col(column).alias("label"))


def _in_fold(folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo `folds` is `fold`. Null ids are in no fold."""
    return (
        (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold).alias("held_out")
    )


def _predict_held_out(
    documents: DataFrame, held_out: Column, score: Column
) -> DataFrame:
    scores = documents.select("doc_id", held_out, score.alias("score"))
    return scores.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW best_first AS (PARTITION BY content ORDER BY n DESC, doc_id NULLS LAST)
"""
