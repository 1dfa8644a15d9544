"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve the
input columns. Null text is treated as empty, and deduplication keeps one copy of duplicate rows.
Empty input produces an empty result.

Run it with `spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from offblock.llm.bpe.tokenizer import Tokenizer
from offblock.llm.classifiers.quality import filter_by_quality
from offblock.llm.dedup.exact import drop_exact_duplicates
from offblock.llm.dedup.simhash import drop_near_duplicates
from offblock.llm.packing.sequences import assemble_sequences, chunk_documents, pack
from offblock.llm.plans import END_OF_DOCUMENT_ID, THRESHOLD, quality_model
from offblock.llm.secrets.scan import redact_secrets
from offblock.session import build_session
from offblock.sources.folders import StagingDir, fail_if_exists, shared_folder
from offblock.sources.tables import table_path, write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled tables in `sf_dir`."""
    return filter_by_quality(docs, quality_model(spark, sf_dir), THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates using SimHash, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars` for the affected documents. No rows are dropped."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, checksum and sequence position."""
    chunks_df = chunk_documents(docs, Tokenizer(spark), END_OF_DOCUMENT_ID)
    packed_df = pack(chunks_df.withColumn("ids_crc32", crc32("ids")))
    return packed_df.selectExpr("* EXCEPT (ids)", "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing intermediate results."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    *cleaning_stages, (_, packing_stage) = STAGES
    with StagingDir(spark, shared_folder(spark)) as staging_dir:
        for name, stage in cleaning_stages:
            docs = write_table(stage(spark, docs, sf_dir), f"{staging_dir.path}/{name}")
        # Packing materializes its own chunks, so the intermediate tables are safe to delete.
        return packing_stage(spark, docs, sf_dir)


def main() -> None:
    """Write the training sequences of a data folder as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the sequences")
    args = parser.parse_args()
    spark = build_session()
    fail_if_exists(spark, args.output_dir)
    write_table(assemble_sequences(run(spark, args.data_dir)), args.output_dir)


if __name__ == "__main__":
    main()
