"""Convert raw documents to token IDs: filter, deduplicate, decontaminate and encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `labels` and `benchmark`
tables. Every stage except the last preserves its input columns. Each operator documents how it
handles null text, duplicate rows and missing IDs. Empty input yields empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from creditmart.llm import pieces
from creditmart.llm.decontamination import drop_contaminated
from creditmart.llm.jaccard import drop_near_duplicates
from creditmart.llm.line_dedup import NearDuplicateConfig, drop_repeated_lines
from creditmart.llm.quality import drop_low_quality
from creditmart.llm.queries import read_table
from creditmart.llm.scratch import materialize, scratch_workspace
from creditmart.session import build_session

NEAR_DUPLICATE_CONFIG = NearDuplicateConfig(shingle_words=5, threshold=0.8)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the calibrated quality rules, including null and empty ones."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate spans of 3 lines or 200 characters, keeping the first, and recompute `n_chars`.

    Documents left empty are dropped. A document that loses lines to a near-duplicate is also
    dropped, because the next stage could no longer detect the remaining fragment as a duplicate.
    """
    deduped_df = drop_repeated_lines(
        docs, min_lines=3, min_chars=200, near_copies=NEAR_DUPLICATE_CONFIG
    )
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per cluster, using a Jaccard threshold of 0.8 on 5-word shingles."""
    return drop_near_duplicates(
        docs, NEAR_DUPLICATE_CONFIG.shingle_words, NEAR_DUPLICATE_CONFIG.threshold
    )


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, their byte `offsets` in the text, and `n_tokens`."""
    return pieces.encode(docs).withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate_documents),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` table, writing intermediate results to Parquet."""
    *filter_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_workspace(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line or through spark-submit."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "tables", help="folder of documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
