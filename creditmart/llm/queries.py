"""Report queries that take `(spark, data_dir)` and run one operator over its full input table."""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    element_at,
    lit,
    sha2,
    size,
    sort_array,
)

from creditmart.llm import pieces
from creditmart.llm.decontamination import flag_contaminated
from creditmart.llm.jaccard import cluster_near_duplicates
from creditmart.llm.licenses import find_licenses
from creditmart.llm.line_dedup import dedup_lines
from creditmart.llm.pii import detect_pii
from creditmart.llm.pii_labelers import ENTITY_TYPES
from creditmart.llm.quality import evaluate_quality
from creditmart.llm.secret_scan import GENERIC_RULES, find_secrets
from creditmart.llm.spans import format_spans
from creditmart.llm.toxicity import fit_toxicity

NEAR_DUPLICATE_CLASSES_SQL = Path(__file__).with_name("near_duplicate_classes.sql")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `conversations` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality signals and verdict, using rules calibrated per language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    verdict_cols = ("base_failed", "kept", "failed_rule", "risk_bound")
    return evaluate_quality(docs, labels).select("doc_id", *signal_cols, *verdict_cols)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding labels in the 20% `held_out` split from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    in_holdout = crc32(col("doc_id").cast("string")) % 5 == 0
    scored_df = fit_toxicity(docs, labels.filter(~in_holdout)).score(docs)
    return scored_df.select(
        "doc_id",
        in_holdout.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("clauses").cast("long").alias("n_clauses"),
    )


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hashes of each document's token IDs and decoded text, plus source byte coverage."""
    return pieces.encode_and_decode(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (size("offsets") - 1).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        (element_at("offsets", -1) - col("offsets")[0])
        .cast("long")
        .alias("covered_bytes"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items in each document, allowing edits to up to 20% of an item's words."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster and links at a Jaccard threshold of 0.85 on 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, shingle_words=4, threshold=0.85)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line sequences from each document that already appeared earlier in the corpus."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document, with counts and a hash of the generic rule matches."""
    kinds = [rule.kind for rule in GENERIC_RULES]
    findings_df = find_secrets(read_table(spark, data_dir, "documents"))
    return _span_report(
        findings_df, F.filter("spans", lambda span: span["kind"].isin(kinds)), kinds
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license mentions, labels and highest template containment score."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "matches.label")).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document, with counts and a hash of the spans marked `certain`."""
    kinds = [entity_type.name for entity_type in ENTITY_TYPES if entity_type.certain]
    findings_df = detect_pii(read_table(spark, data_dir, "documents"))
    return _span_report(
        findings_df, F.filter("spans", lambda span: span["certain"]), kinds
    )


def _span_report(
    findings_df: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    return findings_df.withColumn("base", base_spans).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
