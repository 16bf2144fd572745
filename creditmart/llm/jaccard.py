"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Identical sets are deduplicated, and sets that provably cannot match are pruned. `set_join` links
the remaining sets, and connected components group the links into clusters.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    octet_length,
    struct,
    xxhash64,
)

from creditmart.llm.components import find_connected_components
from creditmart.llm.scratch import materialize, scratch_workspace
from creditmart.llm.set_join import set_similarity_join, min_required_overlap
from creditmart.llm.shingles import shingle_set

SHINGLE_WORDS = 5
THRESHOLD = 0.8


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Cluster documents, returning `doc_id`, `n_shingles`, `component_id` and `n_links` for each.

    Two documents are linked when their shingle sets have a Jaccard similarity of at least
    `threshold`. `component_id` is the smallest `doc_id` in the connected component, and `n_links`
    counts directly linked documents, including exact duplicates.

    A text that is null or has no words yields an empty set and no links. Rows with the same id are
    treated as one document, represented by their largest set. Rows with a null id are excluded.
    Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and shingles need a word at least"
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select("doc_id", "text").filter(col("doc_id").isNotNull())

    with scratch_workspace(docs.sparkSession) as store:
        sketch = shingle_set(col("text"), shingle_words, share=2 * (1 - threshold))
        sketches = store(
            texts.select("doc_id", sketch.alias("set")).select("doc_id", "set.*")
        )
        doc_digests = store(
            sketches.groupBy("doc_id")
            .agg(F.max(struct("size", "digest")).alias("set"))
            .select("doc_id", "set.*")
        )
        distinct_sets = store(
            doc_digests.filter(col("size") > 0)
            .groupBy("digest", "size")
            .agg(
                F.min("doc_id").cast("long").alias("set_id"), count("*").alias("copies")
            )
        )
        candidate_sets = store(
            _prune_unmatchable_sets(distinct_sets, sketches, min_similarity)
        )
        shingle_sets = store(
            _compute_full_shingle_sets(texts, candidate_sets, shingle_words)
        )
        join_results = store(set_similarity_join(shingle_sets, min_similarity, store))

        edges = join_results.filter(col("node") > col("root"))
        set_clusters = store(
            join_results.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(find_connected_components(edges, store), "node", "left")
            .join(distinct_sets.drop("size"), col("node") == col("set_id"), "right")
        )
        n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))
        return materialize(
            doc_digests.join(set_clusters, "digest", "left").select(
                "doc_id",
                col("size").alias("n_shingles"),
                coalesce("root", "set_id", "doc_id").alias("component_id"),
                n_links.alias("n_links"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the full row with the smallest id in each cluster from `cluster_near_duplicates`.

    If several rows share that id, keep the one with the longest text. Null-id rows are all kept.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, threshold)
    representatives = clusters.filter(col("doc_id") == col("component_id"))
    id_counts = materialize(
        docs.groupBy("doc_id").count().join(representatives, "doc_id", "semi")
    )
    # Materialize duplicate ids separately so Spark knows their size and broadcasts them if small.
    unique_ids = id_counts.filter(col("count") == 1)
    duplicate_ids = materialize(id_counts.filter(col("count") > 1))

    rows = docs.select("doc_id", struct("*").alias("row"))
    longest_row = max_by("row", struct(octet_length("row.text"), xxhash64("row.text")))
    deduplicated = (
        rows.join(duplicate_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(longest_row.alias("row"))
    )
    return (
        rows.join(unique_ids.hint("shuffle_hash"), "doc_id", "semi")
        .union(materialize(deduplicated))
        .union(rows.filter(col("doc_id").isNull()))
        .select("row.*")
    )


def _prune_unmatchable_sets(
    distinct_sets: DataFrame, sketches: DataFrame, least: Fraction
) -> DataFrame:
    """Drop sets with too many exclusive shingles to reach the similarity threshold `least`.

    All sketches sample the same hash range, so a shingle found in only one set's sketch is in no
    other set. This prunes most documents at a fraction of the cost of counting every shingle.
    """
    set_hash = xxhash64("digest")
    exclusive_counts = (
        sketches.select(set_hash.alias("owner"), explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter(col("owner") == col("last_owner"))
        .groupBy("owner")
        .agg(count("*").alias("private"))
    )
    below_min_overlap = col("size") - col("private") < min_required_overlap(
        col("size"), least
    )
    return distinct_sets.join(
        exclusive_counts, (set_hash == col("owner")) & below_min_overlap, "anti"
    )


def _compute_full_shingle_sets(
    texts: DataFrame, candidate_sets: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute the full shingle set of each candidate from its source text."""
    # Candidates scale with the corpus, so never broadcast them. A hash join avoids sorting texts.
    return (
        texts.join(candidate_sets.hint("shuffle_hash"), col("doc_id") == col("set_id"))
        .withColumn("set", shingle_set(col("text"), shingle_words))
        .filter(col("set.digest") == col("digest"))
        .select("set_id", "size", "copies", "set.shingles")
        .dropDuplicates(["set_id"])
    )
