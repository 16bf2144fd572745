"""Exact Jaccard self-join of distinct sets with columns `set_id`, `size`, `copies` and `shingles`.

Based on Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017), and
partitioned to avoid skew from frequent shingles and large families of near-duplicates:

1. Build each set's prefix from its rarest shingles, and use it to assign a *family* of similar sets.
2. In large families, collect the sets that are very close to a pivot into a *clique*. Their distance
   to the pivot guarantees that they all match, so they need no pairwise comparison. Each clique is
   a *group*, and so is the remainder of each family.
3. Probe an inverted index of the prefixes, with positional filtering, to find candidate group pairs.
4. Split groups into *cells* of bounded size. For each pair of cells, compute the overlaps with one
   reference set and derive all other overlaps from those.
5. Emit only link counts and a spanning forest from each task, never the matching pairs.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from creditmart.llm.scratch import Materializer
from creditmart.llm.set_relations import compare_cells, probe_posting_lists

# Target sizes for splitting large groups and long posting lists. They bound per-task memory and
# do not affect the result.
CELL_SETS = 256
SHINGLES_PER_CELL = 250_000
LIST_ENTRIES = 256

# Number of members sampled per family. The pivot contains the shingles found in a majority of them.
PIVOT_SAMPLE_SIZE = 5


def set_similarity_join(
    sets: DataFrame, least: Fraction, materialize: Materializer
) -> DataFrame:
    """Link sets whose Jaccard similarity meets the threshold `least`.

    Each output row has a set ID (`node`), a `root` it is connected to, and a partial count of its
    `links`. Each link is weighted by the other set's `copies`.
    """
    families = materialize(_assign_families(_build_prefixes(sets, least, materialize)))
    grouped = families.join(
        materialize(_find_cliques(sets, families, least, materialize)), "set_id", "left"
    ).withColumn(
        "group", xxhash64(coalesce("clique", "family"), col("clique").isNull())
    )
    groups = materialize(
        grouped.groupBy("group").agg(
            _cell_count().alias("cells"),
            ((count("*") > 1) & (count("clique") == 0)).alias("meets_itself"),
            F.min("set_id").alias("root"),
            F.sum("clique_copies").alias("clique_total"),
        )
    )
    group_members = materialize(grouped.join(groups, "group"))
    clique_links = group_members.filter(col("clique").isNotNull()).select(
        "set_id", "root", col("clique_total") - col("clique_copies")
    )
    pairs = _find_candidate_group_pairs(group_members, least, materialize).union(
        groups.filter("meets_itself").select("group", "group")
    )
    return _compare_groups(sets, group_members, groups, pairs, least).union(
        clique_links
    )


def min_required_overlap(size: Column, least: Fraction) -> Column:
    """Return the minimum number of shingles a set of `size` must share with any matching set."""
    return ceil(size * least.numerator / least.denominator)


def _cell_count() -> Column:
    return ceil(greatest(count("*") / CELL_SETS, F.sum("size") / SHINGLES_PER_CELL))


def _build_prefixes(
    sets: DataFrame, least: Fraction, materialize: Materializer
) -> DataFrame:
    """Build each set's `prefix` in ascending frequency order, excluding shingles unique to the set.

    Positions are stored as `remaining`, the number of shingles from that one to the end of the set.
    """
    set_shingles = sets.select("set_id", "size", explode("shingles").alias("shingle"))
    frequencies = materialize(
        set_shingles.groupBy("shingle")
        .agg(count("*").alias("frequency"))
        .filter(col("frequency") > 1)
    )
    frequency_desc_window = Window.partitionBy("set_id").orderBy(
        desc("frequency"), desc("shingle")
    )
    return (
        set_shingles.join(frequencies, "shingle")
        .withColumn("remaining", row_number().over(frequency_desc_window))
        .filter(col("remaining") >= min_required_overlap(col("size"), least))
        .groupBy("set_id", "size")
        .agg(collect_list(struct("frequency", "shingle", "remaining")).alias("prefix"))
        .withColumn("prefix", sort_array("prefix"))
    )


def _assign_families(prefixes: DataFrame) -> DataFrame:
    """Add a `family` key that near-duplicates should share. The key only affects performance.

    A prefix starts with rare shingles from the document's own edits, followed by those common to
    its family, so the key is the first shingle that is at least half as frequent as the last.
    """
    max_frequency = element_at("prefix", -1)["frequency"]
    family = F.filter("prefix", lambda entry: 2 * entry["frequency"] >= max_frequency)[
        0
    ]["shingle"]
    return prefixes.withColumn("family", family)


def _build_pivots(
    sets: DataFrame, families: DataFrame, materialize: Materializer
) -> DataFrame:
    """Build a `pivot` shingle set for each multi-cell family, with the family key as `clique`."""
    large_families = (
        families.groupBy("family")
        .agg(_cell_count().alias("cells"))
        .filter(col("cells") > 1)
    )
    sample_rank = row_number().over(
        Window.partitionBy("family").orderBy(xxhash64("set_id"))
    )
    sampled_members = materialize(
        families.select("set_id", "family", sample_rank.alias("voter"))
        .filter(col("voter") <= PIVOT_SAMPLE_SIZE)
        .join(large_families, "family")
    )
    return (
        sets.join(sampled_members, "set_id")
        .select(
            col("family").alias("clique"), "cells", explode("shingles").alias("shingle")
        )
        .groupBy("clique", "cells", "shingle")
        .count()
        .filter(2 * col("count") > PIVOT_SAMPLE_SIZE)
        .groupBy("clique", "cells")
        .agg(collect_list("shingle").alias("pivot"))
    )


def _find_cliques(
    sets: DataFrame, families: DataFrame, least: Fraction, materialize: Materializer
) -> DataFrame:
    """Return the `set_id`, `clique` and copy count (`clique_copies`) of each clique member.

    The intersection of two sets is at least the pivot minus their missing shingles, and their union
    is at most the pivot plus their extra shingles. They are therefore guaranteed to match if
    neither uses more than half of the allowed difference.
    """
    pivots = materialize(_build_pivots(sets, families, materialize))
    # If an edit changed a near-duplicate's family shingle, its key is another of the pivot's shingles.
    family_to_clique = materialize(
        pivots.withColumn("family", explode("pivot"))
        .groupBy("family")
        .agg(F.max(struct("cells", "clique"))["clique"].alias("clique"))
    )
    pivot_size = F.size("pivot").cast("long")
    overlap = F.size(array_intersect("pivot", "shingles"))
    weighted_diff = least.denominator * (pivot_size - overlap) + least.numerator * (
        col("size") - overlap
    )
    return (
        sets.join(
            families.join(family_to_clique, "family").select("set_id", "clique"),
            "set_id",
        )
        .join(pivots, "clique")
        .filter(2 * weighted_diff <= (least.denominator - least.numerator) * pivot_size)
        .select("set_id", "clique", col("copies").alias("clique_copies"))
    )


def _find_candidate_group_pairs(
    group_members: DataFrame, least: Fraction, materialize: Materializer
) -> DataFrame:
    """Return the pairs of different groups (`left`, `right`) that may contain matching sets."""
    postings = materialize(
        group_members.select("group", "size", inline("prefix"))
        .groupBy("shingle", "group", "size")
        .agg(F.max("remaining").alias("remaining"))
    )
    posting_list_stats = materialize(
        postings.groupBy("shingle")
        .agg(
            ceil(count("*") / LIST_ENTRIES).alias("parts"),
            (F.min("group") < F.max("group")).alias("spans_groups"),
        )
        .filter("spans_groups")
    )
    bucket_pair = sort_array(array(pmod(xxhash64("group", "size"), "parts"), "part"))
    entry = struct("size", (col("size") - col("remaining")).alias("position"), "group")
    return (
        postings.join(posting_list_stats, "shingle")
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .withColumn("both_parts", bucket_pair)
        # Without this, groupBy reuses the join's partitioning and one task gets a whole posting list.
        .repartition("shingle", "both_parts")
        .groupBy("shingle", "both_parts")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select("entries")
        .mapInArrow(partial(probe_posting_lists, least=least), "left long, right long")
        .distinct()
    )


def _compare_groups(
    sets: DataFrame,
    group_members: DataFrame,
    groups: DataFrame,
    pairs: DataFrame,
    least: Fraction,
) -> DataFrame:
    """Compare each cell of a group with each cell of every group it is paired with."""
    sides = [col("left"), col("right")]
    directed_pairs = array(
        *(struct(a.alias("group"), b.alias("partner")) for a, b in (sides, sides[::-1]))
    )
    partners = pairs.select(inline(array_distinct(directed_pairs))).join(
        groups.select("group", "cells").toDF("partner", "partner_cells"), "partner"
    )
    cell_id = xxhash64("group", pmod(xxhash64("set_id"), "cells")).alias("cell")
    cell_assignments = group_members.join(partners, "group").select(
        "set_id", cell_id, "partner", "partner_cells"
    )
    cell_pair = (col("cell"), xxhash64("partner", "part"))
    return (
        sets.join(cell_assignments, "set_id")
        .withColumn("part", explode(sequence(lit(0), col("partner_cells") - 1)))
        .withColumns({"left": F.least(*cell_pair), "right": greatest(*cell_pair)})
        .select("left", "right", "cell", "set_id", "copies", "shingles")
        .repartition("left", "right")
        .sortWithinPartitions("left", "right", "set_id")
        .mapInArrow(
            partial(compare_cells, least=least), "node long, root long, links long"
        )
    )
