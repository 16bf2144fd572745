"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from creditmart.llm import jaccard, queries, set_join
from creditmart.llm.set_relations import PostingEntry, compute_pairwise_overlaps, probe
from tests.comparing import assert_same_table, run_sql
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents,
    apply_random_edits,
    generate_words,
    generate_text,
    read_texts,
    with_conflicting_columns,
    split_words,
)
from tests.tables import collect_multiset


def brute_force_clusters(texts, width, threshold_percent):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    degrees, components = dict.fromkeys(shingles, 0), {
        doc_id: {doc_id} for doc_id in shingles
    }
    for (a, set_a), (b, set_b) in itertools.combinations(shingles.items(), 2):
        overlap = len(set_a & set_b)
        if overlap and 100 * overlap >= threshold_percent * (
            len(set_a) + len(set_b) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {n: (n, len(shingles[n]), min(components[n]), degrees[n]) for n in shingles}


def generate_near_duplicate_corpus(seed):
    """Generate star and chain near-duplicates, exact duplicates, boilerplate and low-vocabulary texts."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(6):
        words = base_words = generate_words(cluster_id, rng.choice([12, 60, 200]))
        for _ in range(30):
            words = apply_random_edits(
                words if cluster_id % 2 else base_words, rng.randrange(4), rng
            )
            texts.append(" ".join(words))
    texts += [f"{generate_text(9, 50)} {generate_text(100 + n, n)}" for n in range(30)]
    texts += [" ".join(rng.choices("aB", k=rng.randrange(60))) for _ in range(80)]
    return dict(enumerate(rng.sample(texts, len(texts))))


@pytest.mark.parametrize("width, percent", [(4, 85), (2, 50), (5, 100)])
def test_clusters_and_link_counts_match_brute_force(spark, width, percent):
    texts = generate_near_duplicate_corpus(width)
    clusters_df = jaccard.cluster_near_duplicates(
        make_documents(spark, texts.items()), width, percent / 100
    )
    assert collect_by_doc_id(clusters_df) == brute_force_clusters(texts, width, percent)


@pytest.mark.parametrize("width, percent", [(5, 80), (2, 50)])
def test_chunking_groups_and_posting_lists_preserves_results(
    spark, monkeypatch, width, percent
):
    monkeypatch.setattr(set_join, "CELL_SETS", 3)
    monkeypatch.setattr(set_join, "LIST_ENTRIES", 4)
    texts = generate_near_duplicate_corpus(7)
    clusters_df = jaccard.cluster_near_duplicates(
        make_documents(spark, texts.items()), width, percent / 100
    )
    assert collect_by_doc_id(clusters_df) == brute_force_clusters(texts, width, percent)


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    num_comparisons = spark.sparkContext.accumulator(0)
    original_compare = set_join.compare_cells

    def compare_cells_spy(batches, least):
        return original_compare(
            (num_comparisons.add(len(batch)) or batch for batch in batches), least
        )

    monkeypatch.setattr(set_join, "compare_cells", compare_cells_spy)
    words, num_docs = generate_words(0, 200), 6000
    texts = [
        " ".join([*words[: n % 200], str(n), *words[n % 200 + 1 :]])
        for n in range(num_docs)
    ]
    clusters_df = jaccard.cluster_near_duplicates(make_documents(spark, texts))
    assert collect_multiset(clusters_df, "component_id", "n_links") == {
        (0, num_docs - 1): num_docs
    }
    assert num_comparisons.value == 0


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = generate_words(0, 23)
    long_text = generate_text(1, 200_000)
    texts = [
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[4:]),
        "A b",
        "a\tB\n",
        "É",
        "é",
    ]
    texts = dict(enumerate([*texts, None, "", " ", long_text, f"{long_text} more"]))
    actual = collect_by_doc_id(
        jaccard.cluster_near_duplicates(make_documents(spark, texts.items()), 4, 0.85)
    )
    assert actual == brute_force_clusters(texts, 4, 85)
    assert [actual[n].component_id for n in texts] == [
        0,
        0,
        2,
        3,
        3,
        5,
        6,
        7,
        8,
        9,
        10,
        10,
    ]


def test_dedup_keeps_one_complete_row_per_cluster(spark):
    text = generate_text(0, 100)
    rows = [
        (5, text),
        (5, text),
        (5, "short"),
        (9, f"{text} more"),
        (1, None),
        (None, text),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    expected_df = with_conflicting_columns(make_documents(spark, [rows[0], *rows[-2:]]))
    assert collect_multiset(jaccard.drop_near_duplicates(docs)) == collect_multiset(
        expected_df
    )


def test_report_matches_brute_force_and_reference_sql(spark, small_dir):
    report_df = queries.near_duplicate_classes(spark, small_dir)
    assert collect_by_doc_id(report_df) == brute_force_clusters(
        read_texts(small_dir), 4, 85
    )
    assert_same_table(
        report_df, run_sql(queries.NEAR_DUPLICATE_CLASSES_SQL.read_text(), small_dir)
    )


@given(st.lists(st.sets(st.integers(0, 30), min_size=1), min_size=1, max_size=8))
def test_pairwise_overlaps_match_intersection_sizes(sets):
    overlaps = compute_pairwise_overlaps(
        [np.array(list(elements)) for elements in sets]
    )
    assert overlaps.tolist() == [[len(left & right) for right in sets] for left in sets]


@given(
    st.lists(
        st.builds(
            PostingEntry, st.integers(16, 24), st.integers(0, 5), st.integers(0, 9)
        )
    )
)
def test_block_skipping_preserves_pairs_passing_position_filter(entries):
    expected = {
        (a.group, b.group)
        for a, b in itertools.product(entries, repeat=2)
        if a.group < b.group
        and 9 * min(a.size - a.position, b.size - b.position) >= 4 * (a.size + b.size)
    }
    assert set(probe(sorted(entries), Fraction(4, 5))) == expected
