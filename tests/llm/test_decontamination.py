"""Test pigeonhole matching against a dynamic-programming edit distance reference."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from creditmart.llm import queries
from creditmart.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
    min_substring_edit_distance,
)
from tests.llm.corpus import (
    make_benchmark,
    collect_by_doc_id,
    make_documents,
    apply_random_edits,
    generate_text,
    read_rows,
    read_texts,
    with_conflicting_columns,
)
from tests.tables import collect_multiset


def substring_edit_distance(pattern, text):
    text, positions = np.array(text, object), np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for symbol in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text != symbol))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row.min()


def brute_force_matches(texts, items, max_error_percent):
    matches = set()
    for doc_id, text in texts.items():
        words = re.findall(r"[^\W_]+", text.lower())
        for item_id, item in items.items():
            pattern = re.findall(r"[^\W_]+", item.lower())
            distance = substring_edit_distance(pattern, words)
            if distance <= len(pattern) * max_error_percent // 100:
                matches.add((doc_id, item_id, distance))
    return matches


@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=120))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert min_substring_edit_distance(pattern, [text]) == substring_edit_distance(
        pattern, list(text)
    )


@pytest.mark.parametrize("percent", [0, 20, 40])
def test_fuzzy_search_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    items = {
        n: " ".join(rng.choices("abcdefgh", k=k))
        for n, k in enumerate([5, 9, 10, 31, 90])
    }
    texts = {}
    for doc_id in range(150):
        item = rng.choice(list(items.values())).split()
        passage = apply_random_edits(
            item, rng.randrange(len(item) * percent // 100 + 3), rng
        )
        prefix, suffix = (
            rng.choices("abcdefgh", k=rng.choice([0, 30])) for _ in range(2)
        )
        texts[doc_id] = " ".join(prefix + passage + suffix)
    docs = make_documents(spark, texts.items())
    benchmark = make_benchmark(spark, items.items())
    actual = find_benchmark_matches(docs, benchmark, percent / 100).collect()
    assert sorted(actual) == sorted(brute_force_matches(texts, items, percent))


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    # The questions are synthetic.
    question = "Which river flows through the Émile valley?"
    items = [
        (1, question),
        (1, question),
        (2, None),
        (3, ""),
        (4, "the"),
        (5, "一二三四五六"),
    ]
    texts = [
        None,
        "",
        "the",
        "which RIVER — flows\nthrough “the” émile valley",
        "见一二三四五六。",
    ]
    texts += [
        "x which river flows",
        "through the émile valley",
        (None, question),
        (0, None),
    ]
    texts += [f"{generate_text(0, 300_000)} {question} {question}"]
    docs = with_conflicting_columns(make_documents(spark, texts))
    benchmark = make_benchmark(spark, items)
    flagged_df = flag_contaminated(docs, with_conflicting_columns(benchmark))
    assert flagged_df.count() == len(texts)
    item_ids_by_doc = {
        row.doc_id: row.item_ids for row in flagged_df.filter("contaminated").collect()
    }
    assert item_ids_by_doc == {3: [1], 4: [5], None: [1], 9: [1]}
    assert collect_multiset(drop_contaminated(docs, benchmark)) == collect_multiset(
        docs.filter("doc_id IN (0, 1, 2, 5, 6)")
    )
    assert drop_contaminated(docs, make_benchmark(spark, [])).count() == len(texts)


def test_short_items_require_exact_match_and_do_not_drop_documents(spark):
    # The benchmark items are synthetic.
    items = [
        (1, "Émile"),
        (2, "the old stone bridge"),
        (3, generate_text(3, 5)),
        (4, "?!"),
        (5, None),
    ]
    texts = [
        "ÉMILE, émile",
        "over the old stone bridge to Émile",
        "the old iron bridge",
        None,
    ]
    texts += [f"{generate_text(3, 4)} Émile"]
    docs = make_documents(spark, texts)
    benchmark = make_benchmark(spark, items)
    assert sorted(flag_contaminated(docs, benchmark, error_rate=0.4).collect()) == [
        (0, False, 0, [], None, [1]),
        (1, False, 0, [], None, [1, 2]),
        (2, False, 0, [], None, []),
        (3, False, 0, [], None, []),
        (4, True, 1, [3], 1, [1]),
    ]
    assert collect_multiset(drop_contaminated(docs, benchmark)) == collect_multiset(
        docs.filter("doc_id < 4")
    )


def test_report_matches_brute_force(spark, tiny_dir):
    items = {row["item_id"]: row["text"] for row in read_rows(tiny_dir, "benchmark")}
    expected = {
        match[:2] for match in brute_force_matches(read_texts(tiny_dir), items, 20)
    }
    report = collect_by_doc_id(queries.benchmark_contamination(spark, tiny_dir))
    assert report.keys() == read_texts(tiny_dir).keys() and expected
    assert {
        (doc_id, item_id) for doc_id, row in report.items() for item_id in row.item_ids
    } == expected
