"""Test winnowing-based line deduplication against a brute-force search over all line runs."""

import random

import pytest

from creditmart.llm import queries
from creditmart.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.llm.corpus import (
    assert_no_udfs_or_cross_joins,
    make_documents,
    generate_words,
    read_texts,
    with_conflicting_columns,
)
from tests.tables import collect_multiset


def deduplicate_line_runs(texts, min_lines, min_chars):
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        lines, removed_indices = text.split("\n"), set()
        nonblank_lines = [
            (i, line.strip()) for i, line in enumerate(lines) if line.strip()
        ]
        for start in range(len(nonblank_lines)):
            for end in range(start + 1, len(nonblank_lines) + 1):
                run = tuple(line for _, line in nonblank_lines[start:end])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_chars
                ):
                    removed_indices.update(
                        range(nonblank_lines[start][0], nonblank_lines[end - 1][0] + 1)
                    )
                seen.add(run)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results.append((doc_id, deduped_text, len(removed_indices)))
    return results


@pytest.mark.parametrize("min_lines, min_chars", [(1, 100), (3, 12), (6, 100)])
def test_removes_duplicate_runs_and_keeps_first_occurrence(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    lines = [*"abcde", " a\r", "", " ", "medium", "a very long line"]
    texts = {n: "\n".join(rng.choices(lines, k=rng.randrange(25))) for n in range(120)}
    deduped_df = dedup_lines(
        make_documents(spark, list(texts.items())[::-1]), min_lines, min_chars
    )
    expected = deduplicate_line_runs(texts, min_lines, min_chars)
    assert sorted(deduped_df.drop("removed_runs").collect()) == expected
    assert any(num_removed for *_, num_removed in expected)


def test_detects_duplicate_run_when_its_lines_first_occur_elsewhere(spark):
    texts = ["c\nb\na\nd", "a\nb\nc\nd", "x\n\na\n\nb\nc\nd\n\ny", "a\nb\nz"]
    assert sorted(dedup_lines(make_documents(spark, texts)).collect()) == [
        (0, texts[0], 0, []),
        (1, texts[1], 0, []),
        (2, "x\n\n\ny", 5, [(2, 7)]),
        (3, texts[3], 0, []),
    ]


def test_drops_only_rows_emptied_by_dedup_and_preserves_other_columns(spark):
    run = "a\nb\nc"
    long_text = "\n".join(generate_words(0, 20_000))
    unchanged_rows = [(1, run), (1, run), (None, run), (3, None), (4, ""), (5, " \n")]
    docs = with_conflicting_columns(
        make_documents(
            spark, [*unchanged_rows, (2, f"{run}\n"), (6, f"{long_text}\n{long_text}")]
        )
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    expected_df = with_conflicting_columns(
        make_documents(spark, [*unchanged_rows, (6, long_text)])
    )
    assert collect_multiset(deduped_df.drop("n_chars")) == collect_multiset(
        expected_df.drop("n_chars")
    )


def test_report_matches_brute_force(spark, small_dir):
    report_df = queries.deduplicated_lines(spark, small_dir)
    expected = deduplicate_line_runs(read_texts(small_dir), 3, 200)
    assert sorted(report_df.drop("removed_runs").collect()) == expected
    assert_no_udfs_or_cross_joins(report_df)
