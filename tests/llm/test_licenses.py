"""Test the filtered containment join against a brute-force comparison of blocks and templates."""

import random
import re

import pytest

from creditmart.llm import queries
from creditmart.llm.licenses import TEMPLATES, LicenseNotice, find_licenses
from tests.llm.corpus import (
    assert_no_udfs_or_cross_joins,
    collect_by_doc_id,
    make_documents,
    generate_text,
    read_texts,
    with_conflicting_columns,
)

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def split_normalized_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def compute_phrase_stats(text):
    words = split_normalized_words(text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize("percent", [50, 85, 100])
def test_containment_join_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    template_sets = [
        set(split_normalized_words(template.text)) for template in TEMPLATES
    ]
    vocabulary = sorted(set().union(*template_sets))

    def generate_block():
        sampled_words = [
            word for word in sorted(rng.choice(template_sets)) if rng.random() < 0.9
        ]
        return sampled_words + rng.choices(vocabulary, k=rng.randrange(8)) + ["other"]

    blocks_by_doc = [[generate_block() for _ in range(3)] for _ in range(60)]
    texts = [
        "\n \n".join("\n".join(words) for words in blocks) for blocks in blocks_by_doc
    ]
    actual = collect_by_doc_id(
        find_licenses(make_documents(spark, texts), threshold=percent / 100)
    )
    for doc_id, blocks in enumerate(blocks_by_doc):
        assert actual[doc_id].matches == [
            (
                block_idx,
                template_idx,
                TEMPLATES[template_idx].label,
                len(template & set(words)) / len(template),
            )
            for block_idx, words in enumerate(blocks)
            for template_idx, template in enumerate(template_sets)
            if 100 * len(template & set(words)) >= percent * len(template)
        ]


def test_report_counts_phrases_and_adds_labels(spark, tiny_dir, tmp_path):
    texts = [
        None,
        "",
        "Released under the MIT License.",
        "MIT is under the sea.\nLicense it.",
    ]
    texts += [
        "CC-BY cc cc by; all rights.\n\nReserved é general public licenseé",
        "_cc_by_",
    ]
    texts += [
        f"{generate_text(0, 200_000)} All Rights Reserved",
        *read_texts(tiny_dir).values(),
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.license_findings(spark, str(tmp_path))
    report = collect_by_doc_id(report_df)
    assert [tuple(report[n][1:6]) for n in range(len(texts))] == list(
        map(compute_phrase_stats, texts)
    )
    assert [tuple(report[n][6:]) for n in range(4)] == [
        ("", 0),
        ("", 0),
        ("mit", 1),
        ("", 0),
    ]
    for row in report.values():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
    assert_no_udfs_or_cross_joins(report_df)


def test_scans_rows_with_duplicate_or_null_ids_independently(spark):
    docs = make_documents(
        spark, [(1, "free to use"), (1, "not free"), (None, "Use: free to all")]
    )
    licenses_df = find_licenses(
        with_conflicting_columns(docs),
        [LicenseNotice("own", "free to use")],
        phrases=(),
    )
    assert {(row.n_words, len(row.matches)) for row in licenses_df.collect()} == {
        (3, 1),
        (2, 0),
        (4, 1),
    }
