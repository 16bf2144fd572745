"""Tests for high-confidence and weakly supervised PII detection. All personal data is synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from creditmart.llm import queries
from creditmart.llm.pii import estimate_reliabilities, detect_pii
from tests.llm.corpus import (
    assert_no_udfs_or_cross_joins,
    collect_by_doc_id,
    make_documents,
    read_texts,
    with_conflicting_columns,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card_number(text):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(text)))
    )
    return 14 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


HIGH_CONFIDENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def find_high_confidence_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in HIGH_CONFIDENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    ]


def test_high_confidence_spans_match_brute_force(spark, tiny_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a",
        "_",
        "@b.c",
        "@",
        ".",
        ".1.",
        "0255",
        "256",
        "-",
        " ",
        "+1 (555) ",
        "😀",
        "010",
    ]
    fragments += ["4111 1111 1111 1111", "9" * 30, "1.2.3.4"]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(300)]
    texts += [None, "", "a@b.c_d@e.f", *read_texts(tiny_dir).values()]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.personal_data_findings(spark, str(tmp_path))
    report = collect_by_doc_id(report_df)
    for doc_id, spans in enumerate(map(find_high_confidence_spans, texts)):
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in HIGH_CONFIDENCE_RULES
        ]
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert report[doc_id][1:6] == (*counts, digest)
        assert [
            span for span in report[doc_id].spans.split(",") if span in spans
        ] == spans
    assert_no_udfs_or_cross_joins(report_df)


def test_classifier_detects_contextual_pii_and_rejects_false_positives(spark):
    positives = {
        "Please ask Dr. Anna Schmidt about it": ("name", "Anna Schmidt"),
        "my social security number is 219-09-9999": ("ssn", "219-09-9999"),
        "call (212) 555-0142 today": ("local_phone", "(212) 555-0142"),
        "call +1 (212) 555-0142 today": ("phone", "+1 (212) 555-0142"),
        "and 4111 1111 1111 1111": ("card", "4111 1111 1111 1111"),
        "IBAN DE89 3704 0044 0532 0130 00": ("iban", "DE89 3704 0044 0532 0130 00"),
        "the family lives at 12 Elm Street": ("street_address", "12 Elm Street"),
    }
    negatives = [
        "The Quick fox",
        "order 9807915762804491",
        "version 1.2.3.400",
        "part 000-12-3456",
    ]
    negatives.append("and 4283648832092180")
    actual = collect_by_doc_id(
        detect_pii(make_documents(spark, [*positives, *negatives] * 10))
    )
    for doc_id, text in enumerate([*positives, *negatives]):
        spans = [
            (span.kind, text[span.start : span.end]) for span in actual[doc_id].spans
        ]
        assert spans == ([positives[text]] if text in positives else [])


def test_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    votes = np.where(
        rng.random((50_000, 4)) < true_reliabilities, true_labels, -true_labels
    )
    votes *= rng.random(votes.shape) < 0.8
    votes, counts = np.unique(votes, axis=0, return_counts=True)
    class_prior, reliabilities = estimate_reliabilities(votes, counts)
    assert [class_prior, *reliabilities] == pytest.approx(
        [0.3, *true_reliabilities], abs=0.02
    )


def test_scans_long_texts_and_edge_case_rows_without_truncation(spark):
    long_prefixes = ["a" * 500_000, "1" * 500_000, "1 " * 250_000, "A" + "b" * 500_000]
    rows = [(1, f"{prefix}, a@b.c") for prefix in long_prefixes] + [
        (None, "a@b" + ".c" * 200_000),
        (2, None),
    ]
    actual = detect_pii(with_conflicting_columns(make_documents(spark, rows))).collect()
    assert (
        sorted([span.kind for span in row.spans] for row in actual)
        == [[]] + [["email"]] * 5
    )
