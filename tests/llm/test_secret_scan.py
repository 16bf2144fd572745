"""Test the indexed secret scan against a brute-force scan. All credentials are synthetic."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditmart.llm import queries
from creditmart.llm.secret_scan import FORMAT_RULES, RULES, SecretRule, find_secrets
from creditmart.llm.trigrams import MATCH_ALL, build_index, search_index, trigram_query
from tests.llm.corpus import (
    assert_no_udfs_or_cross_joins,
    collect_by_doc_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

# Maps each generic secret kind to (regex, minimum length of its last capture group).
GENERIC_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}
EXAMPLE_SECRETS = {
    "github_token": "ghp_" + "Zz" * 18,
    "slack_token": "xoxb-" + "Zz" * 6,
    "google_api_key": "AIza" + "Z" * 35,
    "stripe_key": "sk_live_" + "Z" * 16,
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nZZZZ",
    "web_token": "eyJZZZZZZZZ.eyJZZZZZZZZ.ZZZZZZZZ",
    "url_password": "://someone:made-up@",
}
PATTERNS = [rule.pattern for rule in RULES]
PATTERNS += ["(abc|d)ef+g", "x(abc)*y", "(ab){2,}c?d", "é[ab]{3}(?!y)x"]
PATTERNS += ["(?i:Abc|[^q]de)f", "a.cde"]


def matches_query(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return {"all": all, "any": any}[query.needs](
        matches_query(text, part) for part in query.parts
    )


def brute_force_scan(doc_id, text):
    spans = [
        (match.start(), kind, match.end())
        for kind, (pattern, min_length) in GENERIC_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match.groups()[-1]) >= min_length
    ]
    counts = [sum(kind == span[1] for span in spans) for kind in GENERIC_RULES]

    def serialize_spans():
        return ",".join(
            f"{k}:{s}:{e}" for s, k, e in sorted(spans, key=lambda span: span[0])
        )

    digest = hashlib.sha256(serialize_spans().encode()).hexdigest()
    for rule in FORMAT_RULES:
        spans += [
            (m.start(), rule.kind, m.end())
            for m in re.finditer(rule.pattern, text or "")
        ]
    return (doc_id, *counts, digest, serialize_spans())


@pytest.mark.parametrize("pattern", PATTERNS)
@settings(max_examples=25, deadline=None)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert matches_query(text, trigram_query(pattern))


def test_query_prunes_texts_unless_pattern_has_no_required_trigram():
    assert [
        r.kind for r in RULES if matches_query("plain words", trigram_query(r.pattern))
    ] == ["hex"]
    for pattern in ["ab", "(secret)?", "key|x", r"\p{Lu}key", "[a[b]]key"]:
        assert trigram_query(pattern) == MATCH_ALL


def test_postings_are_intersected_per_document(spark):
    docs_df = make_documents(
        spark, [(0, "abc"), (1, "def"), (2, "DEF ABC"), (127, "xyz"), (-1, "abcdef")]
    )
    candidates_df = search_index(
        build_index(docs_df), {"rule": trigram_query("abcdef|xyz")}
    )
    assert {block: bitmaps["rule"] for block, bitmaps in candidates_df.collect()} == {
        0: 1 << 2,
        1: -(1 << 63),
        -1: -(1 << 63),
    }


def test_report_matches_full_scan(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "token",
        "API_KEY",
        "paſſword",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "abcde",
        "0a1" * 4,
        "😀",
    ]
    parts += [
        "AKIA",
        "Z" * 8,
        "Secret='",
        *(f" {example} " for example in EXAMPLE_SECRETS.values()),
    ]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(200)]
    texts += [
        None,
        "",
        "token: token: abcdef",
        "a" * 23,
        "f" * 1_000_000,
        "AKIA" + "Z" * 16,
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.secret_findings(spark, str(tmp_path))
    assert collect_by_doc_id(report_df) == {
        n: brute_force_scan(n, text) for n, text in enumerate(texts)
    }
    assert all(
        kind in brute_force_scan(0, example)[-1]
        for kind, example in EXAMPLE_SECRETS.items()
    )
    assert_no_udfs_or_cross_joins(report_df)


def test_prebuilt_index_supports_new_rules_with_nulls_and_duplicate_ids(spark):
    rows = [(None, "pin 1234"), (7, "pin 1234"), (7, generate_text(0, 50)), (8, None)]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    actual = find_secrets(
        docs_df, [SecretRule("pin", "pin [0-9]+")], build_index(docs_df)
    ).collect()
    assert {row[:2]: row.spans for row in actual} == {
        row: [("pin", 0, 8)] * (row[1] == "pin 1234") for row in rows
    }
