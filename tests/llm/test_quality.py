"""Test quality signals against a brute-force reference, and the false rejection rate bound."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from creditmart.llm import queries
from creditmart.llm.quality import (
    CalibrationPolicy,
    QualityRule,
    calibrate,
    drop_low_quality,
    evaluate_quality,
)
from creditmart.session import create_literal_df
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents,
    make_labels,
    generate_text,
    read_rows,
    read_texts,
    with_conflicting_columns,
    split_words,
)
from tests.tables import collect_multiset

BASE_SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
SYMBOLS_ONLY_POLICY = CalibrationPolicy(
    rules=[QualityRule("symbols", "n_symbols", "word_chars")]
)


def compute_base_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def make_labelled_signals(spark, rows):
    """Build signal and label DataFrames from (stratum, symbols per 1,000 chars, label) tuples."""
    signals_type = (
        "struct<n_words long, n_repeat_words long, word_chars long, n_symbols long>"
    )
    signals_df = create_literal_df(
        spark,
        [
            (n, stratum, (200, 0, 1000, symbols))
            for n, (stratum, symbols, _) in enumerate(rows)
        ],
        f"doc_id long, stratum string, signals {signals_type}",
    )
    return signals_df, make_labels(
        spark, "quality", [(n, row[2]) for n, row in enumerate(rows)]
    )


def test_signals_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    phrase = generate_text(0, 15)
    texts = [
        None,
        "",
        " \n\t\n",
        "a\xa0b\x1cc\x0bd😀<é>",
        "a\n\n \n \na\na \na",
        "x " * 9,
        "x " * 8,
    ]
    texts += [
        phrase,
        phrase,
        *(f"{phrase} {generate_text(1, count)} {phrase}" for count in (69, 70)),
    ]
    texts += ["".join(rng.choices(["a ", "b ", "a\n", "#"], k=400)) for _ in range(30)]
    texts += [generate_text(2, 19), generate_text(2, 20), generate_text(3, 150_000) * 2]
    results = collect_by_doc_id(
        evaluate_quality(
            make_documents(spark, texts), make_labels(spark, "quality", [])
        )
    )
    for doc_id, text in enumerate(texts):
        assert tuple(
            results[doc_id][name] for name in BASE_SIGNAL_COLUMNS
        ) == compute_base_signals(text)
        assert results[doc_id].kept != results[doc_id].base_failed


def test_report_drops_low_quality_and_keeps_clean_documents(spark, small_dir):
    report = collect_by_doc_id(queries.quality_verdicts(spark, small_dir))
    expected = {
        doc_id: compute_base_signals(text)
        for doc_id, text in read_texts(small_dir).items()
    }
    assert {doc_id: tuple(row[1:7]) for doc_id, row in report.items()} == expected
    labelled = [
        (row["quality"], report[row["doc_id"]])
        for row in read_rows(small_dir, "labels")
    ]
    confusion_matrix = Counter(
        (label, row.kept) for label, row in labelled if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.25 * confusion_matrix[0, False]


def test_stratum_with_symbol_heavy_good_documents_gets_higher_cutoff(spark):
    rng = random.Random(2)
    rows = [("prose", rng.randrange(5), 1) for _ in range(2000)]
    rows += [("prose", rng.randrange(110, 140), 0) for _ in range(6000)]
    rows += [("code", rng.randrange(280), 1) for _ in range(400)]
    signals_df, labels_df = make_labelled_signals(spark, rows)
    calibration = calibrate(signals_df, labels_df, SYMBOLS_ONLY_POLICY)
    assert calibration.cutoffs("prose") == {"symbols": 0.1}
    assert calibration.cutoffs("code") == {"symbols": 0.3}
    assert calibration.cutoffs("unseen") == calibration.cutoffs(None) == {}

    # No holdout document is rejected, so expect the zero-failure bound, corrected for three strata.
    holdout_count = signals_df.filter(
        "stratum = 'code' AND pmod(xxhash64(doc_id), 4) > 0"
    ).count()
    assert calibration.strata["code"].risk_bound == pytest.approx(
        1 - (0.05 / 3) ** (1 / holdout_count)
    )
    is_kept = calibration.verdict(col("signals"), col("stratum"))["kept"]
    assert collect_multiset(signals_df.filter(is_kept), "stratum") == {
        ("prose",): 2000,
        ("code",): 400,
    }


@pytest.mark.parametrize("good_per_stratum, has_cutoff", [(10, False), (60, True)])
def test_small_strata_are_pooled_and_need_enough_samples_for_cutoff(
    spark, good_per_stratum, has_cutoff
):
    rows = [
        (stratum, 0, 1) for stratum in ("a", "b", None) for _ in range(good_per_stratum)
    ]
    signals_df, labels_df = make_labelled_signals(spark, rows + [("a", 600, 0)] * 40)
    # Duplicate rows must not increase the sample size.
    calibration = calibrate(
        signals_df.union(signals_df).union(signals_df), labels_df, SYMBOLS_ONLY_POLICY
    )
    assert calibration.strata == {} and bool(calibration.cutoffs("a")) == has_cutoff


def test_filter_preserves_full_rows_with_dirty_labels_and_conflicting_columns(spark):
    noisy_texts = [generate_text(seed, 30).replace(" ", "### ") for seed in range(40)]
    texts = [
        *noisy_texts,
        *(generate_text(seed, 30) for seed in range(150)),
        (None, generate_text(1, 30)),
        (50, None),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, texts))
    labels = [(n, int(n >= 40)) for n in range(190)] + [
        (60, 0),
        (61, None),
        (None, 0),
        (999, 1),
    ]
    filtered_df = drop_low_quality(docs_df, make_labels(spark, "quality", labels))
    assert collect_multiset(filtered_df) == collect_multiset(
        docs_df.filter("text NOT LIKE '%#%'")
    )
