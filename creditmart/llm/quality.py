"""Document quality filters with cutoffs calibrated to bound the false rejection rate.

Implements Learn then Test (Angelopoulos et al., 2021). A quarter of the labeled documents is used
to build a path of increasingly strict cutoffs. The remaining holdout set determines how many steps
of that path can be applied in each stratum without exceeding the bound.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    grouping,
    lit,
    pmod,
    posexplode,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from creditmart.llm.fitting import binomial_upper_bound
from creditmart.llm.quality_signals import SIGNALS, text_signals
from creditmart.llm.scratch import materialize, scratch_workspace

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Candidate cutoffs for each signal ratio, from lenient to strict.
CUTOFFS = (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02, 0.01)

# Cost of rejecting a good document relative to keeping a bad one, used to build the cutoff path.
GOOD_DOCUMENT_WEIGHT = 10


class QualityRule(NamedTuple):
    """A rule that rejects a document when the signal ratio `part / whole` exceeds a cutoff."""

    name: str
    part: str
    whole: str


RULES = (
    QualityRule("symbols", "n_symbols", "word_chars"),
    QualityRule("capitals", "n_capitals", "word_chars"),
    QualityRule("exclamations", "n_exclamations", "word_chars"),
    QualityRule("digits", "n_digits", "word_chars"),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines"),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words"),
    QualityRule("stutter", "n_stutters", "n_words"),
)


@dataclass(frozen=True)
class CalibrationPolicy:
    """Risk limits and stratification settings for calibration.

    With probability `confidence`, simultaneously across all strata, the combined `rules` reject at
    most `max_false_rejection` of the good documents that pass the base rules. Labeled documents
    must be a random sample of their stratum.

    A value of the `stratum` column gets its own stratum if it has at least `min_holdout` good
    holdout documents and ranks in the top `max_strata` by that count. All other values, including
    null, form one pooled stratum.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    min_holdout: int = 100
    max_strata: int = 1000
    rules: Sequence[QualityRule] = RULES


class CutoffStep(NamedTuple):
    """A step in the cutoff path that lowers one rule's cutoff."""

    rule: QualityRule
    cutoff: float


class RiskCertificate(NamedTuple):
    """An upper bound on a stratum's false rejection rate under the first `steps` of the path."""

    steps: int
    risk_bound: float


@dataclass(frozen=True)
class Calibration:
    """The cutoff path and the risk certificate for each stratum, including the pooled stratum."""

    path: Sequence[CutoffStep]
    strata: Mapping[str, RiskCertificate]
    pooled: RiskCertificate

    def cutoffs(self, stratum: str | None) -> dict[str, float]:
        """Return the active cutoffs for `stratum`, keyed by rule name."""
        num_steps = self.strata.get(stratum, self.pooled).steps
        return {rule.name: cutoff for rule, cutoff in self.path[:num_steps]}

    def verdict(self, signals: Column, stratum: Column) -> Column:
        """Return a struct of `base_failed`, `kept`, the first `failed_rule` and `risk_bound`."""
        first_failed_step = _first_rejecting_step(signals, self.path)
        is_rejected = first_failed_step < self._of_stratum("steps", stratum)
        rule_names = lit([step.rule.name for step in self.path]).cast("array<string>")
        return struct(
            _fails_base_rules(signals).alias("base_failed"),
            (~_fails_base_rules(signals) & ~is_rejected).alias("kept"),
            when(is_rejected, get(rule_names, first_failed_step)).alias("failed_rule"),
            self._of_stratum("risk_bound", stratum).alias("risk_bound"),
        )

    def _of_stratum(self, field: str, stratum: Column) -> Column:
        values = [
            getattr(certificate, field)
            for certificate in (self.pooled, *self.strata.values())
        ]
        stratum_index = array_position(
            lit(list(self.strata)).cast("array<string>"), stratum
        )
        return lit(values)[coalesce(stratum_index, lit(0))]


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: CalibrationPolicy = CalibrationPolicy()
) -> DataFrame:
    """Return `doc_id`, the `SIGNALS` and the verdict fields for each row of `docs`.

    `labels` has columns `doc_id` and `quality` (1 for good, 0 for bad). Null labels are ignored and
    conflicting labels resolve to good. Documents are deduplicated for calibration.

    The base rules reject texts with fewer than 20 words (including null and empty texts) or with
    over 30% of their words in repeated phrases. If a stratum's holdout is too small to certify any
    cutoff, only the base rules apply. Other columns of `docs` are ignored, and empty input produces
    empty output.
    """
    signals_df = materialize(_compute_signals(docs, policy))
    verdict = calibrate(signals_df, labels, policy).verdict(
        col("signals"), col("stratum")
    )
    return signals_df.withColumn("verdict", verdict).select(
        "doc_id", "signals.*", "verdict.*"
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, policy: CalibrationPolicy = CalibrationPolicy()
) -> DataFrame:
    """Filter `docs` to the rows that pass `evaluate_quality`, preserving all columns.

    Signals are recomputed because that is cheaper than shuffling the texts to join on verdicts.
    """
    with scratch_workspace(docs.sparkSession) as materialize_temp:
        calibration = calibrate(
            materialize_temp(_compute_signals(docs, policy)), labels, policy
        )
    signals_df = _compute_signals(docs, policy, struct("*").alias("row"))
    passes_rules = calibration.verdict(col("signals"), col("stratum"))["kept"]
    return signals_df.filter(passes_rules).select("row.*")


def calibrate(
    signals_df: DataFrame,
    labels: DataFrame,
    policy: CalibrationPolicy = CalibrationPolicy(),
) -> Calibration:
    """Calibrate cutoffs on the labeled rows of `signals_df` (`doc_id`, `stratum`, `signals`)."""
    deduped_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("good"))
    )
    labeled_df = (
        signals_df.filter(~_fails_base_rules(col("signals")))
        .join(deduped_labels, "doc_id")
        .distinct()
    )
    in_holdout = pmod(xxhash64("doc_id"), lit(4)) > 0
    path = _build_cutoff_path(labeled_df.filter(~in_holdout), policy.rules)
    stratum_counts, pooled_counts = _count_rejections(
        labeled_df.filter(in_holdout & col("good")), path, policy
    )

    # Apply a Bonferroni correction across strata. Fixed-sequence testing within a stratum needs no
    # further correction.
    significance = (1 - policy.confidence) / (len(stratum_counts) + 1)
    limits = (policy.max_false_rejection, significance)
    certificates = {
        name: _certify_risk(counts, *limits) for name, counts in stratum_counts.items()
    }
    return Calibration(path, certificates, _certify_risk(pooled_counts, *limits))


def _compute_signals(
    docs: DataFrame, policy: CalibrationPolicy, *extra_cols: Column
) -> DataFrame:
    unknown = {name for rule in policy.rules for name in (rule.part, rule.whole)} - set(
        SIGNALS
    )
    if unknown:
        raise ValueError(f"unknown signals: {sorted(unknown)}")
    stratum = col(policy.stratum).cast("string").alias("stratum")
    return docs.select(
        "doc_id", stratum, text_signals(col("text")).alias("signals"), *extra_cols
    )


def _fails_base_rules(signals: Column) -> Column:
    word_count = signals["n_words"]
    return (word_count < MIN_WORDS) | (
        100 * signals["n_repeat_words"] > MAX_REPEAT_PERCENT * word_count
    )


def _rejection_flags(signals: Column, steps: Sequence[CutoffStep]) -> Column:
    """Return a boolean array indicating whether each step rejects the document."""
    rules = list(dict.fromkeys(step.rule for step in steps))
    ratios = array(
        *(try_divide(signals[rule.part], signals[rule.whole]) for rule in rules)
    )
    return zip_with(
        lit([rules.index(step.rule) for step in steps]).cast("array<int>"),
        lit([step.cutoff for step in steps]).cast("array<double>"),
        lambda rule_index, cutoff: ratios[rule_index] > cutoff,
    )


def _first_rejecting_step(signals: Column, path: Sequence[CutoffStep]) -> Column:
    """Return the index of the first step that rejects the document, or `len(path)` if none does."""
    with_sentinel = array_append(_rejection_flags(signals, path), True)
    return (array_position(with_sentinel, True) - 1).cast("int")


def _build_cutoff_path(
    train_df: DataFrame, rules: Sequence[QualityRule]
) -> list[CutoffStep]:
    """Return each rule's cutoffs down to its highest-gain one, fewest false rejections first."""
    steps = [CutoffStep(rule, cutoff) for rule in rules for cutoff in CUTOFFS]
    counts_df = (
        train_df.select("good", posexplode(_rejection_flags(col("signals"), steps)))
        .filter("col")
        .groupBy(col("good").cast("int"), "pos")
        .count()
    )
    rejection_counts = np.zeros((2, len(steps)), np.int64)
    for is_good, step, count in counts_df.collect():
        rejection_counts[is_good, step] = count

    selected_steps = []
    for rule, true_rejections, false_rejections in zip(
        rules, *rejection_counts.reshape(2, len(rules), len(CUTOFFS))
    ):
        gain = true_rejections - GOOD_DOCUMENT_WEIGHT * false_rejections
        if gain.max() > 0:
            # Break ties with the median cutoff to leave a margin for both classes.
            best_index = int(np.median(np.flatnonzero(gain == gain.max())))
            selected_steps += [
                (false_rejections[i], i, CutoffStep(rule, CUTOFFS[i]))
                for i in range(best_index + 1)
            ]
    return [step for *_, step in sorted(selected_steps)]


def _count_rejections(
    good_docs: DataFrame, path: Sequence[CutoffStep], policy: CalibrationPolicy
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return per-stratum and pooled histograms of the first step that rejects each good document.

    The last bin counts documents that are never rejected.
    """
    first_failed_step = _first_rejecting_step(col("signals"), path)
    counts_df = good_docs.groupBy("stratum", first_failed_step.alias("first")).count()
    # The grand total sorts first. Pooled counts are the total minus the per-stratum counts.
    histograms = (
        counts_df.groupingSets([["stratum", "first"], ["first"]], "stratum", "first")
        .agg(
            F.sum("count").alias("count"), (grouping("stratum") == 1).alias("is_total")
        )
        .groupBy("is_total", "stratum")
        .agg(
            F.sum("count").alias("size"),
            collect_list(struct("first", "count")).alias("lost"),
        )
        .filter(
            col("is_total")
            | col("stratum").isNotNull() & (col("size") >= policy.min_holdout)
        )
        .orderBy(desc("is_total"), desc("size"), "stratum")
        .take(policy.max_strata + 1)
    )
    zero_counts = np.zeros(len(path) + 1, np.int64)
    stratum_counts = {row.stratum: zero_counts.copy() for row in histograms}
    for row in histograms:
        for step, count in row.lost:
            stratum_counts[row.stratum][step] = count
    total_counts = stratum_counts.pop(None, zero_counts)
    return stratum_counts, total_counts - sum(stratum_counts.values())


def _certify_risk(
    rejection_counts: np.ndarray, max_risk: float, significance: float
) -> RiskCertificate:
    """Certify steps in order until the bound on the false rejection rate exceeds `max_risk`."""
    certificate = RiskCertificate(0, 0.0)
    for num_steps, num_rejected in enumerate(
        np.cumsum(rejection_counts[:-1]).tolist(), start=1
    ):
        bound = binomial_upper_bound(
            num_rejected, int(rejection_counts.sum()), significance
        )
        if bound > max_risk:
            break
        certificate = RiskCertificate(num_steps, bound)
    return certificate
