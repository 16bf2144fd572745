"""Score toxicity from the clauses matched by a weighted grammar of abusive language.

Labels are used to learn additional insult terms and to calibrate how match strength maps to the
probability that a document is toxic. Scores depend only on the text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    exp,
    lit,
    log1p,
    xxhash64,
)

from creditmart.llm.fitting import fit_logistic
from creditmart.llm.scratch import scratch_workspace
from creditmart.llm.toxic_grammar import INSULTS, Grammar
from creditmart.llm.toxic_lexicon import SEED_TERM_STRENGTH, learn_lexicon
from creditmart.llm.words import map_texts

# Maximum number of training documents per label, sampled by a hash of the document ID.
MAX_EXAMPLES = 10_000

# Logistic regression weights: intercept, maximum clause strength, and log1p of total strength.
PRIOR_WEIGHTS = (-3.0, 6.0, 1.0)
PRIOR_REGULARIZATION = 0.01

CLAUSES_SCHEMA = "array<struct<start int, end int, pattern string, strength double>>"
CLAUSES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "pattern": pa.string(),
            "strength": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier with a `lexicon` of insult strengths and logistic regression `weights`.

    The defaults give an English model that needs no training labels.
    """

    lexicon: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, SEED_TERM_STRENGTH)
    )
    weights: Sequence[float] = PRIOR_WEIGHTS

    def clauses(self, text: Column) -> Column:
        """Return the matched clauses with `start` and `end` in code points, `pattern` and `strength`."""
        return map_texts(
            partial(_match_clauses, grammar=Grammar(self.lexicon)), text, CLAUSES_SCHEMA
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, the toxicity probability `score` and matched `clauses` for each row.

        Null and empty texts have no clauses and get the lowest score. Rows are scored independently,
        regardless of ID. Extra columns are ignored, and empty input returns an empty DataFrame.
        """
        feature_columns = _build_features(col("clauses"))
        log_odds = sum(
            weight * feature for weight, feature in zip(self.weights, feature_columns)
        )
        matched = docs.select("doc_id", self.clauses(col("text")).alias("clauses"))
        return matched.select(
            "doc_id", (1 / (1 + exp(-log_odds))).alias("score"), "clauses"
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model from `labels` (`doc_id`, `toxic`), using up to `max_examples` documents per label.

    Null labels are ignored, and conflicting labels resolve to toxic. Duplicate texts count once,
    and rows with the same ID are reduced to the text that sorts last. Returns the default model if
    either label has no examples.
    """
    with scratch_workspace(docs.sparkSession) as materialize:
        resolved_labels = materialize(
            labels.filter(col("toxic").isin(0, 1))
            .groupBy("doc_id")
            .agg((F.max("toxic") == 1).alias("toxic"))
        )
        examples = materialize(_sample_examples(docs, resolved_labels, max_examples))
        sample_counts = dict(examples.groupBy("toxic").count().collect())
        if len(sample_counts) < 2:
            return ToxicityModel()
        lexicon = learn_lexicon(examples)

        feature_columns = _build_features(col("clauses"))
        rows = (
            examples.select(
                "toxic", ToxicityModel(lexicon).clauses(col("text")).alias("clauses")
            )
            .groupBy("toxic", array(*feature_columns).alias("evidence"))
            .count()
            .collect()
        )
        label_counts = dict(resolved_labels.groupBy("toxic").count().collect())

    is_toxic, features, counts = map(np.array, zip(*sorted(rows)))
    # Reweight each class to account for the documents dropped by the `max_examples` cap.
    counts = counts * [max(label_counts[label] / max_examples, 1) for label in is_toxic]
    weights = fit_logistic(
        features, is_toxic * 1.0, counts, np.array(PRIOR_WEIGHTS), PRIOR_REGULARIZATION
    )
    return ToxicityModel(lexicon, weights.tolist())


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    clean, toxic = (
        labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
        for label in (False, True)
    )
    sampled = docs.select("doc_id", "text").join(
        broadcast(clean.union(toxic)), "doc_id"
    )
    deduplicated = sampled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return deduplicated.select("toxic", "text").distinct()


def _build_features(clauses: Column) -> list[Column]:
    total = aggregate(clauses, lit(0.0), lambda acc, clause: acc + clause["strength"])
    return [lit(1.0), coalesce(array_max(clauses["strength"]), lit(0.0)), log1p(total)]


def _match_clauses(texts: pa.Array, grammar: Grammar) -> pa.Array:
    return pa.array(
        [list(grammar.clauses(text)) for text in texts.to_pylist()], CLAUSES_ARROW_TYPE
    )
