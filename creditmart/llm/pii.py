"""Finding personal data without labels, by weak supervision (Ratner et al., 2016).

Labelers vote on candidate spans. Expectation-maximisation estimates from their agreement how
reliable each is, which turns the votes into soft labels. These train the classifier that decides.

Spans are found, counted and classified with built-in functions. Both fits read only the number of
spans with each combination of kind, votes and shape, of which there is a fixed number.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    exp,
    inline,
    lit,
    map_from_arrays,
    transform,
    zip_with,
)

from creditmart.llm.fitting import fit_logistic, sigmoid
from creditmart.llm.pii_labelers import (
    ENTITY_TYPES,
    LABELERS,
    SHAPE_FEATURES,
    find_candidate_spans,
)
from creditmart.llm.scratch import materialize

# Before any data, labelers are right this often, and half of the candidates are personal data.
# These beliefs weigh as much as the second number of spans.
PRIOR_RELIABILITY = 0.8
PRIOR_PSEUDOCOUNT = 10

# No labeler is worse than chance or infallible, and no kind is ruled in or out by its share alone.
RELIABILITY_RANGE = (0.55, 0.98)
CLASS_PRIOR_RANGE = (0.1, 0.9)

EM_STEPS = 200
CLASSIFIER_L2_PENALTY = 1.0


class EntityTypeModel(NamedTuple):
    """The labelers' `reliabilities` on one kind, and the `weights` of 1, votes and shape."""

    reliabilities: Mapping[str, float]
    weights: list[float]


@dataclass(frozen=True)
class PiiModel:
    """A label model and a span classifier for each of the `kinds`."""

    kinds: Mapping[str, EntityTypeModel]

    def spans(self, found: Column, threshold: float = 0.5) -> Column:
        """Those of the `candidates` that are certain or whose `probability` exceeds `threshold`."""
        weights = map_from_arrays(
            lit(list(self.kinds)), lit([model.weights for model in self.kinds.values()])
        )

        def classify(span: Column) -> Column:
            features = concat(lit([1]), span["votes"], span["shape"])
            terms = zip_with(
                features, weights[span["kind"]], lambda x, weight: x * weight
            )
            log_odds = aggregate(terms, lit(0.0), lambda total, term: total + term)
            probability = 1 / (1 + exp(-log_odds))
            return span.withField("probability", probability).dropFields(
                "votes", "shape"
            )

        return F.filter(
            transform(found, classify),
            lambda span: span["certain"] | (span["probability"] > threshold),
        )


def detect_pii(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Each row of `docs` as `doc_id` and `spans`: `kind`, `start`, `end`, `certain`, `probability`.

    Well-formed e-mail addresses, IP addresses, card numbers and international phone numbers are
    `certain` and always reported. Other candidates are reported if the model, fitted on all
    candidates in `docs`, gives them more than `threshold`. Spans are ordered by start, then kind.

    Null and empty texts have no spans. Every row is searched and counted by itself, whatever its
    id. Other columns are ignored, and no rows give no rows.
    """
    found = materialize(
        docs.select("doc_id", find_candidate_spans(col("text")).alias("candidates"))
    )
    model = fit_pii_model(found.select(inline("candidates")))
    return found.select(
        "doc_id", model.spans(col("candidates"), threshold).alias("spans")
    )


def fit_pii_model(spans: DataFrame) -> PiiModel:
    """Fit the label models and then the classifiers on rows of `kind`, `votes` and `shape`."""
    rows = sorted(spans.groupBy("kind", "votes", "shape").count().collect())
    return PiiModel(
        {
            kind.name: _fit_entity_type_model([r for r in rows if r.kind == kind.name])
            for kind in ENTITY_TYPES
        }
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """The share of personal data among the spans, and how often each labeler's vote is right.

    Each row of `votes` stands for `counts` spans. Votes are taken to be independent given the
    truth (Dawid and Skene, 1979).
    """
    share = 0.5
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(EM_STEPS):
        personal = counts * _compute_posterior(votes, share, reliabilities)
        right = personal @ (votes > 0) + (counts - personal) @ (votes < 0)
        reliabilities = _smooth_rate(right, counts @ (votes != 0), PRIOR_RELIABILITY)
        reliabilities = reliabilities.clip(*RELIABILITY_RANGE)
        share = _smooth_rate(personal.sum(), counts.sum(), 0.5).clip(*CLASS_PRIOR_RANGE)
    return share, reliabilities


def _fit_entity_type_model(rows: Sequence[Row]) -> EntityTypeModel:
    votes = np.array([row.votes for row in rows]).reshape(-1, len(LABELERS))
    shapes = np.array([row.shape for row in rows]).reshape(-1, len(SHAPE_FEATURES))
    counts = np.array([row["count"] for row in rows], float)
    share, reliabilities = estimate_reliabilities(votes, counts)

    # Each span is also shown with one labeler silenced. Given all votes, the classifier would just
    # copy the label model; this way it learns what the shape says where a labeler abstains.
    heard = np.vstack([np.ones(len(LABELERS)), 1 - np.eye(len(LABELERS))])
    weights = fit_logistic(
        np.vstack(
            [np.column_stack([np.ones(len(rows)), votes * on, shapes]) for on in heard]
        ),
        np.tile(_compute_posterior(votes, share, reliabilities), len(heard)),
        np.tile(counts / len(heard), len(heard)),
        prior=np.hstack(
            [_logit(share), _logit(reliabilities), np.zeros(len(SHAPE_FEATURES))]
        ),
        pull=CLASSIFIER_L2_PENALTY,
    )
    return EntityTypeModel(
        dict(zip(LABELERS, reliabilities.tolist())), weights.tolist()
    )


def _compute_posterior(
    votes: np.ndarray, share: float, reliabilities: np.ndarray
) -> np.ndarray:
    return sigmoid(_logit(share) + votes @ _logit(reliabilities))


def _smooth_rate(hits: np.ndarray, trials: np.ndarray, expected: float) -> np.ndarray:
    return (hits + PRIOR_PSEUDOCOUNT * expected) / (trials + PRIOR_PSEUDOCOUNT)


def _logit(chances: np.ndarray) -> np.ndarray:
    return np.log(chances / (1 - chances))
