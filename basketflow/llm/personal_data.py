"""PII detection without labelled examples, using weak supervision (Ratner et al., "Data Programming", 2016).

Regex, gazetteer and context labelers vote on every candidate span. Spark counts the distinct patterns of votes and
shape features across the corpus; there are at most a few thousand. From those counts, expectation-maximisation
estimates each labeler's accuracy, and the resulting soft labels train one logistic span classifier per PII kind.
Well-formed e-mail addresses, IPv4 addresses, card numbers and international phone numbers are base spans, which are
always reported.

Each input row produces one output row, including duplicates and rows with a null ``doc_id``. Null or empty texts have
no spans, and long texts are not truncated. A candidate with a probability of exactly 0.5 is not reported. Other columns
are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from basketflow.llm import pii_labelers
from basketflow.llm.pii_labelers import PII_KINDS, LABELERS, SHAPE_FEATURES
from basketflow.llm.text import sanitize_text
from basketflow.llm.word_batches import iter_bounded_slices
from basketflow.runtime import materialize

# Priors: the fraction of candidates that are true PII, the labeler accuracy, and the prior strength as a pseudo-count
# of candidates.
PRIOR_SHARE = 0.3
PRIOR_ACCURACY = 0.85
PRIOR_STRENGTH = 20
ACCURACY_RANGE = (0.5, 0.995)
_EM_STEPS, _TRAINING_STEPS = 100, 200
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": "string",
            "start": "int64",
            "end": "int64",
            "base": "bool",
            "features": pa.list_(pa.int8()),
        }
    )
)


def _logit(probability):
    return np.log(probability / (1 - probability))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def estimate_labeler_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from unlabelled ``votes`` weighted by ``counts``."""
    accuracy = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(_EM_STEPS):
        posterior = _sigmoid(_logit(PRIOR_SHARE) + votes @ _logit(accuracy))
        n_correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        n_votes = counts @ (votes != 0)
        accuracy = (
            (n_correct + PRIOR_STRENGTH * PRIOR_ACCURACY) / (n_votes + PRIOR_STRENGTH)
        ).clip(*ACCURACY_RANGE)
    return accuracy


def _fit_classifier_weights(
    features: np.ndarray, counts: np.ndarray, accuracy: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights (intercept first) to the soft labels, regularised towards the weighted vote."""
    design = np.column_stack([np.ones(len(features)), features])
    prior_weights = np.concatenate(
        [[_logit(PRIOR_SHARE)], _logit(accuracy), np.zeros(len(SHAPE_FEATURES))]
    )
    # Candidates with no positive vote are negative examples, which lets the shape features learn their own weights.
    labels = _sigmoid(design @ prior_weights) * (features[:, : len(LABELERS)] > 0).any(
        axis=1
    )
    # A fixed bound on the Hessian guarantees that every step improves the fit, even if the labels are separable.
    inverse_hessian = np.linalg.inv(
        design.T * counts @ design / 4 + PRIOR_STRENGTH * np.eye(len(prior_weights))
    )
    weights = prior_weights
    for _ in range(_TRAINING_STEPS):
        residuals = counts * (labels - _sigmoid(design @ weights))
        weights = weights + inverse_hessian @ (
            residuals @ design - PRIOR_STRENGTH * (weights - prior_weights)
        )
    return weights


def extract_candidate_spans(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and each text's ``candidates``, including the labelers' votes."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_slices(batches):
            candidates = [
                list(pii_labelers.find_candidates(text))
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "kept": batch["kept"],
                    "candidates": pa.array(candidates, _CANDIDATES_TYPE),
                }
            )

    texts = docs.select(F.struct(*keep).alias("kept"), sanitize_text().alias("text"))
    schema = texts.drop("text").schema.add(
        "candidates", from_arrow_type(_CANDIDATES_TYPE)
    )
    return texts.mapInArrow(extract_partition, schema).select("kept.*", "candidates")


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler ``accuracies`` and logistic regression ``weights``, keyed by PII kind."""

    accuracies: dict[str, dict[str, float]]
    weights: dict[str, list[float]]

    @classmethod
    def fit(cls, candidates: DataFrame) -> SpanClassifier:
        """Train on the full output of :func:`extract_candidate_spans`."""
        patterns = sorted(
            candidates.select(F.inline("candidates"))
            .groupBy("kind", "features")
            .count()
            .collect()
        )
        accuracies, weights = {}, {}
        for kind in PII_KINDS:
            rows = [
                [*features, count]
                for name, features, count in patterns
                if name == kind.name
            ]
            matrix = np.array(rows, float).reshape(
                -1, len(LABELERS) + len(SHAPE_FEATURES) + 1
            )
            accuracy = estimate_labeler_accuracies(
                matrix[:, : len(LABELERS)], matrix[:, -1]
            )
            accuracies[kind.name] = dict(zip(LABELERS, accuracy.tolist(), strict=True))
            weights[kind.name] = _fit_classifier_weights(
                matrix[:, :-1], matrix[:, -1], accuracy
            ).tolist()
        return cls(accuracies, weights)

    def spans(self, candidates: DataFrame) -> DataFrame:
        """Replace the ``candidates`` column with the detected ``spans`` (``kind, start, end, base, probability``)."""
        weights_by_kind = F.create_map(
            *(F.lit(part) for entry in self.weights.items() for part in entry)
        )

        def add_probability(candidate: Column) -> Column:
            inputs = F.concat(F.lit([1]), candidate["features"])
            terms = F.zip_with(
                weights_by_kind[candidate["kind"]],
                inputs,
                lambda weight, value: weight * value,
            )
            log_odds = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
            return candidate.withField(
                "probability", 1 / (1 + F.exp(-log_odds))
            ).dropFields("features")

        spans = F.filter(
            F.transform("candidates", add_probability),
            lambda span: span["base"] | (span["probability"] > 0.5),
        )
        return candidates.withColumn("spans", spans).drop("candidates")


def find_personal_data(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the ``keep`` columns and the PII ``spans`` of each ``text``, using a classifier trained on ``docs``."""
    candidates = materialize(extract_candidate_spans(docs, keep))
    return SpanClassifier.fit(candidates).spans(candidates)


def redact_spans(text_col: str = "text", spans_col: str = "spans") -> Column:
    """Replace each span in the text with its kind in angle brackets. Overlapping spans are merged."""
    sorted_spans = F.sort_array(
        F.transform(
            spans_col, lambda span: F.struct(span["start"], span["end"], span["kind"])
        )
    )

    def mask_span(acc: Column, span: Column) -> Column:
        gap = F.substring(
            text_col,
            acc["end"].cast("int") + 1,
            (span["start"] - acc["end"]).cast("int"),
        )
        segment = F.when(
            span["start"] >= acc["end"], F.format_string("%s<%s>", gap, span["kind"])
        ).otherwise("")
        return F.struct(
            F.concat(acc["text"], segment).alias("text"),
            F.greatest(acc["end"], span["end"]).alias("end"),
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text_col, acc["end"].cast("int") + 1))

    return F.aggregate(
        sorted_spans,
        F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end")),
        mask_span,
        append_remainder,
    )
