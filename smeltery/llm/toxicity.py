"""Toxicity severity scoring with cumulative-link ordinal regression on hashed word features."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from smeltery.llm.batches import (
    NON_ALPHANUMERIC,
    hash_texts,
    segment_ids,
    map_texts,
    split_words,
    segment_sums,
)
from smeltery.llm.documents import with_struct_fields
from smeltery.llm.training import (
    Counts,
    Sample,
    SampleLimit,
    draw_sample,
    minimize,
    sigmoid,
)

_FEATURE_BITS = 21
_STEM_LENGTH = 5
_MIN_THRESHOLD_GAP = 0.01


class SeverityModel(NamedTuple):
    """Ordinal regression model where ``P(grade > grades[j]) = sigmoid(evidence - thresholds[j])``.

    There is one weight per hashed feature, so the model size is fixed at 8 MB.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def evidence(self, counts: Counts) -> np.ndarray:
        """Return each text's latent score, which the thresholds map to a grade."""
        return segment_sums(
            self.weights[counts.features] * counts.damped(), counts.offsets
        )


def fit_severity_model(
    docs: DataFrame,
    grades: DataFrame,
    limit: SampleLimit = SampleLimit(),
    penalty: float = 1.0,
) -> SeverityModel:
    """Fit a severity model on a sample bounded by ``limit``.

    ``grades`` contains document ids and integer grades, where 0 is harmless. Weights have an L1
    ``penalty`` and are non-negative, so harmless text cannot offset toxic words. If the sample has
    only one grade, the model always predicts that grade; if it is empty, the model predicts 0.
    """
    return _fit_ordinal_regression(_draw_training_sample(docs, grades, limit), penalty)


def fit_severity_model_from_flags(
    docs: DataFrame,
    flags: DataFrame,
    levels: int = 3,
    limit: SampleLimit = SampleLimit(),
    penalty: float = 1.0,
) -> SeverityModel:
    """Like :func:`fit_severity_model`, but for binary labels: toxic (1) or non-toxic (0).

    An initial binary model learns which words are toxic. Flagged texts are then binned into grades
    1 to ``levels`` by score quantile, and the model is refitted. Grades above 0 therefore measure
    the amount of toxic wording rather than a human rating of severity.
    """
    sample = _draw_training_sample(docs, flags, limit)
    is_toxic = sample.labels > 0
    binary_model = _fit_ordinal_regression(sample._replace(labels=is_toxic), penalty)
    if len(binary_model.grades) < 2:
        return binary_model
    scores = binary_model.evidence(Counts.unpack(sample.features))
    quantiles = np.quantile(scores[is_toxic], np.arange(1, levels) / levels)
    return _fit_ordinal_regression(
        sample._replace(labels=is_toxic * (1 + np.searchsorted(quantiles, scores))),
        penalty,
    )


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``toxic``, ``severity``, ``grade`` and ``toxic_probability`` columns.

    ``severity`` is the expected grade, ``grade`` is the median, and ``toxic`` is ``grade > 0``.
    ``toxic_probability`` is the probability of a grade above 0. Null or empty texts have no
    features and get the lowest possible severity. Every row is kept and scored on its full text,
    without a shuffle. Other columns pass through, and empty input gives an empty result.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        local_model = SeverityModel(*model_broadcast.value)
        exceedance_probs = sigmoid(
            local_model.evidence(_count_words(texts))[:, None] - local_model.thresholds
        )
        grade_probs = -np.diff(exceedance_probs, axis=1, prepend=1, append=0)
        grade = local_model.grades[(exceedance_probs >= 0.5).sum(axis=1)]
        columns = {
            "toxic": grade > 0,
            "severity": grade_probs @ local_model.grades,
            "grade": grade,
            "toxic_probability": grade_probs @ (local_model.grades > 0),
        }
        return pa.record_batch(columns).to_struct_array()

    output_schema = (
        "toxic boolean, severity double, grade int, toxic_probability double"
    )
    return with_struct_fields(docs, map_texts(docs, score_batch, output_schema))


def _draw_training_sample(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit
) -> Sample:
    packed_counts = map_texts(docs, lambda texts: _count_words(texts).pack(), "binary")
    return draw_sample(docs, labels, packed_counts, limit)


def _count_words(texts: pa.Array) -> Counts:
    """Count lowercased words, plus stems of longer words to generalize to unseen inflections."""
    words = split_words(pc.utf8_lower(texts), NON_ALPHANUMERIC)
    text_idx = segment_ids(words.offsets)
    shift = 64 - _FEATURE_BITS
    word_hashes = hash_texts(words.distinct) >> shift
    stem_hashes = (
        ~hash_texts(pc.utf8_slice_codeunits(words.distinct, 0, _STEM_LENGTH)) >> shift
    )
    has_stem = (pc.utf8_length(words.distinct).to_numpy() > _STEM_LENGTH)[words.indices]
    occurrences = [
        (text_idx, word_hashes[words.indices]),
        (text_idx[has_stem], stem_hashes[words.indices[has_stem]]),
    ]
    return Counts.tally(occurrences, len(texts), _FEATURE_BITS)


def _fit_ordinal_regression(
    sample: Sample, penalty: float, num_steps: int = 200
) -> SeverityModel:
    grades, grade_idx = np.unique(sample.labels.astype(np.int32), return_inverse=True)
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    if len(grades) < 2:
        return SeverityModel(
            grades if len(grades) else np.zeros(1, np.int32), np.zeros(0), weights
        )

    counts = Counts.unpack(sample.features)
    is_observed = np.bincount(counts.features, minlength=len(weights)) > 0
    col_idx = (np.cumsum(is_observed) - 1)[counts.features]
    values = counts.damped()
    num_thresholds = len(grades) - 1

    # Parameterize the thresholds as the first value plus successive gaps to keep them ordered.
    def compute_gradient(params: np.ndarray) -> np.ndarray:
        bin_edges = np.concatenate(
            [[-np.inf], np.cumsum(params[:num_thresholds]), [np.inf]]
        )
        scores = segment_sums(
            params[num_thresholds:].astype(np.float32)[col_idx] * values, counts.offsets
        )
        lower = bin_edges[grade_idx]
        upper = bin_edges[grade_idx + 1]
        gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
        grad_lower = sample.weights * (sigmoid(lower - scores) + gap_term)
        grad_upper = -sample.weights * (sigmoid(scores - upper) + gap_term)
        grad_thresholds = (
            np.bincount(grade_idx, grad_lower)[1:]
            + np.bincount(grade_idx, grad_upper)[:-1]
        )
        grad_scores = np.repeat(-grad_lower - grad_upper, np.diff(counts.offsets))
        grad_scores *= values
        grad_weights = np.bincount(col_idx, grad_scores) + penalty
        return np.concatenate([np.cumsum(grad_thresholds[::-1])[::-1], grad_weights])

    lower_bounds = np.concatenate(
        [
            [-np.inf],
            np.full(num_thresholds - 1, _MIN_THRESHOLD_GAP),
            np.zeros(is_observed.sum()),
        ]
    )
    initial_params = np.concatenate(
        [np.ones(num_thresholds), np.zeros(is_observed.sum())]
    )
    params = minimize(compute_gradient, initial_params, num_steps, lower_bounds)
    weights[is_observed] = params[num_thresholds:]
    return SeverityModel(grades, np.cumsum(params[:num_thresholds]), weights)
