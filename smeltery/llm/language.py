"""Language identification by sparse multinomial logistic regression on character n-grams."""

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from smeltery.llm.batches import to_byte_buffer, explode_texts, map_texts, segment_sums
from smeltery.llm.documents import with_struct_fields
from smeltery.llm.training import Counts, SampleLimit, draw_sample

UNDETERMINED = "und"

# More distinct labels than this are rejected as an input error. This also bounds the model size.
MAX_LANGUAGES = 256

_FEATURE_BITS = 18
_MAX_NGRAM_LENGTH = 3
_CALIBRATION_SHARE = 5
_LETTER_PATTERN = r"\p{L}"

# An odd 32-bit constant with well-mixed bits: the prime nearest to 2^32 over the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class FtrlParams(NamedTuple):
    """Hyperparameters for follow-the-regularized-leader with elastic net (McMahan et al., 2013)."""

    rate: float = 1.0
    smoothing: float = 0.02
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 2


class LanguageModel(NamedTuple):
    """Per-language weights for the hashed n-grams in ``features``; all other weights are zero."""

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float

    def logits(self, counts: Counts) -> np.ndarray:
        """Return the temperature-scaled logit for each text and language."""
        feature_to_column = np.full(len(self.idf), -1, np.int32)
        feature_to_column[self.features] = np.arange(len(self.features))
        columns = feature_to_column[counts.features]
        active_idx = np.flatnonzero(columns >= 0)
        columns, values = columns[active_idx], _tf_idf(counts, self.idf)[active_idx]
        offsets = np.searchsorted(active_idx, counts.offsets)
        scores = [
            segment_sums(weights[columns] * values, offsets) for weights in self.weights
        ]
        return np.column_stack(scores) / self.temperature


def fit_language_model(
    docs: DataFrame,
    limit: SampleLimit = SampleLimit(8_000, 12 << 20),
    ftrl: FtrlParams = FtrlParams(),
) -> LanguageModel:
    """Train a language classifier on the ``text`` of documents with a non-null ``lang``.

    Document frequencies are computed over all labelled documents. Weights are fitted on 80% of a
    language-balanced sample bounded by ``limit``, and the temperature on the held-out 20%.
    """
    labelled = docs.select("doc_id", "text", "lang").filter("lang IS NOT NULL")
    packed_counts = map_texts(docs, lambda texts: _count_ngrams(texts).pack(), "binary")
    sample = draw_sample(
        labelled, labelled.select("doc_id", "lang"), packed_counts, limit
    )
    languages, class_ids = np.unique(sample.labels, return_inverse=True)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values; is it a column of languages?"
        )
    idf = _inverse_document_frequencies(labelled)
    if not len(languages):
        return LanguageModel([], idf, np.zeros(0, int), np.zeros((0, 0)), 1.0)

    is_holdout = np.zeros(len(class_ids), bool)
    for class_id in range(len(languages)):
        class_rows = np.flatnonzero(class_ids == class_id)
        is_holdout[class_rows[_CALIBRATION_SHARE - 1 :: _CALIBRATION_SHARE]] = True
    weights = _fit_ftrl(
        sample.features, idf, class_ids, np.flatnonzero(~is_holdout), ftrl
    )
    features = np.flatnonzero(weights.any(axis=1))
    model = LanguageModel(
        languages.tolist(), idf, features, weights[features].T.copy(), 1.0
    )
    if not is_holdout.any():
        return model
    holdout_counts = (
        Counts.unpack([packed]) for packed in compress(sample.features, is_holdout)
    )
    logits = np.vstack([model.logits(counts) for counts in holdout_counts])
    return model._replace(temperature=_fit_temperature(logits, class_ids[is_holdout]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted ``language`` and its calibrated probability, ``language_score``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties go to the first language in code point order. Every row is kept and
    scored on its full text, without a shuffle. Other columns pass through, and empty input gives an
    empty result.
    """
    return with_struct_fields(docs, _predict_language(docs, model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents whose language is identified with a score of at least ``min_score``.

    Rows are returned unchanged. A model with no languages cannot score texts, so in that case only
    documents without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(_LETTER_PATTERN))
    score = _predict_language(docs, model)["language_score"]
    return docs.filter((score > 0) & (score >= min_score))


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_batch(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(*broadcast_model.value)
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        if local_model.languages:
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            probs = np.exp(_log_softmax(local_model.logits(_count_ngrams(texts))))[
                has_letter
            ]
            language[has_letter] = np.array(local_model.languages, object)[
                probs.argmax(axis=1)
            ]
            score[has_letter] = probs.max(axis=1)
        return pa.record_batch(
            {"language": language, "language_score": score}
        ).to_struct_array()

    return map_texts(docs, predict_batch, "language string, language_score double")


def _count_ngrams(texts: pa.Array) -> Counts:
    """Count hashed character n-grams of length 1 to 3 in each lowercased, space-padded text."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    code_points = np.frombuffer(
        to_byte_buffer(padded)[0].decode().encode("utf-32-le"), "<u4"
    )
    text_idx = np.repeat(
        np.arange(len(texts), dtype=np.uint32), pc.utf8_length(padded).to_numpy()
    )

    def iter_ngrams() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        hashes = code_points * _HASH_MULTIPLIER
        yield text_idx, hashes >> 32 - _FEATURE_BITS
        for shift in range(1, _MAX_NGRAM_LENGTH):
            hashes = (
                hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[shift:]
            ) * _HASH_MULTIPLIER
            same_text = text_idx[:-shift] == text_idx[shift:]
            yield text_idx[shift:][same_text], hashes[same_text] >> 32 - _FEATURE_BITS

    return Counts.tally(iter_ngrams(), len(texts), _FEATURE_BITS)


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each hashed feature.

    Counts are pre-aggregated per slice and summed by Spark, so the driver collects at most one row
    per feature.
    """

    def count_doc_freqs(texts: pa.Array) -> Iterator[tuple[np.ndarray, dict]]:
        counts = np.bincount(_count_ngrams(texts).features)
        features = np.flatnonzero(counts)
        yield np.zeros_like(features), {
            "feature": features,
            "holders": counts[features],
        }

    partial_counts = explode_texts(
        docs.select("text"), count_doc_freqs, "feature bigint, holders bigint"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(1 << _FEATURE_BITS)
    doc_freqs[totals["feature"].to_numpy()] = totals["holders"].to_numpy()
    return (1 + np.log((1 + docs.count()) / (1 + doc_freqs))).astype(np.float32)


def _tf_idf(counts: Counts, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF with sublinear term frequencies, L2-normalized per text."""
    values = counts.damped() * idf[counts.features]
    norms = np.sqrt(segment_sums(values * values, counts.offsets), dtype=np.float32)
    return values / np.repeat(norms, np.diff(counts.offsets))


def _fit_ftrl(
    packed_counts: list[bytes],
    idf: np.ndarray,
    class_ids: np.ndarray,
    train_rows: np.ndarray,
    ftrl: FtrlParams,
) -> np.ndarray:
    """Fit weights with online FTRL-Proximal.

    A weight stays exactly 0 while the magnitude of its linear accumulator is within the L1 penalty.
    """
    linear_accum = np.zeros((len(idf), class_ids.max() + 1), np.float32)
    squared_grad_accum = np.zeros_like(linear_accum)

    def solve_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = z.clip(-ftrl.l1, ftrl.l1) - z
        return soft_thresholded / ((ftrl.smoothing + sqrt_n) / ftrl.rate + ftrl.l2)

    for row in np.tile(train_rows, ftrl.epochs):
        counts = Counts.unpack([packed_counts[row]])
        features = counts.features
        vector = _tf_idf(counts, idf)
        z, n = linear_accum.take(features, axis=0), squared_grad_accum.take(
            features, axis=0
        )
        sqrt_n = np.sqrt(n)
        weights = solve_weights(z, sqrt_n)
        error = np.exp(_log_softmax(vector @ weights))
        error[class_ids[row]] -= 1
        gradient = np.outer(vector, error)
        n += gradient * gradient
        linear_accum[features] = (
            z + gradient - (np.sqrt(n) - sqrt_n) / ftrl.rate * weights
        )
        squared_grad_accum[features] = n
    return solve_weights(linear_accum, np.sqrt(squared_grad_accum))


def _fit_temperature(logits: np.ndarray, class_ids: np.ndarray) -> float:
    """Grid search for the temperature that minimizes log loss on held-out rows.

    Labels are smoothed with one pseudo-observation so that a small, perfectly classified holdout
    set does not drive the temperature to zero.
    """
    n_samples, n_classes = logits.shape
    targets = (n_samples * np.eye(n_classes)[class_ids] + 1 / n_classes) / (
        n_samples + 1
    )
    candidates = np.geomspace(0.05, 20, 121)
    losses = [
        -(targets * _log_softmax(logits / candidate)).sum() for candidate in candidates
    ]
    return float(candidates[np.argmin(losses)])


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))
