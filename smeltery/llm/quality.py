"""Score document quality with a linear-chain conditional random field (CRF) over lines."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from smeltery.llm.batches import (
    WHITESPACE,
    to_binary_array,
    to_list_array,
    to_byte_buffer,
    lengths_to_offsets,
    segment_ids,
    map_texts,
    segment_positions,
    split_words,
    segment_sums,
)
from smeltery.llm.documents import with_struct_fields
from smeltery.llm.training import SampleLimit, draw_sample, minimize, sigmoid

# The fraction of a line's bytes in each of these character classes is a feature.
_CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    WHITESPACE,
)
_NUM_LINE_FEATURES = len(_CHARACTER_CLASSES) + 10

# Per-line log-odds are clipped to this magnitude so that products never underflow to zero.
_MAX_LOG_ODDS = 30


class QualityModel(NamedTuple):
    """CRF parameters: emission log-odds that a line is good, and transition log-potentials.

    The three columns of ``weights`` apply to the features of the previous, current and next line,
    after subtracting ``centre``. Label 0 is bad and 1 is good.
    """

    centre: np.ndarray
    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(
        self, features: np.ndarray, chain_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward and return each line's probability of being good and the expected
        count of each transition into it. ``chain_offsets`` delimits the lines of each chain.
        """
        num_before = segment_positions(chain_offsets)
        num_after = (
            np.repeat(np.diff(chain_offsets), np.diff(chain_offsets)) - num_before - 1
        )
        prev_scores, current_scores, next_scores = (
            (features - self.centre) @ self.weights
        ).T
        logits = (
            current_scores
            + np.roll(prev_scores, 1) * (num_before > 0)
            + np.roll(next_scores, -1) * (num_after > 0)
        )
        logits = (logits + self.bias).clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        emissions = sigmoid(np.stack([-logits, logits]))
        transition_potentials = np.exp(self.transitions)[:, :, None]
        forward = _propagate_messages(
            np.where(num_before > 0, transition_potentials, 1) * emissions, num_before
        )
        backward_potentials = (
            np.where(num_after > 0, transition_potentials.transpose(1, 0, 2), 1)
            * emissions
        )
        backward = _propagate_messages(
            backward_potentials[:, :, ::-1], num_after[::-1]
        )[:, ::-1]
        states = forward * backward / emissions
        pairs = np.roll(forward, 1, axis=1)[:, None] * transition_potentials * backward
        return states[1] / states.sum(axis=0), pairs / pairs.sum(axis=(0, 1)) * (
            num_before > 0
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SampleLimit(),
    penalty: float = 1.0,
    steps: int = 120,
) -> QualityModel:
    """Fit the CRF on a sample bounded by ``limit``; ``labels`` maps ids to 1 (good) or 0 (bad).

    Each line inherits its document's label. Documents are concatenated in random pairs; otherwise
    the model would never see a label change and could not flag a bad section of a good text. The
    likelihood has an L2 ``penalty``. With no labelled text, every line gets a probability of 0.5.
    """
    feature_extractor = map_texts(docs, _extract_packed_features, "binary")
    row_bytes = (
        rf"octet_length(text) + {4 * _NUM_LINE_FEATURES}L * size(split(text, '\n'))"
    )
    sample = draw_sample(docs, labels, feature_extractor, limit, row_bytes)
    doc_features = [
        np.frombuffer(packed, "f4").reshape(-1, _NUM_LINE_FEATURES)
        for packed in sample.features
    ]
    if not doc_features:
        zeros = np.zeros((_NUM_LINE_FEATURES, 3))
        return QualityModel(zeros[:, 0], zeros, 0.0, np.zeros((2, 2)))

    features = np.concatenate(doc_features, dtype=float)
    line_counts = list(map(len, doc_features))
    line_labels = np.repeat(sample.labels > 0, line_counts).astype(int)
    chain_offsets = np.unique(
        np.append(lengths_to_offsets(line_counts)[::2], len(line_labels))
    )
    chain_weights = np.multiply.reduceat(
        sample.weights, np.arange(0, len(line_counts), 2)
    )
    line_weights = np.repeat(
        chain_weights / chain_weights.mean(), np.diff(chain_offsets)
    )
    has_prev = segment_positions(chain_offsets) > 0
    observed_transitions = np.bincount(
        2 * np.roll(line_labels, 1) + line_labels, line_weights * has_prev, 4
    )
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    standardized = (features - mean) / scale

    def build_model(params: np.ndarray) -> QualityModel:
        weights = params[5:].reshape(-1, 3) / scale[:, None]
        return QualityModel(mean, weights, params[4], params[:4].reshape(2, 2))

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        line_probs, pair_probs = build_model(params).marginals(features, chain_offsets)
        error = (line_probs - line_labels) * line_weights
        errors = np.column_stack(
            [np.roll(error * has_prev, -1), error, np.roll(error, 1) * has_prev]
        )
        gradients = [
            (pair_probs @ line_weights).ravel() - observed_transitions,
            [error.sum()],
            (standardized.T @ errors).ravel(),
        ]
        return np.concatenate(gradients) + penalty * params

    return build_model(
        minimize(compute_gradient, np.zeros(5 + 3 * _NUM_LINE_FEATURES), steps)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``line_quality``, each line's probability of being good, and their mean ``quality``.

    The mean is weighted by line length in code points. A null, empty or newline-only text has
    quality 0. All rows are preserved and scored on their full text, without a shuffle. Other
    columns pass through, and empty input produces an empty result.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        lines, offsets = _split_lines(texts)
        line_probs, _ = model.marginals(_extract_line_features(lines, offsets), offsets)
        lengths = pc.utf8_length(lines).to_numpy()
        quality = segment_sums(line_probs * lengths, offsets) / np.maximum(
            segment_sums(lengths, offsets), 1
        )
        columns = [quality.clip(0, 1), to_list_array(line_probs, offsets)]
        return pa.StructArray.from_arrays(columns, ["quality", "line_quality"])

    return with_struct_fields(
        docs, map_texts(docs, score_batch, "quality double, line_quality array<double>")
    )


def _propagate_messages(potentials: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Compute each line's normalized message as the prefix product of its chain's 2 x 2 potentials.

    The scan doubles its stride on each pass, so a chain of a million lines takes twenty passes.
    """
    products, stride = potentials.copy(), 1
    active = np.flatnonzero(positions >= stride)
    while len(active):
        left = products.take(active - stride, axis=2)
        right = products.take(active, axis=2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, active] = combined / combined.sum(axis=(0, 1))
        stride *= 2
        active = active[positions[active] >= stride]
    return products.sum(axis=0) / products.sum(axis=(0, 1))


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), lengths_to_offsets(lines.value_lengths().to_numpy())


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    lines, offsets = _split_lines(texts)
    return to_binary_array(_extract_line_features(lines, offsets), offsets)


def _extract_line_features(lines: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Compute per-line length, character class, word length, repetition and sentence features."""
    data, byte_offsets = to_byte_buffer(lines)
    byte_counts = np.maximum(np.diff(byte_offsets), 1)
    words = split_words(lines, WHITESPACE)
    word_counts = np.maximum(np.diff(words.offsets), 1)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.indices]
    line_word_keys = segment_ids(words.offsets) << 32 | words.indices

    def byte_fraction(char_class: bytes) -> np.ndarray:
        mask = np.frombuffer(
            data.translate(bytes(b in char_class for b in range(256))), bool
        )
        return (
            np.diff(np.searchsorted(np.flatnonzero(mask), byte_offsets)) / byte_counts
        )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask, words.offsets) / word_counts

    def match_lines(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)

    doc_line_keys = (
        segment_ids(offsets) << 32 | lines.dictionary_encode().indices.to_numpy()
    )
    _, key_indices, key_counts = np.unique(
        doc_line_keys, return_inverse=True, return_counts=True
    )
    fractions = [
        *map(byte_fraction, _CHARACTER_CLASSES),
        word_fraction(word_lengths == 1),
        word_fraction((word_lengths > 1) & (word_lengths <= 4)),
        word_fraction(word_lengths > 15),
        word_fraction(np.diff(line_word_keys, prepend=-1) == 0),
        word_fraction(np.diff(np.sort(line_word_keys), prepend=-1) == 0),
    ]
    flags = [
        match_lines(r"^\s*\p{Lu}"),
        match_lines(r"[.!?。]['\")]?\s*$"),
        key_counts[key_indices] > 1,
    ]
    return np.column_stack(
        [*fractions, *flags, np.log(byte_counts), np.log(byte_counts / word_counts)]
    ).astype(np.float32)
