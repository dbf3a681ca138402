"""Shared utilities for text classifiers: bounded sampling, sparse counts and an optimizer."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from smeltery.functions.sql import literal, named_columns
from smeltery.llm.batches import to_binary_array, lengths_to_offsets
from smeltery.operators.joins import lookup
from smeltery.sources.workspace import Workspace


class SampleLimit(NamedTuple):
    """Maximum document count and total size in bytes of a training sample.

    Texts are never truncated. Any text larger than an eighth of the byte limit is skipped.
    """

    rows: int = 10_000
    bytes: int = 24 << 20


class Sample(NamedTuple):
    """Labelled documents in random order. ``weights`` restore the original class proportions."""

    labels: np.ndarray
    weights: np.ndarray
    features: list[bytes]


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    features: Column,
    limit: SampleLimit,
    row_bytes: str = "octet_length(text)",
) -> Sample:
    """Collect the binary ``features`` of a deterministic, roughly class-balanced sample.

    ``labels`` contains a document id and a label. Null ids, null labels, and null or empty texts
    are skipped. If an id has several labels or texts, the greatest is used. Sampling uses ids
    alone, so only the selected texts are shuffled.
    """
    doc_labels = labels.toDF("doc_id", "label").dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(*named_columns(label="max(label)"))
    with Workspace(docs.sparkSession, "sample") as workspace:
        doc_labels = workspace.save(
            doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        ).rows
        # A uniform hash times the class size is proportional to the expected rank in that class.
        ranked = lookup(
            doc_labels, doc_labels.groupBy("label").count(), "label", "inner"
        ).withColumn(
            "rank", expr("double(shiftrightunsigned(xxhash64(doc_id), 1)) * count")
        )
        sampled_ids = broadcast(ranked.orderBy("rank").limit(limit.rows))
        texts = docs.selectExpr("doc_id", "text", f"{row_bytes} AS size").join(
            sampled_ids, "doc_id"
        )
        texts = texts.filter(f"text != '' AND size <= {limit.bytes // 8}").selectExpr(
            "*", "row_number() OVER (PARTITION BY doc_id ORDER BY text DESC) AS place"
        )
        texts = workspace.save(texts.filter("place = 1")).rows
        ranks, sizes = np.reshape(
            sorted(texts.select("rank", "size").collect()), (-1, 2)
        ).T
        max_rank = ranks[np.cumsum(sizes) <= limit.bytes].max(initial=-1)
        sampled_docs = texts.filter(f"rank <= {literal(float(max_rank))}")
        sort_key = xxhash64("doc_id", "rank")
        rows = sorted(
            sampled_docs.select(sort_key, "label", "count", features).collect()
        )
    _, label_values, class_totals, packed_features = (
        zip(*rows, strict=True) if rows else [()] * 4
    )
    _, class_idx, sample_counts = np.unique(
        label_values, return_inverse=True, return_counts=True
    )
    weights = np.divide(class_totals, sample_counts[class_idx])
    return Sample(
        np.array(label_values),
        weights / weights.min(initial=np.inf),
        list(packed_features),
    )


class Counts(NamedTuple):
    """Hashed feature counts in compressed sparse row (CSR) layout, with one row per text."""

    features: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def tally(
        cls,
        occurrences: Iterable[tuple[np.ndarray, np.ndarray]],
        num_texts: int,
        feature_bits: int,
    ) -> "Counts":
        """Count (text index within its slice, feature id) pairs, with ids < ``2 ** feature_bits``."""
        keys = np.concatenate(
            [
                np.asarray(text_idx, np.uint32) << feature_bits
                | np.asarray(ids, np.uint32)
                for text_idx, ids in occurrences
            ]
        )
        keys.sort()
        is_first = np.ones(len(keys), bool)
        is_first[1:] = keys[1:] != keys[:-1]
        starts = np.flatnonzero(is_first)
        unique_keys = keys[starts]
        return cls(
            (unique_keys & (1 << feature_bits) - 1).astype(np.int32),
            np.diff(starts, append=len(keys)).astype(np.int32),
            np.searchsorted(
                unique_keys >> feature_bits, np.arange(num_texts + 1, dtype=np.uint32)
            ),
        )

    @classmethod
    def unpack(cls, packed: Sequence[bytes]) -> "Counts":
        """Deserialize the per-text counts produced by :meth:`pack`."""
        features, counts = np.frombuffer(b"".join(packed), np.int32).reshape(-1, 2).T
        return cls(
            features, counts, lengths_to_offsets([len(blob) // 8 for blob in packed])
        )

    def pack(self) -> pa.Array:
        """Serialize each text's counts, using eight bytes per feature."""
        return to_binary_array(
            np.column_stack([self.features, self.counts]), self.offsets
        )

    def damped(self) -> np.ndarray:
        """Return sublinear term frequencies, ``1 + log(count)``, to downweight repetition."""
        return 1 + np.log(self.counts, dtype=np.float32)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    num_steps: int,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimize with Rprop (Riedmiller and Braun, 1993), subject to the lower bounds ``lowest``.

    Each parameter has its own step size, which grows while its gradient keeps the same sign and
    halves when the sign flips. Rare and common features therefore converge at similar rates, with
    no learning rate to tune.
    """
    params = initial_params
    step_sizes = np.full(len(initial_params), 0.05)
    prev_sign = np.zeros(len(initial_params))
    for _ in range(num_steps):
        grad_sign = np.sign(gradient_fn(params))
        grad_sign[(params <= lowest) & (grad_sign > 0)] = 0
        sign_product = grad_sign * prev_sign
        step_sizes = np.minimum(
            step_sizes * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
            1,
        )
        prev_sign = np.where(sign_product < 0, 0, grad_sign)
        params = np.maximum(params - prev_sign * step_sizes, lowest)
    return params
