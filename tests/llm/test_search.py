"""Test top-k search against brute-force scoring with Python integers."""

import random

import numpy as np
import pytest

from smeltery.llm import search
from smeltery.llm.search import quantize, top_k
from tests.support import rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(queries: list[tuple], vectors: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = (
            (max(-(2**63), min(2**63 - 1, sum(map(int.__mul__, query, vector)))), id)
            for id, vector in vectors
            if id != query_id
        )
        top_matches = sorted(scores, key=lambda entry: (-entry[0], entry[1]))[:k]
        results += [
            (query_id, rank, id, score)
            for rank, (score, id) in enumerate(top_matches, 1)
        ]
    return sorted(results)


def run_top_k(
    spark, queries: list[tuple], vectors: list[tuple], **options
) -> list[tuple]:
    return rows(
        top_k(
            *(spark.createDataFrame(x, VECTORS_SCHEMA) for x in (queries, vectors)),
            **options
        )
    )


@pytest.mark.parametrize("largest, lists", [(1, 2), (1000, 3), (2**29, 2), (2**62, 7)])
def test_results_are_exact_across_blocks_ties_and_magnitudes(
    spark, monkeypatch, largest, lists
):
    monkeypatch.setattr(search, "_TILE_ROWS", 23)
    monkeypatch.setattr(search, "_TILE_QUERIES", 4)
    rng = random.Random(largest)
    vectors = [
        (
            id,
            [
                rng.randint(-largest, largest)
                for _ in range(rng.choice([0, 4, 6, 6, 6, 6]))
            ],
        )
        for id in range(-20, 400)
    ]
    queries = vectors[::20]
    vectors += vectors[:30] + [(id, queries[3][1]) for id in range(1000, 1200)]
    actual = run_top_k(
        spark, queries * 2, vectors, k=5, lists=lists, block_components=70
    )
    assert actual == brute_force(queries, vectors, 5)


def test_negative_scores_and_fewer_rows_than_k(spark):
    vectors = [(1, [5, -9]), (2, [-1, -1]), (3, [-7, 2]), (None, [9, 9]), (4, None)]
    assert run_top_k(spark, [(0, [1, 1])], vectors, k=2) == [
        (0, 1, 2, -2),
        (0, 2, 1, -4),
    ]
    assert run_top_k(spark, vectors, vectors) == brute_force(
        vectors[:3], vectors[:3], 10
    )
    assert run_top_k(spark, [], vectors) == run_top_k(spark, vectors, []) == []


def test_uniform_threshold_prunes_without_false_negatives():
    partial_scores = (
        np.random.default_rng(1).integers(-100, 100, (3, 4, 2000)).astype(float)
    )
    cutoffs = np.array([-7, 0, 200, 280])
    candidate_mask = search._select_above_threshold(partial_scores, cutoffs)
    assert candidate_mask[partial_scores.sum(axis=0) >= cutoffs[:, None]].all()
    assert candidate_mask[-1].mean() < 0.15


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    invalid_vectors = [None, [None, 1.0], [float("nan")], [float("-inf"), 0.0]]
    records = list(enumerate([[0.5, -0.0001], [], [3e38], *invalid_vectors]))
    embeddings = spark.createDataFrame(records, "vec_id bigint, embedding array<float>")
    assert rows(quantize(embeddings)) == [(0, [512, -1]), (1, []), (2, [2**63 - 1])]
