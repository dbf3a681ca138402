"""Test the conditional random field (CRF) against brute-force enumeration and on held-out documents."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from smeltery.llm.batches import lengths_to_offsets
from smeltery.llm.quality import QualityModel, fit_quality_model, score_quality
from smeltery.llm.queries import document_quality, read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_survive,
    documents,
    random_words,
)
from tests.support import rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def prose(rng: random.Random, lines: int) -> list[str]:
    sentences = (random_words(rng, rng.randint(5, 30)) for _ in range(lines))
    return [" ".join(words).capitalize() + "." for words in sentences]


def junk(rng: random.Random, lines: int) -> list[str]:
    # Synthetic spam.
    return [
        "$$$ ".join(random_words(rng, rng.randint(5, 30))).upper() for _ in range(lines)
    ]


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    rng = random.Random(1)
    records = [
        (id, "\n".join((junk, prose)[id % 2](rng, rng.randint(1, 6))))
        for id in range(200)
    ]
    labels = [(id, id % 2) for id in range(200)] + [
        (9001, 1),
        (9004, 0),
        (None, 1),
        (9006, None),
    ]
    return fit_quality_model(
        documents(spark, records + EDGE_CASE_ROWS),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(1)
    offsets = lengths_to_offsets([1, 2, 3, 7, 1, 9])
    crf = QualityModel(
        rng.normal(size=4), rng.normal(size=(4, 3)), 0.3, rng.normal(size=(2, 2))
    )
    features = rng.normal(size=(offsets[-1], 4))
    line_marginals, pair_marginals = crf.marginals(features, offsets)
    for start, end in pairwise(offsets):
        prev_scores, emissions, next_scores = (
            (features[start:end] - crf.centre) @ crf.weights
        ).T
        emissions = (
            emissions
            + crf.bias
            + np.append(0, prev_scores[:-1])
            + np.append(next_scores[1:], 0)
        )
        paths = np.array(list(product((0, 1), repeat=end - start)))
        potentials = np.exp(
            paths @ emissions + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        path_probs = potentials / potentials.sum()
        assert line_marginals[start:end] == pytest.approx(path_probs @ paths)
        assert pair_marginals[0, 1, start + 1 : end] == pytest.approx(
            path_probs @ (np.diff(paths) == 1)
        )
        assert not pair_marginals[:, :, start].any()


def test_detects_low_quality_lines_and_weights_score_by_length(spark, model):
    rng = random.Random(2)
    lines = prose(rng, 4) + junk(rng, 3) + prose(rng, 4)
    scored = score_quality(documents(spark, [(1, "\n".join(lines))]), model).first()
    assert [round(prob) for prob in scored.line_quality] == [1] * 4 + [0] * 3 + [1] * 4
    weighted_mean = np.average(scored.line_quality, weights=list(map(len, lines)))
    assert scored.quality == pytest.approx(weighted_mean)


def test_scores_edge_case_rows_and_long_text_without_truncation(spark, model):
    rng = random.Random(3)
    long_text = "\n".join(prose(rng, 100) * 100 + junk(rng, 100) * 400)
    scored = score_quality(documents(spark, [(1, long_text), *EDGE_CASE_ROWS]), model)
    scores = rows(scored, "doc_id", "quality")
    assert len(scores) == 1 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [dict(scores)[id] for id in (9001, 9002, 9004)] == [0, 0, 0]
    assert 0.1 < dict(scores)[1] < 0.2
    assert_extra_columns_survive(scored)


def test_empty_labels_give_neutral_score(spark):
    docs = documents(spark, [(1, "Some text.\nMore.")])
    untrained_model = fit_quality_model(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert rows(score_quality(docs, untrained_model), "quality") == [(0.5,)]


def test_classifies_held_out_documents_of_both_classes(spark, corpus):
    predictions = document_quality(spark, corpus).join(
        read_table(spark, corpus, "labels"), "doc_id"
    )
    means = dict(
        rows(predictions.filter("held_out").groupBy("quality").avg("predicted"))
    )
    assert means[0] < 0.1 and means[1] > 0.97
