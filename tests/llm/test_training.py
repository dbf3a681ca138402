"""Test the bounded sampling, optimization and tokenization used by the classifiers."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from smeltery.llm.batches import WHITESPACE, to_list_array, split_words
from smeltery.llm.training import SampleLimit, draw_sample, minimize


@pytest.fixture(scope="module")
def docs(spark):
    return spark.range(5000).selectExpr(
        "id AS doc_id", "lpad(id, 10, '0') AS text", "int(id % 10 = 0) AS label"
    )


def sample_documents(docs, limit: SampleLimit):
    return draw_sample(
        docs, docs.select("doc_id", "label"), expr("binary(text)"), limit
    )


def test_sample_is_bounded_balanced_and_deterministic(docs):
    sample = sample_documents(docs, SampleLimit(rows=200))
    assert len(sample.labels) == 200 and 70 < sample.labels.sum() < 130
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(0.1)
    assert (
        sample_documents(
            docs.union(docs).repartition(5), SampleLimit(rows=200)
        ).features
        == sample.features
    )
    assert len(sample_documents(docs, SampleLimit(bytes=505)).labels) == 50


def test_minimize_converges_within_bounds():
    scales = np.array([1e-6, 1, 1e6])
    target = np.array([3, -2, 0.5])
    solution = minimize(
        lambda point: scales * (point - target), np.ones(3), 100, lowest=0
    )
    assert solution == pytest.approx([3, 0, 0.5], abs=1e-3)


@settings(database=None, deadline=None)
@given(st.lists(st.text(" \t\n\va.É😀\u00a0\x00", max_size=8), min_size=2, max_size=6))
def test_split_words_respects_document_boundaries(texts):
    words = split_words(pa.array(texts)[1:], WHITESPACE)
    actual = to_list_array(
        words.distinct.take(words.indices), words.offsets
    ).to_pylist()
    assert actual == [re.findall("[^ \t-\r]+", text) for text in texts[1:]]
