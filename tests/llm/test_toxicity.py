"""Test ordinal regression on texts with known severity grades. The insults are synthetic."""

import random

import numpy as np
import pytest

from smeltery.llm.queries import document_toxicity, read_table
from smeltery.llm.toxicity import (
    SeverityModel,
    fit_severity_model,
    fit_severity_model_from_flags,
    score_severity,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_survive,
    documents,
    random_words,
)
from tests.support import rows

LABELS_SCHEMA = "doc_id bigint, grade int"
INSULTS_BY_GRADE = {0: "", 1: "numpty", 2: "Grobnik", 5: "VILEWURM"}
NON_TOXIC_WORDS = random_words(random.Random(0), 60)


def make_labelled_texts(count: int, seed: int) -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(seed)
    grades = list(enumerate(rng.choices(list(INSULTS_BY_GRADE), k=count)))
    texts = [
        (id, " ".join([*rng.choices(NON_TOXIC_WORDS, k=20), INSULTS_BY_GRADE[grade]]))
        for id, grade in grades
    ]
    return texts, grades


@pytest.fixture(scope="module")
def model(spark) -> SeverityModel:
    texts, grades = make_labelled_texts(400, seed=1)
    labels = spark.createDataFrame(
        [*grades, (9001, 5), (9007, 0), (9006, None)], LABELS_SCHEMA
    )
    return fit_severity_model(documents(spark, texts + EDGE_CASE_ROWS), labels)


def test_ordinal_model_predicts_grades_of_unseen_texts(spark, model):
    assert (
        model.grades.tolist() == [0, 1, 2, 5] and (np.diff(model.thresholds) > 0).all()
    )
    texts, grades = make_labelled_texts(200, seed=2)
    scored = score_severity(documents(spark, texts), model)
    assert rows(scored, "doc_id", "grade") == grades
    assert scored.filter(
        "abs(severity - grade) > 0.5 OR toxic != (grade > 0)"
    ).isEmpty()


def test_detects_inflected_insult_in_long_text(spark, model):
    filler = " ".join(NON_TOXIC_WORDS * 3) + " and so on" * 300_000
    scored = score_severity(
        documents(spark, [(1, filler + " vilewurms!"), *EDGE_CASE_ROWS]), model
    )
    assert rows(scored.filter("toxic"), "doc_id") == [(1,)]
    assert scored.filter("severity BETWEEN 0 AND 5").count() == 1 + len(EDGE_CASE_ROWS)
    assert_extra_columns_survive(scored)


def test_model_fitted_on_binary_flags_grades_by_amount_of_abuse(spark):
    texts = [
        (id, f"{NON_TOXIC_WORDS[id % 7]} " + "numpty " * (id % 4) ** 3)
        for id in range(400)
    ]
    flags = spark.createDataFrame(
        [(id, min(id % 4, 1)) for id in range(400)], LABELS_SCHEMA
    )
    docs = documents(spark, texts)
    scored = score_severity(docs, fit_severity_model_from_flags(docs, flags))
    assert set(rows(scored, "doc_id % 4", "grade")) == {(0, 0), (1, 1), (2, 2), (3, 3)}


@pytest.mark.parametrize("labels, grade", [([], 0), ([(1, 0)], 0), ([(1, 2)], 2)])
def test_empty_or_single_class_labels_give_constant_grade(spark, labels, grade):
    docs = documents(spark, [(1, "some text")])
    fitted_model = fit_severity_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert rows(score_severity(docs, fitted_model), "grade", "severity") == [
        (grade, grade)
    ]


def test_classifies_held_out_documents_of_both_classes(spark, test_data):
    folder = str(test_data / "sf0.1")
    predictions = document_toxicity(spark, folder).filter("held_out")
    predictions = predictions.selectExpr("doc_id", "int(toxic) AS hit")
    means = (
        predictions.join(read_table(spark, folder, "labels"), "doc_id")
        .groupBy("toxic")
        .avg("hit")
    )
    means = dict(rows(means))
    assert means[0] < 0.02 and means[1] > 0.85
