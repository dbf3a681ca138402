"""Test language identification on synthetic languages and held-out documents."""

import random
import zlib

import numpy as np
import pytest

from smeltery.llm import language
from smeltery.llm.language import (
    FtrlParams,
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from smeltery.llm.queries import document_languages, read_table
from smeltery.llm.training import SampleLimit
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_survive,
    documents,
    random_words,
)
from tests.support import rows

ALPHABETS = {"aa": "abcdeio", "bb": "cdeioxyz", "el": "αβγδεο", "zh": "森林木火水"}


def random_text(rng: random.Random, lang: str, num_words: int) -> str:
    return " ".join(random_words(rng, num_words, ALPHABETS[lang]))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    records = [
        (doc_id, random_text(rng, lang, 30), lang)
        for doc_id, lang in enumerate([*ALPHABETS] * 60)
    ]
    records += [(*row, lang) for row in EDGE_CASE_ROWS[:2] for lang in ("aa", None)]
    return spark.createDataFrame(records, "doc_id bigint, text string, lang string")


@pytest.fixture(scope="module")
def model(labelled) -> LanguageModel:
    return fit_language_model(labelled)


def test_classifies_unseen_and_long_documents_using_full_text(spark, model):
    rng = random.Random(2)
    lang_by_text = {
        random_text(rng, lang, 8).upper(): lang for lang in [*ALPHABETS] * 20
    }
    lang_by_text[
        random_text(rng, "aa", 300) + " " + random_text(rng, "el", 300_000)
    ] = "el"
    predictions_df = identify_languages(
        documents(spark, enumerate(lang_by_text)), model
    )
    assert dict(rows(predictions_df, "text", "language")) == lang_by_text


def test_rejects_texts_without_letters_or_known_language(spark, model):
    records = [
        (1, "abcd abba"),
        (2, "12 + 34 😀"),
        (3, "שלום"),
        *EDGE_CASE_ROWS[:4],
        (None, "森林"),
    ]
    docs_df = documents(spark, records)
    undetermined_df = identify_languages(docs_df, model).filter(
        "language = 'und' AND language_score = 0"
    )
    assert rows(undetermined_df, "doc_id") == [(2,), (9001,), (9002,), (9003,), (9004,)]
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns and rows(filtered_df, "doc_id") == [
        (None,),
        (1,),
    ]
    assert_extra_columns_survive(
        identify_languages(documents(spark, EDGE_CASE_ROWS), model)
    )


def test_idf_uses_all_documents_and_l1_penalty_prunes_features(labelled, model):
    sparse_model = fit_language_model(
        labelled, SampleLimit(rows=40), FtrlParams(l1=0.3)
    )
    assert np.array_equal(sparse_model.idf, model.idf)
    assert 0 < len(sparse_model.features) < len(model.features) / 2


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(20_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert language._fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_model_trained_without_labels_predicts_undetermined(labelled):
    empty_model = fit_language_model(labelled.filter("lang IS NULL"))
    assert set(rows(identify_languages(labelled, empty_model), "language")) == {
        ("und",)
    }
    assert filter_by_language_score(labelled, empty_model).count() == 240


def test_classifies_held_out_documents_without_label_leakage(spark, corpus, tmp_path):
    docs_df = read_table(spark, corpus, "documents")
    masked_label_expr = "IF(crc32(string(doc_id)) % 4 = 2, 'leaked', lang) AS lang"
    docs_df.selectExpr("doc_id", "text", masked_label_expr).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = (
        document_languages(spark, str(tmp_path)).join(docs_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert "leaked" not in {row.lang_pred for row in predictions}
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        > 0.98
    )
