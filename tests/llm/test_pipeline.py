"""Test the corpus pipeline end to end on synthetic documents with a test case for each stage."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from smeltery.llm.queries import VOCABULARY, read_table
from tests.llm.support import (
    HELPER_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    assert_extra_columns_survive,
    random_words,
)
from tests.support import rows


def write_corpus(spark, corpus_dir, records: list[tuple], items: list[tuple]) -> str:
    spark.createDataFrame(records, "doc_id bigint, text string").selectExpr(
        "*",
        "IF(doc_id % 7 = 0, NULL, 'en') AS lang",
        "string(NULL) AS source",
        "bigint(length(text)) AS n_chars",
        *(f"'mine' AS `{name}`" for name in HELPER_COLUMN_NAMES),
    ).write.parquet(str(corpus_dir / "documents.parquet"))
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    benchmark_df.write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_each_stage_receives_previous_stage_output(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    clean_texts = {doc_id: " ".join(random_words(rng, 60)) for doc_id in range(20)}
    footer, question = (" ".join(random_words(rng, 40)) for _ in range(2))
    records = [(doc_id, f"{text}\n{footer}") for doc_id, text in clean_texts.items()]
    # The near-duplicate only meets the similarity threshold after the original's footer is removed.
    doc_id_by_case = {"no letter": 100, "near copy": 101, "contaminated": 102}
    records += [
        (100, "1 2 3"),
        (101, clean_texts[0] + " extra"),
        (102, f"Quiz: {question}"),
        records[1],
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, records + EDGE_CASE_ROWS[:4], [(1, question)]
    )
    expected_dtypes = read_table(spark, corpus_dir, "documents").dtypes
    cases_per_stage = []

    def spy_on(stage):
        def wrapper(session, docs_df, sf_dir):
            assert (
                docs_df.dtypes == expected_dtypes
                and docs_df.filter("n_chars != length(text)").isEmpty()
            )
            assert_extra_columns_survive(docs_df)
            doc_ids = {doc_id for (doc_id,) in rows(docs_df, "doc_id")}
            cases_per_stage.append(
                [case for case, doc_id in doc_id_by_case.items() if doc_id in doc_ids]
            )
            return stage(session, docs_df, sf_dir)

        return wrapper

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    chunks = rows(corpus_pipeline.run(spark, corpus_dir), "doc_id", "ids")
    assert cases_per_stage == [
        [*doc_id_by_case],
        [*doc_id_by_case][1:],
        [*doc_id_by_case][1:],
        ["contaminated"],
        [],
    ]
    tokenizer = Tokenizer.from_str(VOCABULARY.read())
    assert [
        (doc_id, np.frombuffer(token_ids, "<u4").tolist())
        for doc_id, token_ids in chunks
    ] == [
        (doc_id, [*tokenizer.encode(text).ids, 1])
        for doc_id, text in clean_texts.items()
    ]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
