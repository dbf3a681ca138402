"""Helpers and small synthetic corpora for testing the text operators."""

import random
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

# Corpus queries, grouped by whether they have a SQL definition.
QUERIES_WITH_SQL = [
    "url_verdicts",
    "nearest_vectors",
    "benchmark_overlap",
    "common_line_removal",
]
QUERIES_WITHOUT_SQL = [
    "document_quality",
    "personal_data_spans",
    "packed_pieces",
    "document_toxicity",
    "near_duplicate_components",
    "document_languages",
]

# Null, empty and blank texts, null and duplicate IDs, duplicate rows, and unusual characters.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f"),
    (9004, "\n\n"),
    (9005, "İstanbul ΟΔΟΣ Straße\u00a0森😀 e\u0301 \x00\x1f\x85\ufeff"),
    (9006, "One id, two texts."),
    (9006, "The other text of that id is a little longer than the first."),
    (9007, "A row that comes twice."),
    (9007, "A row that comes twice."),
    (None, "A text without any id."),
    (None, None),
]

# Column names that the operators use internally.
HELPER_COLUMN_NAMES = (
    "text_hash found FIELDS line lines at place places count size shingles digest group rank label "
    "key salt start end kind value term wide span written words window position first context "
    "_salt _lookup_host"
).split()


def documents(spark, records: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with an extra column per ``HELPER_COLUMN_NAMES`` entry."""
    docs_df = spark.createDataFrame(list(records), "doc_id bigint, text string")
    return docs_df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in HELPER_COLUMN_NAMES)
    )


def assert_extra_columns_survive(df: DataFrame) -> None:
    assert {
        value for row in df.select(*HELPER_COLUMN_NAMES).collect() for value in row
    } == {"mine"}


def read_corpus_texts(corpus_dir: str) -> list[tuple]:
    """Return a (doc_id, text) tuple for each document in a corpus directory."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def random_words(
    rng: random.Random, count: int, alphabet: str = ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]
