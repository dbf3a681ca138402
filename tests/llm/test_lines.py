"""Test common line removal against an in-memory reference implementation."""

import random
from collections import Counter

from smeltery.llm.lines import drop_common_lines, strip_common_lines
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_extra_columns_survive,
    documents,
)
from tests.support import assert_same_rows, rows


def brute_force(records: list[tuple], min_documents: int) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_frequency = Counter(
        key
        for _, text in set(records)
        for key in set(map(normalize, (text or "").split("\n")))
    )
    result = []
    for doc_id, text in records:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize(line) or doc_frequency[normalize(line)] < min_documents
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def test_drops_common_lines_ignoring_ascii_case_and_padding(spark, without_broadcasts):
    rng = random.Random(1)
    sample_lines = [
        "Menu",
        " MENU\r",
        "\vmenu\f",
        "\u00a0menu",
        "Été",
        "éTé",
        "ÉTé",
        "",
        " ",
    ]
    sample_lines += [f"line {number}" for number in range(60)]
    records = [
        (doc_id, "\n".join(rng.choices(sample_lines, k=rng.randint(1, 8))))
        for doc_id in range(60)
    ]
    records += [
        (99, "\n".join(f"menu\nown {n}" for n in range(100_000))),
        *EDGE_CASE_ROWS * 4,
    ]
    cleaned_df = drop_common_lines(documents(spark, records), min_documents=4)
    actual = rows(cleaned_df, "doc_id", "text", "n_lines", "n_dropped")
    assert_same_rows(actual, brute_force(records, 4))
    assert_extra_columns_survive(cleaned_df)


def test_threshold_counts_documents_not_line_occurrences(spark):
    docs_df = documents(
        spark,
        [(doc_id, "ten\nnine\nnine" if doc_id else "ten") for doc_id in range(10)],
    )
    cleaned_df = strip_common_lines(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert rows(cleaned_df, "text") == [("",)] + [("nine\nnine",)] * 9
    assert rows(strip_common_lines(docs_df, min_length=4)) == rows(docs_df)
    assert drop_common_lines(docs_df.limit(0)).isEmpty()
