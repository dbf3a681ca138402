"""Test benchmark contamination detection against a brute-force n-gram search."""

import random
import re
from collections import defaultdict

import pytest

from smeltery.llm import contamination
from smeltery.llm.contamination import drop_contaminated, find_contamination
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_extra_columns_survive,
    documents,
    random_words,
)
from tests.support import assert_same_rows, rows

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force(
    records: list[tuple], items: list[tuple], ngram_size: int
) -> list[tuple]:
    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for start in range(max(len(words) - ngram_size, 0) + 1):
                item_ids_by_ngram[words[start : start + ngram_size]].add(item_id)
    result = []
    for doc_id, text in records:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    matched_positions |= set(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]]
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        result.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_ids - {None}),
                is_contaminated,
            )
        )
    return result


@pytest.mark.parametrize("size, sieve_power", [(13, 28), (6, 6), (3, 28)])
@pytest.mark.usefixtures("without_broadcasts")
def test_detects_overlap_of_any_length_and_position(
    spark, monkeypatch, size, sieve_power
):
    # A 64-bit prefilter saturates, which simulates a very large benchmark.
    monkeypatch.setattr(contamination, "_LARGEST_SIEVE_POWER", sieve_power)
    rng = random.Random(size)
    vocabulary = [*random_words(rng, 25), "é", "É", "森", "42", "a\u00a0b"]
    passages = [
        rng.choices(vocabulary, k=count)
        for count in (1, 2, 3, 4, 5, 12, 13, 14, 40, 40)
    ]
    items = [
        (item_id, " ".join(words))
        for item_id, words in enumerate([*passages, ["again"] * 20])
    ]
    items += [
        items[8],
        (50, items[9][1]),
        (None, "row that comes"),
        (51, None),
        (52, "?!"),
    ]
    records = [(-1, "again " * 60_000), (-2, "again " * 12), *EDGE_CASE_ROWS]
    for doc_id in range(150):
        excerpt = rng.choice(passages)[rng.choice([0, 0, 1, 20]) :][
            : rng.choice([12, 13, 99])
        ]
        words = random_words(rng, rng.choice([0, 5, 300])) + excerpt
        words += rng.choices(vocabulary, k=rng.choice([0, 9]))
        records.append((doc_id, rng.choice([" ", ",\n", "_"]).join(words).capitalize()))
    result_df = find_contamination(
        documents(spark, records), spark.createDataFrame(items, ITEMS_SCHEMA), size
    )
    columns = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert_same_rows(rows(result_df, *columns), brute_force(records, items, size))


def test_contamination_threshold_is_five_percent_of_words(spark):
    benchmark_df = spark.createDataFrame([(1, "Two words")], ITEMS_SCHEMA)
    docs_df = documents(
        spark, [(n, "x " * (n - 2) + "two WORDS") for n in (40, 41)] + [(0, None)]
    )
    assert rows(
        find_contamination(docs_df, benchmark_df), "doc_id", "spans", "contaminated"
    ) == [
        (0, [], False),
        (40, [(38, 40)], True),
        (41, [(39, 41)], False),
    ]
    filtered_df = drop_contaminated(docs_df, benchmark_df)
    assert rows(filtered_df, "doc_id") == [(0,), (41,)]
    assert_extra_columns_survive(filtered_df)
    assert rows(drop_contaminated(docs_df, benchmark_df.limit(0))) == rows(docs_df)
