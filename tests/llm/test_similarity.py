"""Test near-duplicate components against brute-force pairwise Jaccard similarity."""

import random
import re
from itertools import combinations

import pytest

from smeltery.llm import similarity
from smeltery.llm.queries import near_duplicate_components
from smeltery.llm.similarity import (
    drop_near_duplicates,
    group_near_duplicates,
    similar_pairs,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_extra_columns_survive,
    documents,
    random_words,
    read_corpus_texts,
)
from tests.support import assert_same_rows, rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def brute_force(
    records: list[tuple], length: int = 5, threshold_percent: int = 80
) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        return {
            " ".join(words[i : i + length])
            for i in range(max(len(words) - length, 0) + 1)
        }

    shingle_sets = [get_shingles(text) - {""} for _, text in records]
    components = [{i} for i in range(len(records))]
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    return [
        (
            id,
            len(shingles),
            min({records[member][0] for member in component} - {None}, default=None),
        )
        for (id, _), shingles, component in zip(
            records, shingle_sets, components, strict=True
        )
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_words(rng, 1)
    return words


def test_components_match_brute_force_on_sample_corpus(spark, corpus):
    actual = near_duplicate_components(spark, corpus).collect()
    assert_same_rows(actual, brute_force(read_corpus_texts(corpus)))


def test_near_threshold_variants_and_edge_cases_match_brute_force(spark):
    rng, texts = random.Random(1), []
    for size in (3, 12, 40, 60, 90, 130, 50_000):
        variants = [random_words(rng, size)]
        for _ in range(2 if size > 1000 else 50):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randint(0, 3))
            )
        texts += map(" ".join, variants)
    # A Jaccard similarity of 4/5 is exactly at the threshold and matches; 3/4 does not.
    texts += [
        "a b c d e f g h",
        "A B C D E\tF G H\nI",
        "j k l m n o p",
        "j k l m n o p q",
    ]
    texts += ["É", "é"]
    rng.shuffle(texts)
    records = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, "a b c d e f g h"),
        (9010, ""),
        (9011, None),
    ]
    actual = rows(group_near_duplicates(documents(spark, records)), *RESULT_COLUMNS)
    assert_same_rows(actual, brute_force(records))


@pytest.mark.parametrize(
    "length, percent, words", [(1, 80, "abcdefghijklmnop"), (2, 60, "abcdef")]
)
def test_dense_sets_in_many_blocks(
    spark, monkeypatch, without_broadcasts, length, percent, words
):
    monkeypatch.setattr(similarity, "_BLOCK_GROUPS", 7)
    rng = random.Random(length)
    records = [
        (id, " ".join(rng.choices(words, k=rng.randint(1, 14)))) for id in range(300)
    ]
    actual = rows(
        group_near_duplicates(documents(spark, records), length, percent),
        *RESULT_COLUMNS,
    )
    assert_same_rows(actual, brute_force(records, length, percent))


def test_each_similar_pair_of_distinct_texts_is_returned_once(spark):
    rng = random.Random(4)
    texts = [
        " ".join(rng.choices("abcdefghij", k=rng.randint(1, 12))) for _ in range(150)
    ] * 2
    result = similar_pairs(documents(spark, enumerate(texts)), words=1)
    shingle_sets = {texts.index(text): set(text.split()) for text in texts}
    scored_pairs = (
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
    )
    assert_same_rows(
        result.pairs.collect(), [pair for pair in scored_pairs if pair[2] >= 0.8]
    )
    representatives = rows(result.membership, "doc_id", "representative_id")
    assert representatives == list(enumerate(map(texts.index, texts)))


def test_large_cluster_needs_about_one_comparison_per_document(spark, monkeypatch):
    rng = random.Random(2)
    original_verify = similarity._verify
    pair_counts = []
    base_words = random_words(rng, 200)

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(similarity, "_verify", count_and_verify)
    docs = documents(
        spark,
        [(id, " ".join(apply_random_edits(rng, base_words, 2))) for id in range(3000)],
    )
    assert set(rows(group_near_duplicates(docs), "component_id")) == {(0,)}
    assert sum(pair_counts) < 2 * 3000


def test_deduplication_keeps_one_document_per_component(spark):
    words = random_words(random.Random(3), 100)
    text = " ".join(words)
    longer_text = " ".join([*words, "more"])
    records = [
        (5, text),
        (2, longer_text),
        (2, longer_text),
        (None, text),
        (7, "other"),
        (8, ""),
        (9, ""),
    ]
    docs = documents(spark, records)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "text") == [
        (2, longer_text),
        (7, "other"),
        (8, ""),
        (9, ""),
    ]
    assert_extra_columns_survive(deduplicated)
