"""Test PII detection against a Python regex reference, and disclosure risk on worked examples.

All names, addresses and numbers in this module are synthetic.
"""

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest

from smeltery.llm.privacy import PII_PATTERNS, DisclosurePolicy, PiiPattern, sanitize
from smeltery.llm.queries import personal_data_spans
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_survive,
    documents,
    read_corpus_texts,
)
from tests.support import assert_same_rows, rows


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


ENTITY_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_entity_spans(text: str | None) -> list[tuple]:
    spans = (
        (entity_type, *match.span())
        for entity_type, (pattern, is_valid) in ENTITY_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_reference_on_sample_corpus(spark, corpus):
    def summarize_spans(text: str) -> tuple:
        spans = find_entity_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == entity_type for span in spans)
            for entity_type in ENTITY_RULES
        )
        return (*counts, hashlib.sha256(serialized.encode()).hexdigest())

    actual = personal_data_spans(spark, corpus).drop("spans", "sanitized_sha256")
    assert_same_rows(
        actual.collect(),
        [(id, *summarize_spans(text)) for id, text in read_corpus_texts(corpus)],
    )


def test_detects_adjacent_and_overlapping_entities(
    spark, without_broadcasts, either_ansi_mode
):
    rng = random.Random(1)
    parts = [
        "a@b.cc",
        "x_y@z-z.example.org",
        "10.0.0.255",
        "1.2.3.256",
        "0000000000001.2.3.4",
    ]
    parts += [
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (555) 010-0199",
        "+30569309025904",
    ]
    parts += [" ", " ", " ", ".", "-", "+", "@", "_", "7", "😀", "é", "\n", "٣"]
    records = [
        (id, "".join(rng.choices(parts, k=rng.randint(1, 12)))) for id in range(600)
    ]
    records += (
        EDGE_CASE_ROWS + records[:20] + [(None, records[0][1]), (1, "other a@b.cc")]
    )
    sanitized = sanitize(
        documents(spark, records), policy=DisclosurePolicy(threshold=2)
    )
    expected = [(id, text, find_entity_spans(text)) for id, text in records]
    actual = [
        (row.doc_id, row.text, list(map(tuple, row.spans)))
        for row in sanitized.collect()
    ]
    assert_same_rows(actual, expected)


def test_hints_match_shortest_entities_but_not_ordinary_numbers(spark):
    shortest_entities = {
        "a@b.c": "EMAIL",
        "1.2.3.4": "IP",
        "0-" * 13 + "0": "CARD",
        "+1(555)010019": "PHONE",
    }
    sanitized = sanitize(documents(spark, enumerate(shortest_entities)))
    assert rows(sanitized, "text", "btrim(sanitized, '[]')") == sorted(
        shortest_entities.items()
    )
    non_pii_text = (
        "On 24.12.2024 at 10:30, release 3.5.1 cost 1 299.00 (2025-01-31: 12 + 7 more)."
    )
    assert not any(
        re.search(pattern.hint, non_pii_text) for pattern in PII_PATTERNS.values()
    )


def test_masks_entities_and_preserves_other_text(spark):
    expected_by_text = {
        None: None,
        "": "",
        "\ufeff😀 a@b.cc\ufeff é 10.0.0.1.": "\ufeff😀 [EMAIL]\ufeff é [IP].",
        "at 10.0.0.1@b.cc now": "at [EMAIL] now",
        "x" * 300_000
        + " "
        + "1" * 300_000
        + " @": "x" * 300_000
        + " "
        + "1" * 300_000
        + " @",
        "a@" + "b." * 50_000 + "c": "[EMAIL]",
        "é a@b.cc " * 30_000: "é [EMAIL] " * 30_000,
    }
    sanitized = sanitize(documents(spark, enumerate(expected_by_text)))
    assert dict(rows(sanitized, "text", "sanitized")) == expected_by_text
    assert_extra_columns_survive(sanitized)


@pytest.mark.parametrize("suspects", ["broadcast", "sifted"])
def test_revealing_terms_are_sanitized_in_all_documents(spark, request, suspects):
    if suspects == "sifted":
        request.getfixturevalue("without_broadcasts")
    # "Zorblat" and "quillon" occur in 8 and 9 documents, 8 of which contain the address. With
    # p(address) = 8 / 400, they disclose 100% and 97% of its information content.
    # "writes" occurs in 48 documents and discloses 54%.
    texts = [f"Zorblat quillon writes z@b.cc note{id}" for id in range(8)] + [
        "the Quillon case"
    ]
    texts += [f"quiet one{id} writes p{id}@b.cc" for id in range(40)]
    # Duplicates of a single text are not evidence of disclosure, regardless of their count.
    texts += ["twin t@b.cc"] * 30
    texts += [f"plain text {id}" for id in range(400 - len(texts))]
    sanitized = sanitize(documents(spark, enumerate(texts)))
    results = dict(rows(sanitized, "text", "sanitized"))
    assert results[texts[0]] == "[REMOVED] qui* writes [EMAIL] note0"
    assert results["the Quillon case"] == "the qui* case"
    assert results[texts[9]] == "quiet one0 writes [EMAIL]"
    assert results["twin t@b.cc"] == "twin [EMAIL]"
    assert rows(sanitized.filter("doc_id = 8"), "spans") == [([("term", 4, 11)],)]
    assert sanitized.filter("text LIKE 'plain%' AND size(spans) > 0").isEmpty()


def test_revealing_terms_are_detected_at_any_distance_from_entity(spark):
    filler = "and so on " * 200
    texts = [f"Zorblat {filler} note{id} z@b.cc" for id in range(4)]
    texts += [f"Quillon, room 1{id}, and so on 4111 1111 1111 1111" for id in range(4)]
    texts += [f"room and so on plain{id}" for id in range(92)]
    results = dict(
        rows(sanitize(documents(spark, enumerate(texts))), "doc_id", "sanitized")
    )
    assert (results[0], results[4]) == (
        f"[REMOVED] {filler} note0 [EMAIL]",
        "[REMOVED], room 10, and so on [CARD]",
    )


@pytest.mark.parametrize("joins", ["broadcast", "shuffled"])
def test_stem_frequency_counts_each_document_once(spark, request, joins):
    if joins == "shuffled":
        request.getfixturevalue("without_broadcasts")
    # With p(address) = 20 / 400, a stem in 23 documents discloses 95.3% of the address's
    # information content; a stem in 24 documents discloses 93.9%.
    texts = [f"Zorblat Quillon z@b.cc note{id}" for id in range(20)]
    texts += ["a QUIET day"] * 4 + ["zorro Zorro zorilla"] * 3
    records = (
        list(enumerate(texts)) + [(26, texts[26])] * 5 + [(None, None), (None, "")]
    )
    records += [(id, f"plain text {id}") for id in range(len(records), 400)]
    results = dict(rows(sanitize(documents(spark, records)), "text", "sanitized"))
    assert results[texts[0]] == "[REMOVED] qui* [EMAIL] note0"
    assert all(results[text] == text for _, text in records[20:])


def find_revealing_terms(records: list[tuple], policy: DisclosurePolicy) -> set[str]:
    """Find revealing terms by checking every term-entity pair without pruning."""
    docs_by_entity = defaultdict(set)
    docs_by_term = defaultdict(set)
    for id, text in records:
        for entity_type, start, end in find_entity_spans(text):
            docs_by_entity[entity_type, text[start:end]].add((id, text))
        for term in re.findall("[a-z0-9]+", text.lower()):
            docs_by_term[term].add((id, text))

    def reveals(term_docs: set, entity_docs: set) -> bool:
        if len({text for _, text in term_docs & entity_docs}) < policy.min_texts:
            return False
        information_content = math.log(len(records) / len(entity_docs))
        pmi = (
            math.log(len(term_docs & entity_docs) / len(term_docs))
            + information_content
        )
        return information_content > 0 and pmi >= policy.threshold * information_content

    return {
        term
        for term in docs_by_term
        if any(reveals(docs_by_term[term], docs) for docs in docs_by_entity.values())
    }


def test_candidate_pruning_keeps_all_revealing_terms(spark, without_broadcasts):
    rng, policy = random.Random(2), DisclosurePolicy()
    records = []
    for id in range(300):
        person = rng.randrange(40)
        word_probs = {
            f"p{person}@b.cc": 0.8,
            f"Name{person}": 0.7,
            f"team{person // 2}": 0.4,
        }
        word_probs |= {f"NAME{person}": 0.2, f"q{person}@b.cc or 10.0.0.{person}": 0.4}
        words = [word for word, prob in word_probs.items() if rng.random() < prob]
        words += [f"word{rng.randrange(3000)}" for _ in range(60)]
        records.append(
            (id if id % 9 else None, " ".join(rng.sample(words, len(words))))
        )
    records += records[:20] + [(1000 + id, records[id][1]) for id in range(30)]
    revealing_terms = find_revealing_terms(records, policy)
    assert 0 < sum(term.startswith("name") for term in revealing_terms) < 40

    def get_expected_spans(text: str) -> list[tuple]:
        spans = find_entity_spans(text)
        for match in re.finditer("[a-z0-9]+", text.lower()):
            if match[0] in revealing_terms and not any(
                s <= match.start() < e for _, s, e in spans
            ):
                spans.append(("term", *match.span()))
        return sorted(spans, key=lambda span: span[1])

    sanitized = sanitize(documents(spark, records))
    actual = [
        (row.doc_id, row.text, list(map(tuple, row.spans)))
        for row in sanitized.collect()
    ]
    assert_same_rows(
        actual, [(id, text, get_expected_spans(text)) for id, text in records]
    )


def test_supports_custom_pii_patterns(spark):
    docs = documents(spark, [(1, "Ask Ada Example."), (2, "a@b.cc")])
    sanitized = sanitize(docs, {"name": PiiPattern("Ada Example")})
    assert rows(sanitized, "sanitized") == [("Ask [NAME].",), ("a@b.cc",)]
