"""Test that tokenized documents round-trip losslessly through sequence packing."""

import random
import zlib
from collections import Counter, defaultdict
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from smeltery.llm import batches, packing
from smeltery.llm.packing import (
    Vocabulary,
    assemble_sequences,
    tokenize_and_chunk,
    first_fit,
    pack,
)
from smeltery.llm.queries import VOCABULARY, packed_pieces
from tests.llm.support import EDGE_CASE_ROWS, documents, random_words, read_corpus_texts
from tests.support import rows


def encode_texts(vocabulary: Vocabulary, texts: list[str | None]) -> list[list[int]]:
    texts = [text or "" for text in texts]
    encodings = Tokenizer.from_str(vocabulary.read()).encode_batch(
        texts, add_special_tokens=False
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


@settings(database=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_tournament_tree_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(
            index for index, load in enumerate(bin_loads) if load + length <= 20
        )
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 20), strict=True)) == expected


@pytest.mark.parametrize(
    "vocabulary", [VOCABULARY, Vocabulary("byte_bpe_50k.json", 50256)]
)
def test_tokens_round_trip_through_packed_sequences(spark, monkeypatch, vocabulary):
    monkeypatch.setattr(packing, "_REMEMBERED_BYTES", 3000)
    monkeypatch.setattr(batches, "SLICE_ROWS", 3)
    rng = random.Random(1)
    fragments = ["<|endoftext|>", "it's", " 's", "\u0301", " ", "\n", "\u2003", "\x1c"]
    fragments += ["12", "Σ", "?!", "a"]
    records = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 60))))
        for doc_id in range(200)
    ]
    records += [
        (500, " ".join(random_words(rng, 20_000))),
        (501, "a " * 63),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, records)
    chunks_df = tokenize_and_chunk(docs_df, vocabulary, 64).selectExpr(
        "*", "1 AS group"
    )
    packed_df = pack(chunks_df, docs_df, 64, group_size=50)
    assert "group" in packed_df.columns

    actual_chunks = Counter()
    for sequence in assemble_sequences(packed_df, 64, pad_id=7).collect():
        token_ids, end = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for offset, length, doc_id, start in sequence.pieces:
            assert offset == end
            end += length
            actual_chunks[doc_id, start, tuple(token_ids[offset:end])] += 1
        assert end == sequence.tokens <= 64
        assert token_ids[end:] == [7] * (0 if end.bit_count() == 1 else 64 - end)
    encoded_records = zip(
        records, encode_texts(vocabulary, [text for _, text in records]), strict=True
    )
    assert actual_chunks == Counter(
        (doc_id, start, tuple(token_ids[start : start + 64]))
        for (doc_id, _), token_ids in encoded_records
        for start in range(0, len(token_ids), 64)
    )


def test_plain_word_encoder_matches_full_tokenizer():
    words = pa.array(
        random_words(random.Random(2), 20_000, ascii_letters + ".,;:!?'7é")
    )
    tokenizer = Tokenizer.from_str(VOCABULARY.read())
    encoder = packing._PlainWordEncoder(tokenizer)
    plain_words = words.filter(encoder.among(words)).cast(pa.large_string())
    assert 5_000 < len(plain_words) < 15_000
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(plain_words)["ids"].to_pylist()
    ]
    assert actual == [
        ids[:-1] for ids in encode_texts(VOCABULARY, plain_words.to_pylist())
    ]


def test_plain_word_encoder_is_disabled_for_unsupported_tokenizers():
    cased_tokenizer, extended_tokenizer = (
        Tokenizer.from_str(VOCABULARY.read()) for _ in range(2)
    )
    cased_tokenizer.normalizer = None
    extended_tokenizer.add_tokens(["zorblat"])
    for tokenizer in (cased_tokenizer, extended_tokenizer):
        assert not packing._PlainWordEncoder(tokenizer).among(pa.array(["word"])).any()


def test_packs_sample_corpus_losslessly_with_high_utilization(spark, corpus):
    doc_ids, texts = zip(*read_corpus_texts(corpus), strict=True)
    expected = dict(zip(doc_ids, encode_texts(VOCABULARY, texts), strict=True))
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in packed_pieces(spark, corpus).orderBy("doc_id", "start").collect():
        token_ids = expected[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            doc_lengths[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(token_ids[chunk.start :][: chunk.length], "<u4")
        )
        doc_lengths[chunk.doc_id] += chunk.length
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.99 * 2048 * len(sequence_lengths)


def test_packing_depends_on_seed_but_not_partitioning(spark):
    chunks_df = spark.range(300).selectExpr(
        "id AS doc_id", "0L AS start", "1 + id % 5 AS length"
    )

    def pack_chunks(num_partitions: int, seed: int) -> list[tuple]:
        return rows(pack(chunks_df.repartition(num_partitions), chunks_df, 8, 40, seed))

    assert pack_chunks(1, seed=0) == pack_chunks(7, seed=0) != pack_chunks(7, seed=1)


def test_distributes_skewed_doc_id_across_groups(spark):
    chunks_df = spark.range(0, 800, numPartitions=8).selectExpr(
        "1 doc_id", "0 start", "1 length"
    )
    chunk_counts_df = (
        pack(chunks_df, chunks_df, group_size=10).groupBy("sequence_id").count()
    )
    assert rows(chunk_counts_df, "count")[-1][0] <= 200


def test_rejects_invalid_settings(spark):
    invalid_vocabulary = Vocabulary("byte_bpe_50k.json", 50256, drops_white_space=True)
    with pytest.raises(PythonException, match="does not drop white space"):
        tokenize_and_chunk(
            documents(spark, [(1, "text")]), invalid_vocabulary
        ).collect()
    with pytest.raises(ValueError, match="exceeds the capacity"):
        first_fit([9], 8)
