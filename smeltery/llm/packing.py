"""Pack tokenized documents into training sequences using first-fit decreasing bin packing."""

import math
import os
import re
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from smeltery.functions.sql import named_columns
from smeltery.llm.batches import (
    WHITESPACE,
    to_binary_array,
    to_byte_buffer,
    explode_texts,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    split_words,
)
from smeltery.operators.frames import unique_column_name

# Token ids are stored as contiguous little-endian unsigned 32-bit integers.
_TOKEN_ID_DTYPE = np.dtype("<u4")

# Size limit of each worker's word-to-token-ids cache. Entries are never evicted.
_REMEMBERED_BYTES = 24 << 20
_WORDS_PER_CALL = 2_000
_WORD_IDS_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.binary()})

# A plain word consists of ASCII letters followed by at most one of these punctuation marks.
_PUNCTUATION_PATTERN = "[.,;:!?]"
_PLAIN_WORD_PATTERN = f"^[A-Za-z]+{_PUNCTUATION_PATTERN}?$"


class Vocabulary(NamedTuple):
    """A ``tokenizers`` definition file and its end-of-document token id.

    A relative ``file`` is resolved against ``folder``, which defaults to ``TOKENIZER_DIR``. Set
    ``drops_white_space`` if the tokenizer splits on whitespace and emits no tokens for it. Each
    distinct word is then encoded once, which produces the same ids many times faster.
    """

    file: str
    end_id: int
    drops_white_space: bool = False
    folder: str | None = None

    def read(self) -> str:
        """Return the contents of the tokenizer file."""
        folder = self.folder or os.environ.get("TOKENIZER_DIR", "")
        return Path(folder, self.file).read_text("utf-8")


class _PlainWordEncoder:
    """Fast path for plain words that bypasses the tokenizer's normalizer and pre-tokenizer.

    Those steps cost more than the model itself. Requires a tokenizer that lowercases, splits off
    punctuation and uses an end-of-word suffix. For any other tokenizer, no word is eligible.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = WhitespaceSplit()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocab = tokenizer.get_vocab()
        self._ends = np.zeros(max(vocab.values()) + 1, bool)
        self._ends[
            [id for token, id in vocab.items() if suffix and token.endswith(suffix)]
        ] = True
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array(
            "I ask: Why? QUICK, brownishFox; jumps! so.".split(), pa.large_string()
        )
        self._suits = (
            bool(suffix)
            and not any(
                re.fullmatch(f"{_PLAIN_WORD_PATTERN}|{_PUNCTUATION_PATTERN}", token)
                for token in added_tokens
            )
            and self.encode(probe) == _encode_words(tokenizer, probe)
        )

    def among(self, words: pa.Array) -> np.ndarray:
        """Return a boolean mask of the words that :meth:`encode` supports."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        return is_plain.to_numpy(zero_copy_only=False) & self._suits

    def encode(self, words: pa.Array) -> pa.RecordBatch:
        """Return a record batch of the plain words and their token ids."""
        normalized = re.sub(
            f"(?={_PUNCTUATION_PATTERN})",
            " ",
            " ".join(words.to_numpy(zero_copy_only=False)).lower(),
        )
        ids = np.array(
            self._bare.encode_batch_fast([normalized])[0].ids, _TOKEN_ID_DTYPE
        )
        part_counts = 2 - pc.ascii_is_alpha(words).to_numpy(zero_copy_only=False)
        offsets = np.append(0, np.flatnonzero(self._ends[ids]) + 1)[
            lengths_to_offsets(part_counts)
        ]
        return pa.record_batch([words, to_binary_array(ids, offsets)], _WORD_IDS_SCHEMA)


class _Encoder:
    """Tokenizes texts on a worker, with truncation and padding disabled."""

    def __init__(self, definition: str, by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._by_word = by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._plain = _PlainWordEncoder(self._tokenizer)
        self._known = pa.RecordBatch.from_pylist([], _WORD_IDS_SCHEMA)
        probe = " It's 12\tsmall  words,\r\nin 2 lines. "
        per_word_ids = b"".join(
            _encode_whole(self._tokenizer, word) for word in probe.split()
        )
        if by_word and per_word_ids != _encode_whole(self._tokenizer, probe):
            raise ValueError("the tokenizer does not drop white space")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self._by_word:
            data, offsets, cache = _encode_by_word(
                self._tokenizer, self._plain, texts, self._known
            )
            if cache.nbytes <= _REMEMBERED_BYTES:
                self._known = cache
        else:
            encoded = [
                _encode_whole(self._tokenizer, text) for text in texts.to_pylist()
            ]
            data, offsets = to_byte_buffer(pa.array(encoded, pa.large_binary()))
        return np.frombuffer(data, _TOKEN_ID_DTYPE), offsets // _TOKEN_ID_DTYPE.itemsize


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048
) -> DataFrame:
    """Tokenize each full text, append the end id, and chunk it only if it exceeds ``capacity``.

    Returns one row per piece: ``doc_id``, the piece's ``start`` and ``length`` within the
    document's ``doc_tokens``, and its ``ids`` as little-endian 32-bit integers. A null or empty
    text yields only the end id. Rows of ``docs`` are not deduplicated. Other columns are ignored,
    and empty input produces an empty result.
    """
    # Workers reuse broadcast values across tasks, so the encoder and its word cache persist too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": vocabulary.read()}
    )

    def chunk_batch(texts: pa.Array) -> Iterator[tuple[np.ndarray, dict]]:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = _Encoder(
                state["definition"], vocabulary.drops_white_space
            )
        ids, offsets = state["encoder"].encode(texts)
        ids = np.insert(ids, offsets[1:], vocabulary.end_id)
        token_counts = np.diff(offsets) + 1
        piece_offsets = lengths_to_offsets(-(-token_counts // capacity))
        doc_index = segment_ids(piece_offsets)
        start = segment_positions(piece_offsets) * capacity
        length = np.minimum(token_counts[doc_index] - start, capacity)
        binary_ids = to_binary_array(ids, lengths_to_offsets(length))
        yield doc_index, {
            "start": start,
            "length": length,
            "doc_tokens": token_counts[doc_index],
            "ids": binary_ids,
        }

    piece_schema = "start bigint, length bigint, doc_tokens bigint, ids binary"
    return explode_texts(docs.select("doc_id", "text"), chunk_batch, piece_schema)


def pack(
    pieces: DataFrame,
    docs: DataFrame,
    capacity: int = 2048,
    group_size: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    The pieces of ``docs`` are hash-partitioned into groups of about ``group_size`` documents, and
    each group is packed independently using first-fit decreasing. Ties are broken by ``doc_id`` and
    ``start``, so the result is deterministic for a given ``seed``. The exception is skewed input:
    if any id has more than ``group_size`` rows, the hash is salted with the input partition id.
    Sequence ids are unique but not consecutive.

    Other columns pass through the single shuffle; drop ``ids`` if only the packing plan is needed.
    """
    id_counts = docs.groupBy("doc_id").count()
    num_docs, max_rows_per_id = id_counts.selectExpr(
        "coalesce(sum(count), 1)", "coalesce(max(count), 1)"
    ).first()
    num_groups = math.ceil(num_docs / group_size)
    hash_expr = f"xxhash64({seed}, doc_id, start, {'spark_partition_id()' if max_rows_per_id > group_size else 0})"
    pieces = pieces.drop("sequence_id", "offset")
    group_col = unique_column_name("group", pieces)

    def pack_group(table: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        table = table.sort_by(sort_keys)
        bins, offsets = first_fit(table["length"].to_pylist(), capacity)
        sequence_ids = pc.add(table[group_col], pa.array(bins * num_groups))
        table = table.drop_columns(group_col).append_column("sequence_id", sequence_ids)
        return table.append_column("offset", pa.array(offsets))

    placement_schema = StructType.fromDDL("sequence_id bigint, offset bigint")
    bucketed = pieces.withColumn(group_col, expr(f"pmod({hash_expr}, {num_groups})"))
    return bucketed.groupBy(group_col).applyInArrow(
        pack_group, StructType(pieces.schema.fields + placement_schema.fields)
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``tokens`` count, padded ``ids`` and ``pieces``.

    A sequence is padded to ``capacity`` unless its length is a power of two, in which case it can
    be batched without padding.
    """
    sequences = packed.groupBy("sequence_id").agg(
        *named_columns(
            tokens="sum(length)",
            pieces="sort_array(collect_list(struct(offset, length, doc_id, start)))",
            parts="sort_array(collect_list(struct(offset, ids))).ids",
        )
    )
    pad_count = f"IF(bit_count(tokens) = 1, 0, int({capacity} - tokens))"
    padding = f"unhex(repeat('{np.array(pad_id, _TOKEN_ID_DTYPE).tobytes().hex()}', {pad_count}))"
    ids = f"concat(aggregate(parts, X'', (joined, part) -> concat(joined, part)), {padding})"
    return sequences.selectExpr("sequence_id", "tokens", f"{ids} AS ids", "pieces")


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each length, in order, to the first bin it fits in and return the bins and offsets.

    Uses a tournament tree whose leaves store each bin's free space and whose internal nodes store
    the maximum of their children, so each lookup and update takes logarithmic time.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"a piece of {max(lengths)} tokens exceeds the capacity of {capacity}"
        )
    num_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    for index, length in enumerate(lengths):
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins[index], offsets[index] = node - num_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _encode_whole(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, _TOKEN_ID_DTYPE
    ).tobytes()


def _encode_by_word(
    tokenizer: Tokenizer,
    plain_encoder: _PlainWordEncoder,
    texts: pa.Array,
    known: pa.RecordBatch,
) -> tuple[bytes, np.ndarray, pa.RecordBatch]:
    """Return the concatenated token ids, each text's byte offset, and the updated word cache."""
    words = split_words(texts, WHITESPACE)
    word_indices = pc.index_in(known["word"], words.distinct).fill_null(-1).to_numpy()
    cache_indices = np.full(len(words.distinct), -1)
    cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(word_indices >= 0)
    misses = np.flatnonzero(cache_indices < 0)
    is_plain = plain_encoder.among(words.distinct.take(misses))
    plain_misses = misses[is_plain]
    other_misses = misses[~is_plain]
    cache_indices[np.append(plain_misses, other_misses)] = len(known) + np.arange(
        len(misses)
    )
    new_batches = (
        encode(words.distinct.take(indices[start : start + _WORDS_PER_CALL]))
        for indices, encode in (
            (plain_misses, plain_encoder.encode),
            (other_misses, partial(_encode_words, tokenizer)),
        )
        for start in range(0, len(indices), _WORDS_PER_CALL)
    )
    known = pa.concat_batches([known, *new_batches])
    data, offsets = to_byte_buffer(known["ids"].take(cache_indices[words.indices]))
    return data, offsets[words.offsets], known


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.RecordBatch:
    encoding = tokenizer.encode(
        words.to_pylist(), is_pretokenized=True, add_special_tokens=False
    )
    offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
    return pa.record_batch(
        [words, to_binary_array(np.array(encoding.ids, _TOKEN_ID_DTYPE), offsets)],
        _WORD_IDS_SCHEMA,
    )
