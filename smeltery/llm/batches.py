"""Vectorized text processing on Arrow batches, in slices of a few megabytes of whole texts."""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import StructType

# Word separators: ASCII whitespace, or every non-alphanumeric ASCII character.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Intermediate arrays are many times larger than the input text, so process batches in slices.
SLICE_BYTES = 2 << 20
SLICE_ROWS = 2048

# Spark holds several off-heap copies of a batch for every running task.
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * SLICE_BYTES

# An odd 64-bit constant with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_VALID_UTF8_TEXT = "make_valid_utf8(coalesce(text, ''))"


def map_texts(
    docs: DataFrame, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to ``text`` as a scalar Arrow UDF. Nulls are passed as empty strings."""
    _limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in _iter_slices(texts)]
        )

    return text_udf(expr(_VALID_UTF8_TEXT))


def explode_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Iterable[tuple[np.ndarray, dict]]],
    added_schema: str,
) -> DataFrame:
    """Explode each row into zero or more, replacing ``text`` with the ``added_schema`` columns.

    ``func`` yields the source text index of each output row, together with the new columns. The
    other columns of ``docs`` are repeated. Null texts are passed as empty strings.
    """
    _limit_arrow_batch_size(docs.sparkSession)
    passthrough_schema = docs.drop("text").schema

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _iter_slices(batch["text"]):
                for source_idx, new_columns in func(batch["text"][row_slice]):
                    passthrough = {
                        name: batch[name][row_slice].take(source_idx)
                        for name in passthrough_schema.names
                    }
                    yield pa.record_batch(passthrough | new_columns)

    schema = StructType(
        passthrough_schema.fields + StructType.fromDDL(added_schema).fields
    )
    return docs.withColumn("text", expr(_VALID_UTF8_TEXT)).mapInArrow(
        explode_batches, schema
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the caller has already configured it.

    The setting must stay on the session because Spark reads it at execution time.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(_BATCH_BYTES))


def _iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices, ending each with the text that reaches the byte or row limit."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES))
        stop = min(byte_limit_stop, start + SLICE_ROWS, len(texts))
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), np.result_type(values, np.int64))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment of rows."""
    data = np.ascontiguousarray(values)
    row_bytes = data.itemsize * math.prod(data.shape[1:])
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(row_bytes)),
        pa.py_buffer(data.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_byte_buffer(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def hash_texts(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each text that is deterministic across tasks."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: the vocabulary, each word's index in it and each text's offset."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hash of the ``length``-word shingle starting at each word, and a mask
        of the complete shingles. Near the end of a text, only the remaining words are hashed.
        """
        word_hashes = hash_texts(self.distinct)[self.indices]
        remaining = np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(word_hashes)
        )
        shingle_hashes = word_hashes.copy()
        for shift in range(1, length):
            extended_hashes = (
                shingle_hashes[:-shift] * _HASH_MULTIPLIER + word_hashes[shift:]
            )
            np.copyto(
                shingle_hashes[:-shift],
                extended_hashes,
                where=remaining[:-shift] > shift,
            )
        return shingle_hashes.view(np.int64), remaining >= length


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Tokenize texts on the given ASCII separators, omitting empty tokens."""
    data, text_offsets = to_byte_buffer(texts)
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    buffers = pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(
        data.translate(None, separators)
    )
    words = pa.LargeStringArray.from_buffers(len(starts), *buffers).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )
