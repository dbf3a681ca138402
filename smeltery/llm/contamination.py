"""Benchmark contamination detection in training documents, using a prefix-filtered set join."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from smeltery.functions.sql import let, literal, named_columns
from smeltery.llm.batches import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    to_list_array,
    explode_texts,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    split_words,
)
from smeltery.llm.documents import KEY, ascii_lower, with_doc_key, anti_join_docs
from smeltery.operators.joins import broadcast_if_small, lookup, skewed_lookup
from smeltery.sources.workspace import Workspace, materialize

# Matches a word in ASCII-lowercased text: digits, a-z and any non-ASCII character.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_SHINGLE_WORDS = 4
_PROBES_PER_BATCH = 50_000

# Approximate Bloom filter size per shingle. The total is capped at 2^28 bits (32 MB).
_BLOOM_BITS_PER_SHINGLE = 4096
_LARGEST_SIEVE_POWER = 28


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """Find the word spans in each document that overlap the benchmark, and the items they match.

    ``benchmark`` has ``item_id`` and ``text``. Words are sequences of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. A window is ``window_words`` consecutive words of an
    item, or the whole item if it is shorter. A document word is a hit if it falls within an
    occurrence of any window.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, the ``spans`` of hits (zero-based,
    end exclusive), the sorted ``item_ids``, and ``contaminated``, which is true if at least one
    word and at least ``min_percent`` percent of all words are hits. Null and empty texts have no
    words. Duplicate rows each get a result, duplicate items are listed once, and items with a null
    id produce hits but are not listed. An empty benchmark matches nothing. Other columns are
    ignored, and empty input gives an empty result.

    Each window is treated as a set of shingles ordered by corpus frequency. A match requires all
    of them, so the prefix filter only needs the rarest. That shingle is joined to the document
    shingles, and candidates are filtered by window length and shingle position, then verified word
    by word. Size-capped Bloom filters discard most shingles before the shuffle; a larger benchmark
    only lets more of them through to the join.
    """
    with Workspace(docs.sparkSession, "contamination") as scratch:
        items = scratch.save(_extract_benchmark_windows(benchmark, window_words)).rows
        shingles = scratch.save(_extract_window_shingles(items)).rows
        shingle_lengths = sorted(
            row.words for row in shingles.select("words").distinct().collect()
        )
        prefixes = scratch.save(
            _select_rarest_shingles(
                shingles, _count_shingle_occurrences(docs, shingles, shingle_lengths)
            )
        ).rows
        probes = scratch.save(
            _build_probes(docs, prefixes, shingle_lengths, window_words)
        ).rows
        matches = scratch.save(
            _verify(probes.filter("position IS NOT NULL"), prefixes)
        ).rows
        word_counts = probes.filter("position IS NULL").select(*KEY, "n_words")
        results = lookup(
            _merge_match_spans(matches),
            _collect_matched_items(matches, items),
            list(KEY),
        )
        results = lookup(word_counts, results, list(KEY)).selectExpr(
            *KEY,
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
            f"coalesce(100 * n_hit >= {min_percent} * n_words, false) AS contaminated",
        )
        return materialize(results, "contamination")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, leaving the rest unchanged."""
    results = find_contamination(docs, benchmark, window_words, min_percent)
    return anti_join_docs(
        docs, broadcast_if_small(results.filter("contaminated").select(*KEY))
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), NON_ALPHANUMERIC)


def _extract_benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    words = f"regexp_extract_all({ascii_lower('text')}, {literal(_WORD_PATTERN)}, 0)"
    starts = f"sequence(1, greatest(size(words) - {size} + 1, 1))"
    windows = let(
        "words", words, f"transform({starts}, at -> slice(words, at, {size}))"
    )
    exploded = benchmark.selectExpr("item_id", f"explode({windows}) AS words")
    return exploded.filter("size(words) > 0").selectExpr(
        "item_id", "array_join(words, ' ') AS window", "size(words) AS length"
    )


def _extract_window_shingles(items: DataFrame) -> DataFrame:
    """Return each distinct window's shingles with their ``offset``. A short window yields one."""

    def extract_shingles(texts: pa.Array) -> Iterator[tuple[np.ndarray, dict]]:
        words = _tokenize(texts)
        hashes, is_complete = words.shingles(_SHINGLE_WORDS)
        offset = segment_positions(words.offsets)
        mask = is_complete | (offset == 0)
        yield segment_ids(words.offsets)[mask], {
            "shingle": hashes[mask],
            "offset": offset[mask],
        }

    windows = items.select("window", "length").distinct()
    windows = windows.selectExpr(
        "*", f"least(length, {_SHINGLE_WORDS}) AS words", "window AS text"
    )
    return explode_texts(windows, extract_shingles, "shingle bigint, offset bigint")


def _build_bloom_filter(shingles: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter with one bit per shingle hash range. It has no false negatives."""
    target_bits = (shingles.count() + 1) * _BLOOM_BITS_PER_SHINGLE
    log2_bits = min(target_bits.bit_length(), _LARGEST_SIEVE_POWER)
    bit_indices = shingles.selectExpr(
        f"shiftrightunsigned(shingle, {64 - log2_bits}) AS bit"
    )
    blocks = bit_indices.groupBy(*named_columns(cell="bit DIV 64"))
    blocks = blocks.agg(
        *named_columns(bits="bit_or(shiftleft(1L, int(bit % 64)))")
    ).toArrow()
    bitset = np.zeros(1 << log2_bits - 6, np.int64)
    bitset[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast((log2_bits, bitset))


def _filter_shingles(
    words: TokenizedTexts, length: int, bloom_filter: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each complete shingle that passes the Bloom filter."""
    log2_bits, bitset = bloom_filter.value
    hashes, is_complete = words.shingles(length)
    bit_indices = (hashes.view(np.uint64) >> 64 - log2_bits).view(np.int64)
    candidate_starts = np.flatnonzero(
        bitset[bit_indices >> 6] >> (bit_indices & 63) & is_complete
    )
    return candidate_starts, hashes[candidate_starts]


def _count_shingle_occurrences(
    docs: DataFrame, shingles: DataFrame, shingle_lengths: list[int]
) -> DataFrame:
    """Count corpus occurrences of the given shingles and of any Bloom filter false positives."""
    bloom_filter = _build_bloom_filter(shingles.select("shingle").distinct())

    def count_shingles(texts: pa.Array) -> Iterator[tuple[np.ndarray, dict]]:
        words = _tokenize(texts)
        for length in shingle_lengths:
            hashes, counts = np.unique(
                _filter_shingles(words, length, bloom_filter)[1], return_counts=True
            )
            yield np.zeros_like(counts), {"shingle": hashes, "occurrences": counts}

    partial_counts = explode_texts(
        docs.select("text"), count_shingles, "shingle bigint, occurrences bigint"
    )
    return partial_counts.groupBy("shingle").agg(
        *named_columns(occurrences="sum(occurrences)")
    )


def _select_rarest_shingles(shingles: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Select each window's rarest shingle, pruning windows with a shingle that never occurs."""
    by_window = lookup(shingles, occurrences, "shingle").groupBy("window", "length")
    rarest_expr = (
        "min(struct(coalesce(occurrences, 0) AS occurrences, shingle, offset))"
    )
    rarest = by_window.agg(*named_columns(rarest=rarest_expr)).filter(
        "rarest.occurrences > 0"
    )
    return rarest.select("window", "length", "rarest.shingle", "rarest.offset")


def _build_probes(
    docs: DataFrame, prefixes: DataFrame, shingle_lengths: list[int], size: int
) -> DataFrame:
    """Emit one row with a null position per document, and one probe per candidate prefix shingle.

    A probe's ``context`` holds the surrounding words that a window could cover, starting at word
    index ``first``.
    """
    bloom_filter = _build_bloom_filter(prefixes)

    def generate_probes(texts: pa.Array) -> Iterator[tuple[np.ndarray, dict]]:
        words = _tokenize(texts)
        n_words = np.diff(words.offsets)
        vocabulary = words.distinct.cast(pa.string())
        null_columns = dict.fromkeys(
            ("shingle", "position", "first"), pa.nulls(len(texts), pa.int64())
        )
        null_columns["context"] = pa.nulls(len(texts), pa.list_(pa.string()))
        yield np.arange(len(texts)), {"n_words": n_words} | null_columns
        for length in shingle_lengths:
            candidate_starts, hashes = _filter_shingles(words, length, bloom_filter)
            context_radius = max(size - length, 0) if length == _SHINGLE_WORDS else 0
            for batch_start in range(0, len(candidate_starts), _PROBES_PER_BATCH):
                batch = slice(batch_start, batch_start + _PROBES_PER_BATCH)
                starts = candidate_starts[batch]
                text_idx = np.searchsorted(words.offsets, starts, "right") - 1
                text_start = words.offsets[text_idx]
                text_end = words.offsets[text_idx + 1]
                context_start = np.maximum(starts - context_radius, text_start)
                context_offsets = lengths_to_offsets(
                    np.minimum(starts + length + context_radius, text_end)
                    - context_start
                )
                context = vocabulary.take(
                    words.indices[
                        context_start[segment_ids(context_offsets)]
                        + segment_positions(context_offsets)
                    ]
                )
                yield text_idx, {
                    "n_words": n_words[text_idx],
                    "shingle": hashes[batch],
                    "position": starts - text_start,
                    "first": context_start - text_start,
                    "context": to_list_array(context, context_offsets),
                }

    added_schema = "n_words bigint, shingle bigint, position bigint, first bigint, context array<string>"
    return explode_texts(with_doc_key(docs), generate_probes, added_schema)


def _verify(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join probes to prefixes and keep the candidates that match the whole window exactly."""
    candidates = skewed_lookup(probes, broadcast_if_small(prefixes), "shingle", "inner")
    match_condition = """CASE WHEN start >= 0 AND start + length <= n_words
        THEN array_join(slice(context, int(start - first) + 1, length), ' ') = window END"""
    return (
        candidates.withColumn("start", expr("position - offset"))
        .filter(match_condition)
        .selectExpr(*KEY, "window", "start", "start + length AS end")
    )


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent match spans within each document."""
    window_spec = f"PARTITION BY {', '.join(KEY)} ORDER BY start, end"
    prev_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_start_flags = matches.selectExpr(
        *KEY, "start", "end", f"IF(start <= {prev_max_end}, 0, 1) AS opens"
    )
    with_span_ids = with_start_flags.withColumn(
        "span", expr(f"sum(opens) OVER ({window_spec})")
    )
    spans = with_span_ids.groupBy(*KEY, "span").agg(
        *named_columns(start="min(start)", end="max(end)")
    )
    return spans.groupBy(*KEY).agg(
        *named_columns(
            n_hit="sum(end - start)",
            spans="sort_array(collect_list(struct(start, end)))",
        )
    )


def _collect_matched_items(matches: DataFrame, items: DataFrame) -> DataFrame:
    matched_windows = matches.select(*KEY, "window").distinct()
    item_windows = broadcast_if_small(items.drop("length").distinct())
    items_by_doc = lookup(matched_windows, item_windows, "window", "inner").groupBy(
        *KEY
    )
    return items_by_doc.agg(*named_columns(item_ids="sort_array(collect_set(item_id))"))
