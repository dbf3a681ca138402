"""Exact top-k inner product search using the three-phase uniform threshold (Cao and Wang, 2004)."""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from smeltery.functions.sql import named_columns, quote
from smeltery.llm.batches import lengths_to_offsets, segment_ids, segment_positions
from smeltery.sources.workspace import Workspace

# Tile size: the number of queries and rows that a task scores at a time.
_TILE_QUERIES = 256
_TILE_ROWS = 4096

_INT64_INFO = np.iinfo(np.int64)

# Builds a candidate mask from partial scores, indexed by (list, query, row), and per-query cutoffs.
CandidateSelector = Callable[[np.ndarray, np.ndarray], np.ndarray]


class _QueryBlock(NamedTuple):
    """A block of queries sorted by ascending id, each with a lower bound on its k-th best score."""

    ids: np.ndarray
    vectors: np.ndarray
    cutoffs: np.ndarray


def quantize(
    embeddings: DataFrame, column: str = "embedding", scale: int = 1024
) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``, with components set to ``floor(scale * x)``.

    Rows whose embedding is null or contains a null, NaN or infinite component are dropped.
    """
    is_finite = f"forall({quote(column)}, x -> abs(x) < double('inf'))"
    vector_expr = (
        f"transform({quote(column)}, x -> floor({scale} * double(x))) AS vector"
    )
    return embeddings.filter(is_finite).selectExpr("vec_id", vector_expr)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    lists: int = 2,
    block_components: int = 2 << 20,
) -> DataFrame:
    """Return the ``k`` highest inner products for each query.

    Both inputs have ``vec_id`` and an integer ``vector``. The result has ``query_id``, ``rank``,
    ``vec_id`` and ``score``. A query never matches rows with its own id, and ties go to the smaller
    ``vec_id``. Rows with a null id or vector are skipped, shorter vectors are zero-padded, and
    scores are clamped to the int64 range. Duplicate rows are matched once per occurrence; duplicate
    query ids are deduplicated, keeping the greatest vector. Other columns are ignored, and empty
    input gives an empty result.

    The dimensions are split into ``lists`` chunks. Each chunk yields a list of partial scores, and
    a full score is the sum of one entry from each list.

    1. Each task takes the top entries of its local lists as candidates. The k-th best candidate
       score is a safe cutoff. Partial scores may be negative, so candidates are scored in full.
    2. The cutoffs are broadcast. A row can only reach a cutoff if one of its partial scores is at
       least ``cutoff / lists``, so each task collects the entries that meet that uniform threshold.
    3. Their remaining partial scores are looked up, and the exact sums are ranked.

    All partial scores of a row are in one task, so at most ``k`` rows per query and task are
    shuffled, regardless of ties. Queries are broadcast in blocks of about ``block_components``
    values, and ``vectors`` is scanned twice per block and never shuffled.
    """
    if min(k, lists) < 1:
        raise ValueError("k and lists must be at least 1")
    spark = vectors.sparkSession
    output_path = f"{Workspace(spark, 'neighbours').path}/rows"
    with Workspace(spark, "search") as workspace:
        rows = workspace.save(_cast_vectors(vectors)).rows
        unique_queries = workspace.save(
            _cast_vectors(queries)
            .groupBy("vec_id")
            .agg(*named_columns(vector="max(vector)"))
        )
        num_dims = unique_queries.rows.selectExpr(
            "greatest(max(size(vector)), 1)"
        ).first()[0]
        num_blocks = max(
            1, math.ceil(unique_queries.counted * num_dims / block_components)
        )
        for block_index in range(num_blocks):
            block_queries = unique_queries.rows.filter(
                f"pmod(xxhash64(vec_id), {num_blocks}) = {block_index}"
            )
            _search_block(
                block_queries.toArrow().sort_by("vec_id"),
                num_dims,
                rows,
                k,
                lists,
                output_path,
            )
    return spark.read.parquet(output_path)


def _cast_vectors(vectors: DataFrame) -> DataFrame:
    cast_columns = named_columns(
        vec_id="bigint(vec_id)", vector="CAST(vector AS array<bigint>)"
    )
    return vectors.select(*cast_columns).dropna()


def _search_block(
    block: pa.Table,
    num_dims: int,
    rows: DataFrame,
    k: int,
    lists: int,
    output_path: str,
) -> None:
    sc = rows.sparkSession.sparkContext
    ids = block["vec_id"].to_numpy()
    matrix = _to_matrix(block["vector"].combine_chunks(), num_dims)
    cutoffs = np.full(len(ids), _INT64_INFO.min)

    unbounded_broadcast = sc.broadcast((ids, matrix, cutoffs))
    candidates = _scan_top_k(
        rows, unbounded_broadcast, partial(_select_top_per_list, k=k), k, lists
    )
    kth_best = candidates.filter(f"rank = {k}").toArrow()
    unbounded_broadcast.destroy()

    cutoffs[np.searchsorted(ids, kth_best["query_id"].to_numpy())] = kth_best[
        "score"
    ].to_numpy()
    bounded_broadcast = sc.broadcast((ids, matrix, cutoffs))
    _scan_top_k(rows, bounded_broadcast, _select_above_threshold, k, lists).write.mode(
        "append"
    ).parquet(output_path)
    bounded_broadcast.destroy()


def _select_top_per_list(
    partials: np.ndarray, _cutoffs: np.ndarray, k: int
) -> np.ndarray:
    # Take k + 1 entries, since the query's own row may be among them.
    depth = min(k + 1, partials.shape[2])
    mask = np.zeros(partials.shape[1:], bool)
    for scores in partials:
        np.put_along_axis(
            mask, np.argpartition(scores, -depth)[:, -depth:], True, axis=1
        )
    return mask


def _select_above_threshold(partials: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
    meets_threshold = (partials >= cutoffs[:, None] // len(partials)).any(axis=0)
    return meets_threshold | (cutoffs == _INT64_INFO.min)[:, None]


def _scan_top_k(
    rows: DataFrame,
    query_broadcast: Broadcast,
    selector: CandidateSelector,
    k: int,
    lists: int,
) -> DataFrame:
    """Scan all rows, score the candidates from ``selector``, and return each query's top ``k``."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = _QueryBlock(*query_broadcast.value)
        tile_starts = range(0, len(queries.ids), _TILE_QUERIES)
        query_tiles = [
            _QueryBlock(*(field[i : i + _TILE_QUERIES] for field in queries))
            for i in tile_starts
        ]
        top_entries = [np.empty((3, 0), np.int64) for _ in query_tiles]
        for batch in batches:
            for start in range(0, len(batch), _TILE_ROWS):
                row_tile = batch.slice(start, _TILE_ROWS)
                matrix = _to_matrix(row_tile["vector"], queries.vectors.shape[1])
                for index, query_tile in enumerate(query_tiles):
                    scored = _score_candidates(
                        query_tile,
                        row_tile["vec_id"].to_numpy(),
                        matrix,
                        selector,
                        lists,
                    )
                    top_entries[index] = _keep_top_k(
                        np.hstack([top_entries[index], scored]), k
                    )
        for entries in top_entries:
            yield pa.record_batch(list(entries), ["query_id", "vec_id", "score"])

    local_top_k = rows.mapInArrow(
        scan_partition, "query_id bigint, vec_id bigint, score bigint"
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return local_top_k.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _score_candidates(
    queries: _QueryBlock,
    ids: np.ndarray,
    matrix: np.ndarray,
    selector: CandidateSelector,
    lists: int,
) -> np.ndarray:
    """Return the query ids, row ids and exact scores of candidates that meet their cutoff."""
    partials = _compute_partial_scores(queries.vectors, matrix, lists)
    query_idx, row_idx = np.nonzero(
        selector(partials, queries.cutoffs) & (queries.ids[:, None] != ids)
    )
    scores = (
        partials[:, query_idx, row_idx]
        .sum(axis=0)
        .clip(_INT64_INFO.min, _INT64_INFO.max)
        .astype(np.int64)
    )
    return np.stack([queries.ids[query_idx], ids[row_idx], scores])[
        :, scores >= queries.cutoffs[query_idx]
    ]


def _compute_partial_scores(
    queries: np.ndarray, rows: np.ndarray, lists: int
) -> np.ndarray:
    # Doubles are fast and exact for integers below 2^53; use Python integers for larger scores.
    score_bound = (
        np.abs(queries, dtype=float).sum(axis=1).max() * np.abs(rows, dtype=float).max()
    )
    exact_dtype = float if score_bound < 2.0**52 else object
    chunks = (
        np.array_split(matrix.astype(exact_dtype), lists, axis=1)
        for matrix in (queries, rows)
    )
    return np.stack([left @ right.T for left, right in zip(*chunks, strict=True)])


def _keep_top_k(entries: np.ndarray, k: int) -> np.ndarray:
    query_ids, row_ids, scores = entries
    ordered = entries[:, np.lexsort((row_ids, ~scores, query_ids))]
    return ordered[
        :, np.arange(len(query_ids)) - np.searchsorted(ordered[0], ordered[0]) < k
    ]


def _to_matrix(vectors: pa.ListArray, num_dims: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to the query dimension.

    Truncation is safe because the extra components would only be multiplied by zero.
    """
    offsets = lengths_to_offsets(vectors.value_lengths().to_numpy())
    row_idx = segment_ids(offsets)
    col_idx = segment_positions(offsets)
    in_bounds = col_idx < num_dims
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = (
        vectors.flatten().fill_null(0).to_numpy()[in_bounds]
    )
    return matrix
