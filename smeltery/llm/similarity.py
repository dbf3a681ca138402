"""Near-duplicate detection by Jaccard similarity of word shingles, using a grouped prefix join.

Shingles are ordered by ascending frequency. Two sets can only be similar if their prefixes in that
order share a shingle (Xiao et al., 2008). Sets with the same size and prefix pass or fail the
prefix filter together, so they are filtered as a group (Bouros et al., 2012).

Shingles are compared by 64-bit hashes. All filters are exact: they never prune a pair that would
affect the result.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from smeltery.functions.sql import named_columns
from smeltery.llm.batches import WHITESPACE, to_list_array, explode_texts, split_words
from smeltery.llm.documents import KEY, with_doc_key, semi_join_docs, anti_join_docs
from smeltery.operators.frames import unique_column_name
from smeltery.operators.graph import connected_components
from smeltery.operators.joins import broadcast_if_small, lookup, skewed_lookup
from smeltery.sources.workspace import Workspace, materialize

_DIGEST = "unhex(sha2(text, 256))"

# Maximum number of anchor passes, and how many unlinked sets must share a shingle for a retry.
_ANCHOR_PASSES = 4
_LARGE_BUCKET_SIZE = 32

# Groups that share a shingle are paired in blocks of this size, to spread the work across tasks.
_BLOCK_GROUPS = 1000


class SimilarPairs(NamedTuple):
    """Similar pairs (``id_a``, ``id_b``, ``jaccard``) and each row's ``representative_id``."""

    pairs: DataFrame
    membership: DataFrame


def group_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles`` and ``component_id`` for each row.

    Each document becomes a set of shingles of ``words`` consecutive words, split on ASCII
    whitespace with A-Z lowercased; a shorter text is one shingle. Two documents share an edge if
    their Jaccard similarity is at least ``percent`` / 100. ``component_id`` is the smallest id in
    the document's connected component, including its own, and is null only if all those ids are.
    Null or blank texts have no shingles and no edges. Duplicate rows are preserved. Other columns
    are ignored, and empty input gives an empty result.

    Documents with too many unique shingles are pruned first, and exact duplicates are collapsed
    into one set. Each set is then verified against one anchor, which connects a cluster of near
    duplicates in a linear number of comparisons. The remaining candidate pairs are verified unless
    they are already connected, since those could not change a component.
    """
    with Workspace(docs.sparkSession, "similarity") as workspace:
        rows, sets, members = _build_index(docs, words, percent, workspace)
        anchor_components = connected_components(
            _link_to_anchors(members, sets, percent, workspace)
        )
        anchor_components = workspace.save(anchor_components).rows
        members = workspace.save(
            _assign_components(members, "set_id", anchor_components)
        ).rows
        candidates = workspace.save(
            _find_cross_component_candidates(members, percent, workspace)
        ).rows
        merged_components = connected_components(
            _verify(candidates, sets, percent).select("part_a", "part_b")
        )
        assignments = _assign_components(
            _with_min_doc_id(sets, rows), "set_id", anchor_components
        )
        assignments = workspace.save(
            _assign_components(assignments, "part", merged_components)
        ).rows
        min_ids = assignments.groupBy("part").agg(
            *named_columns(smallest="min(first_id)")
        )
        digest_ids = lookup(assignments, min_ids, "part", "inner").select(
            "digest", "smallest"
        )
        return materialize(
            _map_digests_to_ids(rows, digest_ids, "component_id"), "near-duplicates"
        )


def similar_pairs(docs: DataFrame, words: int = 5, percent: int = 80) -> SimilarPairs:
    """Return all similar pairs of distinct texts, with their Jaccard similarity.

    Exact duplicates are not expanded into pairs: each text is represented by its smallest id. A
    cluster of near duplicates still yields pairs between most of its members. If only the clusters
    are needed, :func:`group_near_duplicates` uses the same similarity and is much cheaper.
    """
    with Workspace(docs.sparkSession, "similarity") as workspace:
        rows, sets, members = _build_index(docs, words, percent, workspace)
        singletons = members.withColumn("part", col("set_id"))
        candidates = workspace.save(
            _find_cross_component_candidates(singletons, percent, workspace)
        ).rows
        edges, representatives = _verify(candidates, sets, percent), workspace.save(
            _with_min_doc_id(sets, rows)
        )
        for side in ("a", "b"):
            ids = representatives.rows.select("set_id", "first_id").toDF(
                side, f"id_{side}"
            )
            edges = lookup(edges, ids, side)
        pairs = edges.selectExpr("sort_array(array(id_a, id_b)) AS ids", "jaccard")
        membership = _map_digests_to_ids(
            rows, representatives.rows.select("digest", "first_id"), "representative_id"
        )
        return SimilarPairs(
            materialize(
                pairs.selectExpr("ids[0] AS id_a", "ids[1] AS id_b", "jaccard"), "pairs"
            ),
            materialize(membership, "membership"),
        )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`group_near_duplicates` component.

    Columns are unchanged. Rows with the same id and text are deduplicated.
    """
    components = group_near_duplicates(docs, words, percent)
    key_counts = components.groupBy(
        *KEY, *named_columns(stays="doc_id <=> component_id")
    ).count()
    duplicates = materialize(
        key_counts.filter("NOT stays OR count > 1"), "surplus-documents"
    )
    unique_docs = anti_join_docs(docs, broadcast_if_small(duplicates.select(*KEY)))
    repeated_keys = duplicates.filter("stays").select(*KEY)
    if repeated_keys.isEmpty():
        return unique_docs
    row_number_col = unique_column_name("place", docs)
    numbered = semi_join_docs(docs, broadcast_if_small(repeated_keys)).withColumn(
        row_number_col,
        expr(
            "row_number() OVER (PARTITION BY doc_id, text ORDER BY string(struct(*)))"
        ),
    )
    return unique_docs.union(
        numbered.filter(f"{row_number_col} = 1").drop(row_number_col)
    )


def _build_index(
    docs: DataFrame, words: int, percent: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's digest and size, the candidate texts' shingle sets, and their prefixes."""
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("words must be at least 1, and percent from 1 to 100")
    rows, candidate_ids = _prefilter_docs(docs, words, percent, workspace)
    texts = (
        semi_join_docs(docs, broadcast_if_small(candidate_ids))
        .select("text")
        .distinct()
    )
    sets = _with_shingles(texts, words).withColumn(
        "set_id", monotonically_increasing_id()
    )
    sets = workspace.save(sets.filter("size > 0")).rows
    return rows, sets, workspace.save(_build_prefixes(sets, percent)).rows


def _with_shingles(texts: DataFrame, words: int, share: float = 1.0) -> DataFrame:
    """Replace ``text`` with its ``digest``, the ``size`` of its shingle set, and the ``shingles``
    that fall in a fixed fraction (``share``) of the hash space.
    """
    return explode_texts(
        texts.withColumn("digest", expr(_DIGEST)),
        partial(_shingle_sets, length=words, share=share),
        "size bigint, shingles array<bigint>",
    )


def _shingle_sets(
    texts: pa.Array, length: int, share: float
) -> Iterator[tuple[np.ndarray, dict]]:
    words = split_words(pc.ascii_lower(texts), WHITESPACE)
    hashes, is_complete = words.shingles(length)
    offsets = words.offsets

    def filter_hashes(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = np.flatnonzero(mask)
        return hashes[indices], np.searchsorted(indices, offsets)

    def include_segment_starts(mask: np.ndarray) -> np.ndarray:
        mask[offsets[offsets < len(mask)]] = True
        return mask

    hashes, offsets = filter_hashes(include_segment_starts(is_complete))
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    hashes, offsets = filter_hashes(
        include_segment_starts(hashes != np.roll(hashes, 1))
    )
    sampled_shingles = to_list_array(*filter_hashes(hashes & 0xFFFF < share * 0x10000))
    yield np.arange(len(texts)), {
        "size": np.diff(offsets),
        "shingles": sampled_shingles,
    }


def _prefilter_docs(
    docs: DataFrame, words: int, percent: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return each row's digest and size, and the ids of documents that may have a near duplicate.

    A document cannot match if it has enough unique shingles to fill its prefix. For most documents,
    sampling about 1.5 times the prefix fraction of the hashes finds that many. Documents that
    cannot be pruned this way proceed with their full shingle sets.
    """
    share = min(1.0, 1.5 * (100 - percent) / 100 + 0.01)
    with Workspace(docs.sparkSession, "screen") as temp_workspace:
        sketches = temp_workspace.save(
            _with_shingles(with_doc_key(docs), words, share)
        ).rows
        rows = workspace.save(sketches.drop("shingles")).rows
        postings = sketches.selectExpr("doc_id", "explode(shingles) AS shingle")
        doc_frequencies = postings.groupBy("shingle").agg(
            *named_columns(doc_id="min(doc_id)", holders="count(*)")
        )
        unique_counts = (
            doc_frequencies.filter("holders = 1")
            .groupBy("doc_id")
            .agg(*named_columns(own="count(*)"))
        )
        doc_stats = rows.groupBy("doc_id").agg(
            *named_columns(size="max(size)", copies="count(*)")
        )
        is_candidate = (
            f"copies > 1 OR 100 * (size - coalesce(own, 0)) >= {percent} * size"
        )
        candidates = (
            doc_stats.filter("size > 0")
            .join(unique_counts, "doc_id", "left")
            .filter(is_candidate)
        )
        return rows, workspace.save(candidates.select("doc_id")).rows


def _build_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return the ``prefix`` and ``group`` of each set that shares a prefix shingle with another.

    Shingles unique to one set sort first and cannot match, so they are omitted. Every other shingle
    stores its position as ``rest``, the number of shingles from that position to the end of the
    set. ``typical`` is the number of sets that contain the set's rarest shingle.
    """
    postings = sets.selectExpr("set_id", "size", "explode(shingles) AS shingle")
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(*named_columns(holders="count(*)"))
        .filter("holders > 1")
    )
    suffix_len_expr = "row_number() OVER (PARTITION BY set_id ORDER BY holders DESC, shingle DESC) AS rest"
    ranked = lookup(postings, shared_shingles, "shingle", "inner").selectExpr(
        "*", suffix_len_expr
    )
    prefixes = ranked.filter(f"100L * rest >= {percent} * size").groupBy(
        "set_id", "size"
    )
    return prefixes.agg(
        *named_columns(
            prefix="sort_array(collect_list(struct(rest, shingle)))",
            typical="IF(max(rest) = size, min(holders), 1)",
        )
    ).withColumn("group", xxhash64("size", "prefix"))


def _passes_positional_filter(
    percent: int, size_a: str, suffix_len_a: str, size_b: str, suffix_len_b: str
) -> str:
    """Build a SQL predicate for whether two sets can be similar, given their first shared shingle.

    The overlap cannot exceed the shorter remaining suffix, which also bounds the size difference.
    """
    return f"{100 + percent}L * least({suffix_len_a}, {suffix_len_b}) >= {percent} * ({size_a} + {size_b})"


def _link_to_anchors(
    members: DataFrame, sets: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    """Return verified edges from sets to anchors, using at most one comparison per set and pass.

    In the first pass, a shingle's anchor is the most typical set containing it, such as the
    original of many edited copies. Large buckets of sets that remain unlinked are retried with
    anchors sampled from within the bucket.
    """
    edges = []
    for attempt in range(_ANCHOR_PASSES):
        priority_expr = (
            f"xxhash64({attempt}, set_id)"
            if attempt
            else "typical + size(prefix) / size"
        )
        candidates = workspace.save(
            _find_anchor_candidates(
                members, priority_expr, _LARGE_BUCKET_SIZE if attempt else 2, percent
            )
        )
        if attempt and not candidates.counted:
            break
        edges.append(
            workspace.save(
                _verify(candidates.rows, sets, percent).select("a", "b")
            ).rows
        )
        resolved_ids = (
            edges[-1].select("a").union(candidates.rows.select("b").distinct())
        )
        members = members.join(resolved_ids.toDF("set_id"), "set_id", "left_anti")
    return reduce(DataFrame.union, edges)


def _find_anchor_candidates(
    members: DataFrame, priority_expr: str, crowd: int, percent: int
) -> DataFrame:
    """Pair each set ``a`` with the best anchor ``b`` that passes its group's positional filter."""
    groups = members.groupBy("group", "size", "prefix").agg(
        *named_columns(
            best=f"max(struct({priority_expr} AS merit, set_id))", members="count(*)"
        )
    )
    postings = groups.selectExpr("group", "size", "best", "members", "inline(prefix)")
    anchors = (
        postings.filter(
            _passes_positional_filter(percent, "size", "rest", "size", "rest")
        )
        .groupBy("shingle")
        .agg(
            *named_columns(anchor="max(struct(best, size, rest))", crowd="sum(members)")
        )
        .filter(f"crowd >= {crowd}")
    )
    best_anchors = (
        lookup(postings, anchors, "shingle", "inner")
        .filter(
            _passes_positional_filter(
                percent, "size", "rest", "anchor.size", "anchor.rest"
            )
        )
        .groupBy("group")
        .agg(*named_columns(b="max(anchor.best).set_id"))
    )
    candidates = lookup(
        members.selectExpr("group", "set_id AS a"), best_anchors, "group", "inner"
    )
    return candidates.select("a", "b").filter("a != b")


def _find_cross_component_candidates(
    members: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    """Return all pairs of sets from different components whose groups pass the prefix filter.

    A pair is only generated if two conditions hold. At least one set must be outside the component
    with the most groups for that shingle. The smaller set must also have the shingle ``early``
    enough to be similar to a set of its own size.
    """
    groups = members.select("group", "part", "size", "prefix").distinct()
    postings = groups.selectExpr("group", "part", "size", "inline(prefix)").withColumn(
        "early",
        expr(_passes_positional_filter(percent, "size", "rest", "size", "rest")),
    )
    component_counts = postings.groupBy("shingle", "part").agg(
        *named_columns(n="count(*)", early="count_if(early)")
    )
    shingle_stats = component_counts.groupBy("shingle").agg(
        *named_columns(
            parts="count(*)",
            main_part="max(struct(n, part)).part",
            early_blocks=f"ceil(sum(early) / {_BLOCK_GROUPS})",
            late_blocks=f"ceil(sum(n - early) / {_BLOCK_GROUPS})",
        )
    )
    postings = lookup(
        postings,
        shingle_stats.filter("parts > 1 AND early_blocks > 0"),
        "shingle",
        "inner",
    )
    postings = workspace.save(postings).rows

    posting_expr = "struct(part, group, size, rest)"
    salt_expr = (
        "IF(early, pmod(draw, early_blocks), early_blocks + pmod(draw, late_blocks))"
    )
    salted = postings.withColumn("draw", xxhash64("group", "part")).selectExpr(
        "shingle", f"{salt_expr} AS block", f"{posting_expr} AS host"
    )
    target_blocks_expr = (
        "explode(sequence(0, early_blocks + IF(early, late_blocks, 0) - 1))"
    )
    replicated = postings.filter("part != main_part").selectExpr(
        "shingle",
        f"{target_blocks_expr} AS block",
        "main_part",
        f"{posting_expr} AS guest",
    )
    pairs = (
        replicated.join(salted, ["shingle", "block"])
        .filter("host.part = main_part OR guest.part < host.part")
        .filter(
            _passes_positional_filter(
                percent, "guest.size", "guest.rest", "host.size", "host.rest"
            )
        )
        .selectExpr("least(guest, host) AS a", "greatest(guest, host) AS b")
        .select(
            *named_columns(
                group_a="a.group", part_a="a.part", group_b="b.group", part_b="b.part"
            )
        )
        .distinct()
    )
    for side in ("a", "b"):
        join_keys = [f"group_{side}", f"part_{side}"]
        side_members = members.select("group", "part", "set_id").toDF(*join_keys, side)
        pairs = lookup(pairs, side_members, join_keys, "inner")
    return pairs.select("a", "b", "part_a", "part_b")


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Filter materialized pairs (``a``, ``b``) by the Jaccard similarity of their full sets."""
    joined = pairs
    for side in ("a", "b"):
        side_sets = sets.select("set_id", "shingles").toDF(side, f"set_{side}")
        referenced_sets = side_sets.join(
            broadcast_if_small(pairs.select(side).distinct()), side, "left_semi"
        )
        # Use a sort-merge join: sets compress too well for file size to show a broadcast is safe.
        joined = lookup(joined, referenced_sets.hint("merge"), side, "inner")
    overlap = "size(array_intersect(set_a, set_b))"
    total_size = "(size(set_a) + size(set_b))"
    matches = joined.filter(
        f"{100 + percent}L * {overlap} >= {percent}L * {total_size}"
    )
    return matches.selectExpr(
        *pairs.columns, f"{overlap} / ({total_size} - {overlap}) AS jaccard"
    )


def _assign_components(rows: DataFrame, node: str, components: DataFrame) -> DataFrame:
    """Set ``part`` to the component of each row's node, or to the node if it has no edges."""
    labelled = lookup(rows, components.toDF(node, "component"), node)
    return labelled.withColumn("part", coalesce("component", node)).drop("component")


def _with_min_doc_id(sets: DataFrame, rows: DataFrame) -> DataFrame:
    min_ids = rows.groupBy("digest").agg(*named_columns(first_id="min(doc_id)"))
    return sets.select("digest", "set_id").join(min_ids, "digest")


def _map_digests_to_ids(
    rows: DataFrame, digest_ids: DataFrame, column: str
) -> DataFrame:
    """Map each row's digest to its id in ``digest_ids``, falling back to the row's ``doc_id``."""
    return skewed_lookup(rows, digest_ids.toDF("digest", "name"), "digest").selectExpr(
        *KEY, "size AS n_shingles", f"coalesce(name, doc_id) AS {column}"
    )
