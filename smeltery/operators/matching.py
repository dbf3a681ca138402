"""Fuzzy matching of strings at edit distance 1, without an all-pairs comparison."""

from pyspark.sql import DataFrame

from smeltery.functions.sql import named_columns
from smeltery.operators.joins import lookup

_BLOCK_SIZE = 64


def find_one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Find all pairs ``(text_a, text_b)`` one code point insertion, deletion or substitution apart.

    ``texts`` has one column of distinct, non-empty strings. Each pair appears once, in no fixed order.

    Each string gets one signature per character: a hash of the prefix and suffix around it. Two
    strings that share such a signature differ by a substitution. Each string also gets a signature
    per insertion point, which matches any string that has one extra character there. A signature
    is therefore shared by at most one string per character of the alphabet, and the final string
    comparison only has to filter out hash collisions.
    """
    hashed_texts = texts.toDF("text").selectExpr("xxhash64(text) AS handle", "text")
    signatures = _build_signatures(hashed_texts)
    probes = signatures.withColumnRenamed("handle", "a")
    char_signatures = signatures.filter("width = 1").selectExpr(
        "signature", "handle AS b"
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so a broadcast is unsafe.
    candidates = lookup(
        probes, char_signatures.hint("merge"), "signature", "inner"
    ).filter("width = 0 OR a < b")
    pairs = candidates.groupBy("a", "b", "width").agg(
        *named_columns(place="min(place)")
    )
    for side in ("a", "b"):
        pairs = lookup(pairs, hashed_texts.toDF(side, f"text_{side}"), side, "inner")
    same_prefix = "left(text_a, place) = left(text_b, place)"
    same_suffix = "substr(text_a, place + width + 1) = substr(text_b, place + 2)"
    return pairs.filter(f"{same_prefix} AND {same_suffix}").select("text_a", "text_b")


def _build_signatures(texts: DataFrame) -> DataFrame:
    """Build one compact signature row per string, edit position (``place``) and ``width``.

    ``width`` is 1 for a character and 0 for an insertion point. Text outside the position's block
    is hashed once per block rather than once per position, to limit the cost of very long strings.
    """
    widths_df = texts.selectExpr(
        "*", "char_length(text) AS size", "explode(array(0, 1)) AS width"
    )
    blocks_df = widths_df.selectExpr(
        "*", f"explode(sequence(0, size - width, {_BLOCK_SIZE})) AS start"
    )
    context_hashes_df = blocks_df.selectExpr(
        "*",
        f"""inline(array(struct(
            xxhash64(start, left(text, start), substr(text, start + {_BLOCK_SIZE} + width)) AS frame,
            substr(text, start + 1, {_BLOCK_SIZE} - 1 + width) AS block
        )))""",
    )
    positions_df = context_hashes_df.selectExpr(
        "*", "explode(sequence(0, char_length(block) - width)) AS hole"
    )
    return positions_df.selectExpr(
        "handle",
        "width",
        "start + hole AS place",
        "xxhash64(frame, hole, left(block, hole), substr(block, hole + 1 + width)) AS signature",
    )
