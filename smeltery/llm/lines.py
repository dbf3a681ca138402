"""Boilerplate removal: drop lines that appear in many documents."""

from pyspark.sql import DataFrame

from smeltery.functions.sql import let, literal, named_columns
from smeltery.llm.documents import KEY, ascii_lower, with_doc_key, join_results
from smeltery.operators.joins import broadcast_if_small, skewed_lookup
from smeltery.sources.workspace import Workspace, materialize

_WHITESPACE = " \t\n\v\f\r"
_LINES = r"split(coalesce(text, ''), '\n')"


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove every line of ``text`` that appears in at least ``min_documents`` documents.

    Lines are split on ``\\n`` and normalized for comparison by trimming ASCII whitespace and
    lowercasing A-Z. Lines shorter than ``min_length`` code points after normalization, such as
    blank lines, are always kept. Remaining lines keep their original order and content. Adds
    ``n_lines`` (the count before removal) and ``n_dropped``.

    Every row is kept. A null or empty text counts as one empty line and is unchanged; a text with
    all its lines removed becomes empty. Duplicate lines within a document and duplicate rows count
    once. Other columns pass through, and empty input gives an empty result.

    Only line hashes and positions are shuffled to find common lines; each text is rebuilt from its
    original row.
    """
    return join_results(
        docs,
        _find_common_line_positions(docs, min_documents, min_length),
        lambda result_col: {
            "text": _reassemble_text(result_col),
            "n_lines": f"bigint(size({_LINES}))",
            "n_dropped": f"bigint(coalesce(array_size({result_col}.places), 0))",
        },
    )


def strip_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Like :func:`drop_common_lines`, but only updates ``text`` and adds no columns."""
    positions = _find_common_line_positions(docs, min_documents, min_length)
    return join_results(
        docs, positions, lambda result_col: {"text": _reassemble_text(result_col)}
    )


def _find_common_line_positions(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the positions of common lines, as ``places``, for each document that has any."""
    with Workspace(docs.sparkSession, "lines") as scratch:
        line_hashes = scratch.save(_hash_lines(docs, min_length)).rows
        doc_freqs = line_hashes.select("line", *KEY).distinct().groupBy("line").count()
        common_lines = scratch.save(
            doc_freqs.filter(f"count >= {min_documents}").select("line")
        ).rows
        matches_by_doc = skewed_lookup(
            line_hashes, broadcast_if_small(common_lines), "line", "left_semi"
        ).groupBy(*KEY)
        positions = materialize(
            matches_by_doc.agg(*named_columns(places="collect_set(place)")),
            "common-lines",
        )
    return broadcast_if_small(positions, "80 + 4 * size(places)")


def _reassemble_text(result_col: str) -> str:
    retained_positions = (
        f"array_except(sequence(0, size(lines) - 1), {result_col}.places)"
    )
    cleaned_text = let(
        "lines",
        _LINES,
        rf"array_join(transform({retained_positions}, at -> lines[at]), '\n')",
    )
    return f"IF({result_col} IS NULL, text, {cleaned_text})"


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return each line's position and hash. 128 bits avoid collisions across trillions of lines."""
    trimmed_lines = f"transform({_LINES}, line -> btrim(line, {literal(_WHITESPACE)}))"
    lines = with_doc_key(docs).selectExpr(
        *KEY, f"posexplode({trimmed_lines}) AS (place, line)"
    )
    return lines.filter(f"length(line) >= {min_length}").selectExpr(
        *KEY, "place", f"substr(unhex(sha2({ascii_lower('line')}, 256)), 1, 16) AS line"
    )
