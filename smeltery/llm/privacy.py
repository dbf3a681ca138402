"""Redact personally identifiable information (PII) and the terms that reveal it.

Disclosure risk follows C-sanitization (Sánchez and Batet, 2016). Implemented in pure Spark SQL.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lower

from smeltery.functions.sql import let, literal, named_columns, array_of_structs
from smeltery.llm.documents import KEY, with_doc_key, semi_join_docs, join_results
from smeltery.operators.joins import (
    broadcast_if_small,
    lookup,
    prefilter_by_keys,
    skewed_lookup,
    will_broadcast,
)
from smeltery.sources.workspace import Workspace, materialize


class PiiPattern(NamedTuple):
    """Detection rule for one kind of protected entity.

    A match of ``regex`` is accepted if its ``value`` satisfies the SQL predicate ``valid``.
    ``hint`` is a prefilter regex that must match every text containing a valid match. Other texts
    are neither searched nor shuffled, so it should be selective enough to exclude dates and prices.
    """

    regex: str
    valid: str = "true"
    hint: str = ""


_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN_SUM = f"""aggregate(
    transform(
        regexp_extract_all(reverse({_DIGITS}), '.', 0),
        (digit, place) -> int(digit) * (1 + place % 2)
    ),
    0,
    (total, weighted) -> total + weighted % 10 + int(weighted / 10)
)"""

# The possessive quantifiers and lookbehinds do not change what matches. They keep matching linear
# and avoid stack overflows on very long runs of letters or digits.
PII_PATTERNS = {
    "email": PiiPattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    "ip": PiiPattern(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(value, '[.]'), part -> try_cast(part AS int) <= 255)",
        hint=r"\.[0-9]++\.[0-9]++\.[0-9]",
    ),
    "card": PiiPattern(
        r"[0-9](?:[\x20-]?[0-9])++",
        f"CASE WHEN length({_DIGITS}) BETWEEN 14 AND 19 THEN {_LUHN_SUM} % 10 = 0 END",
        hint=r"[0-9](?:[\x20-]?[0-9]){13}",
    ),
    "phone": PiiPattern(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        f"length({_DIGITS}) BETWEEN 10 AND 15",
        hint=r"\+[0-9]",
    ),
}

TERM_KIND = "term"
_TERM_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_TERM_CHAR_PATTERN}+"
_TERMS = f"array_distinct(regexp_extract_all(text, {literal(_TERM_PATTERN)}, 0))"
_STEM_LENGTH = 3
_TERM_HASH_BUCKETS = 1024


class DisclosurePolicy(NamedTuple):
    """Thresholds at which a term is considered to reveal an entity.

    The term must co-occur with the entity, at any distance, in at least ``min_texts`` distinct
    texts, and disclose at least a ``threshold`` fraction of the entity's information content.
    """

    threshold: float = 0.95
    min_texts: int = 3


def sanitize(
    docs: DataFrame,
    patterns: Mapping[str, PiiPattern] = PII_PATTERNS,
    policy: DisclosurePolicy = DisclosurePolicy(),
) -> DataFrame:
    """Add the PII ``spans`` of each text and a ``sanitized`` copy with those spans redacted.

    Protected entities are the leftmost non-overlapping matches of each pattern that pass
    validation. Each is replaced by its kind, e.g. ``[EMAIL]``. An entity ``c`` has information
    content ``IC(c) = -log p(c)``, of which a term ``t`` discloses
    ``PMI(c; t) = log(p(c | t) / p(c))``, with probabilities estimated over all documents. A term
    that violates ``policy`` is redacted in every document, even those without the entity. It is
    generalized to its prefix, e.g. ``smi*``, if corpus statistics show the prefix is safe, and
    otherwise replaced with ``[REMOVED]``.

    Spans have a ``kind`` and zero-based code point offsets ``start`` and ``end`` (exclusive). They
    are sorted by start, then by pattern order. Spans of different kinds may overlap; one contained
    in an earlier span is not replaced again. All rows are preserved. A null or empty text has no
    spans and is unchanged. Duplicate rows count once as evidence. Other columns pass through, and
    empty input produces an empty result.
    """
    with Workspace(docs.sparkSession, "privacy") as workspace:
        hints = dict.fromkeys(pattern.hint for pattern in patterns.values())
        prefiltered = docs.filter(
            " OR ".join(f"text RLIKE {literal(hint)}" for hint in hints)
        )
        mentions = workspace.save(
            _find_pii_matches(with_doc_key(prefiltered), patterns)
        ).rows
        num_docs = docs.count()
        pii_docs = semi_join_docs(
            docs, broadcast_if_small(mentions.select(*KEY).distinct())
        )
        pii_doc_terms = workspace.save(_extract_terms(pii_docs).distinct()).rows
        recurring_entities = workspace.save(
            _find_recurring_entities(mentions, policy)
        ).rows
        candidates = workspace.save(
            _find_candidate_pairs(pii_doc_terms, recurring_entities, num_docs, policy)
        ).rows
        term_docs = workspace.save(
            _find_term_doc_pairs(docs, candidates, workspace)
        ).rows
        revealing_terms = workspace.save(
            _find_revealing_terms(docs, candidates, term_docs, num_docs, policy)
        ).rows
        term_spans = _find_term_spans(
            docs, term_docs, broadcast_if_small(revealing_terms), workspace
        )
        entity_spans = mentions.withColumn("mask", expr("'[' || upper(kind) || ']'"))
        columns = [*KEY, "kind", "start", "end", "mask"]
        spans = entity_spans.select(*columns).union(term_spans.select(*columns))
        spans = materialize(
            _collect_spans(spans, [*patterns, TERM_KIND]), "personal-data"
        )
    return join_results(
        docs,
        broadcast_if_small(spans, "80 + 96 * size(spans)"),
        _build_output_expressions,
    )


def _find_pii_matches(
    keyed_docs: DataFrame, patterns: Mapping[str, PiiPattern]
) -> DataFrame:
    """Return each valid match in the documents with its start and end offsets.

    No SQL function returns the offsets of all matches, so they are computed as a running sum of
    match and gap lengths, within the partition that already holds the text.
    """
    keyed_docs = keyed_docs.repartition(*KEY).distinct()
    matches_by_kind = array_of_structs(
        {
            "kind": literal(kind),
            "found": f"regexp_extract_all(text, {literal(pattern.regex)}, 0)",
            "gaps": f"split(text, {literal(pattern.regex)})",
        }
        for kind, pattern in patterns.items()
    )
    validation_cases = " ".join(
        f"WHEN {literal(kind)} THEN {p.valid}" for kind, p in patterns.items()
    )
    valid_indices = f"array_compact(transform(found, (value, at) -> IF(CASE kind {validation_cases} END, at, NULL)))"
    offset_delta = """aggregate(
        sequence(IF(nth = 0, 0, kept[nth - 1] + 1), at),
        0,
        (total, passed) -> total + length(gaps[passed]) + length(found[passed])
    )"""
    match_structs = f"""transform(kept, (at, nth) -> struct(
        at AS number, found[at] AS value, {offset_delta} AS advance
    ))"""
    end_offset = f"""sum(advance) OVER (
        PARTITION BY {", ".join(KEY)}, kind ORDER BY number ROWS UNBOUNDED PRECEDING
    )"""
    return (
        keyed_docs.selectExpr("*", f"inline({matches_by_kind})")
        .selectExpr(
            *KEY, "kind", f"inline({let('kept', valid_indices, match_structs)})"
        )
        .withColumn("end", expr(end_offset))
        .selectExpr(*KEY, "kind", "value", "end - length(value) AS start", "end")
    )


def _extract_terms(docs: DataFrame) -> DataFrame:
    term_expr = f"explode({_TERMS})"
    return (
        with_doc_key(docs)
        .selectExpr(*KEY, f"{term_expr} AS term")
        .withColumn("term", lower("term"))
    )


def _count_docs_per_stem(docs: DataFrame) -> DataFrame:
    """Count, for each ``stem``, the documents containing a term with that stem.

    Rows are deduplicated before the explode, while each document's stems are one short string.
    """
    stems = f"array_distinct(transform({_TERMS}, term -> left(lower(term), {_STEM_LENGTH})))"
    doc_stems = (
        with_doc_key(docs)
        .selectExpr(*KEY, f"array_join({stems}, ' ') AS stems")
        .distinct()
    )
    exploded = doc_stems.selectExpr("explode(split(stems, ' ')) AS stem")
    return exploded.groupBy("stem").agg(*named_columns(stem_holders="count(*)"))


def _meets_disclosure_threshold(
    joint_count_col: str, term_count_col: str, num_docs: int, policy: DisclosurePolicy
) -> str:
    """Build the SQL predicate PMI(entity; term) / IC(entity) >= threshold from document counts."""
    information_content = f"ln({num_docs} / entity_holders)"
    pmi = f"ln({joint_count_col} / {term_count_col}) + {information_content}"
    return f"(entity_holders < {num_docs} AND {pmi} >= {policy.threshold} * {information_content})"


def _find_recurring_entities(
    mentions: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return the documents of each ``entity`` found in at least ``min_texts`` distinct texts.

    Entities that appear in the same documents have identical co-occurrence counts, so an entity is
    identified by a hash of its document set. A recurring list of addresses is then joined to each
    term once instead of once per address.
    """
    doc_entities = mentions.select(*KEY, "kind", "value").distinct()
    entities = doc_entities.groupBy("kind", "value").agg(
        *named_columns(
            entity=f"bit_xor(xxhash64({', '.join(KEY)}))",
            entity_holders="count(*)",
            texts="count(DISTINCT text_hash)",
        )
    )
    doc_entities = lookup(
        doc_entities,
        entities.filter(f"texts >= {policy.min_texts}"),
        ["kind", "value"],
        "inner",
    )
    return doc_entities.select(*KEY, "entity", "entity_holders").distinct()


def _find_candidate_pairs(
    pii_doc_terms: DataFrame,
    entities: DataFrame,
    num_docs: int,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return terms that may reveal an entity, with the co-occurrence and entity document counts.

    ``pii_doc_terms`` holds all terms of the documents that contain any entity. This gives a lower
    bound on a term's document frequency, and so an upper bound on its PMI. A pair is pruned if it
    would miss the threshold even with the term in all of the entity's documents, which removes
    common words before the aggregation.
    """
    entities = broadcast_if_small(entities)
    term_counts = pii_doc_terms.groupBy("term").agg(
        *named_columns(least_holders="count(*)")
    )
    terms = lookup(pii_doc_terms, entities, list(KEY), "left_semi")
    terms = lookup(
        terms,
        term_counts.filter(f"least_holders >= {policy.min_texts}"),
        "term",
        "inner",
    )
    pairs = (
        lookup(terms, entities, list(KEY), "inner")
        .filter(
            _meets_disclosure_threshold(
                "entity_holders", "least_holders", num_docs, policy
            )
        )
        .groupBy("term", "least_holders", "entity", "entity_holders")
        .agg(*named_columns(together="count(*)", texts="count(DISTINCT text_hash)"))
        .filter(f"texts >= {policy.min_texts}")
    )
    candidates = pairs.filter(
        _meets_disclosure_threshold("together", "least_holders", num_docs, policy)
    )
    return candidates.select("term", "together", "entity_holders").distinct()


def _find_term_doc_pairs(
    docs: DataFrame, candidates: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the distinct (term, document) pairs for all candidate terms across the corpus.

    If the candidates are too large to broadcast, a prefilter drops most other terms before the
    shuffle.
    """
    terms = _extract_terms(docs)
    candidate_terms = broadcast_if_small(candidates.select("term"))
    if not will_broadcast(candidate_terms):
        terms = workspace.save(prefilter_by_keys(terms, candidate_terms, "term")).rows
    return skewed_lookup(terms, candidate_terms, "term", "left_semi").distinct()


def _find_revealing_terms(
    docs: DataFrame,
    candidates: DataFrame,
    term_docs: DataFrame,
    num_docs: int,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return the terms that reveal an entity, each with its replacement ``mask``.

    A stem is safe if it is so frequent across the corpus that it would stay below the disclosure
    threshold even if it co-occurred with every mention of the entity.
    """
    stem = expr(f"left(term, {_STEM_LENGTH})")
    pairs = lookup(
        candidates,
        term_docs.groupBy("term").agg(*named_columns(holders="count(*)")),
        "term",
    )
    pairs = pairs.filter(
        _meets_disclosure_threshold("together", "holders", num_docs, policy)
    ).withColumn("stem", stem)
    pairs = lookup(pairs, _count_docs_per_stem(docs), "stem")
    is_unsafe_stem = f"bool_or(term = stem OR {_meets_disclosure_threshold('entity_holders', 'stem_holders', num_docs, policy)})"
    masks = pairs.groupBy("term", "stem").agg(
        *named_columns(mask=f"IF({is_unsafe_stem}, '[REMOVED]', stem || '*')")
    )
    return masks.drop("stem")


def _find_term_spans(
    docs: DataFrame,
    term_docs: DataFrame,
    revealing_terms: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Return every occurrence of a revealing term with its offsets and mask.

    Each document is prefiltered by the hash buckets of its revealing terms, so few other words are
    exploded into rows. The bucket list is bounded, so it is fast to search for any number of terms.
    The final join removes false positives.
    """
    revealing_term_docs = lookup(term_docs, revealing_terms, "term", "left_semi")
    buckets = revealing_term_docs.groupBy(*KEY).agg(
        *named_columns(codes=f"collect_set(pmod(hash(term), {_TERM_HASH_BUCKETS}))")
    )
    bucket_lookup = broadcast_if_small(
        workspace.save(buckets).rows, "80 + 4 * size(codes)"
    )
    candidate_pattern = PiiPattern(
        _TERM_PATTERN,
        f"array_contains(codes, pmod(hash(lower(value)), {_TERM_HASH_BUCKETS}))",
    )
    matches = _find_pii_matches(
        lookup(with_doc_key(docs), bucket_lookup, list(KEY), "inner"),
        {TERM_KIND: candidate_pattern},
    )
    return lookup(
        matches.withColumn("term", lower("value")), revealing_terms, "term", "inner"
    )


def _collect_spans(spans: DataFrame, kinds: list[str]) -> DataFrame:
    """Collect each document's spans in order; ``covered`` is the maximum end of preceding spans."""
    rank = f"array_position(array({', '.join(map(literal, kinds))}), kind)"
    max_prev_end = f"""coalesce(max(end) OVER (
        PARTITION BY {", ".join(KEY)} ORDER BY start, rank
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0)"""
    span = "struct(start, rank, end, kind, mask, covered)"
    return (
        spans.withColumn("rank", expr(rank))
        .withColumn("covered", expr(max_prev_end))
        .filter(f"kind != '{TERM_KIND}' OR end > covered")
        .groupBy(*KEY)
        .agg(*named_columns(spans=f"sort_array(collect_list({span}))"))
    )


def _build_output_expressions(found: str) -> dict[str, str]:
    # UTF-32 is fixed-width, so slicing does not scan from the start of the text. Prepend a byte
    # order mark to each slice so the decoder does not strip one that is part of the text.
    def build_slice_expr(start: str, end: str) -> str:
        byte_slice = (
            f"substr(wide, int(4 * {start} + 1), int(4 * greatest({end} - {start}, 0)))"
        )
        return f"decode(concat(X'0000FEFF', {byte_slice}), 'UTF-32')"

    masked = f"""array_join(transform({found}.spans, span ->
        {build_slice_expr("span.covered", "span.start")} || IF(span.end > span.covered, span.mask, '')
    ), '') || {build_slice_expr(f"array_max({found}.spans.end)", "length(text)")}"""
    sanitized = let("wide", "encode(make_valid_utf8(text), 'UTF-32')", masked)
    spans = f"transform({found}.spans, span -> struct(span.kind, span.start, span.end))"
    return {
        "spans": f"coalesce({spans}, array())",
        "sanitized": f"IF({found} IS NULL, text, {sanitized})",
    }
