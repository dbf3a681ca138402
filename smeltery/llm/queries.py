"""Queries that run each text operator over a full corpus table with production settings.

A corpus folder contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings``. Texts, spans and token ids are reported as digests so runs are cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from smeltery.functions.sql import literal, named_columns, array_of_structs
from smeltery.llm.contamination import find_contamination
from smeltery.llm.language import fit_language_model, identify_languages
from smeltery.llm.lines import drop_common_lines
from smeltery.llm.packing import Vocabulary, tokenize_and_chunk, pack
from smeltery.llm.privacy import PII_PATTERNS, TERM_KIND, sanitize
from smeltery.llm.quality import fit_quality_model, score_quality
from smeltery.llm.search import quantize, top_k
from smeltery.llm.similarity import group_near_duplicates
from smeltery.llm.toxicity import fit_severity_model_from_flags, score_severity
from smeltery.llm.urls import apply_url_rules

# URL filtering rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

VOCABULARY = Vocabulary("word_bpe_49k.json", end_id=1, drops_white_space=True)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> str:
    return f"(crc32(string(doc_id)) % {num_folds} <=> {fold})"


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, defaulting to allow."""
    columns = ("host", "path", "verdict")
    rules_expr = array_of_structs(
        dict(zip(columns, map(literal, rule), strict=True)) for rule in URL_RULES
    )
    verdicts = apply_url_rules(
        read_table(spark, sf_dir, "pages"), spark.sql(f"SELECT inline({rules_expr})")
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by inner product for every hundredth embedding."""
    vectors = quantize(read_table(spark, sf_dir, "embeddings"))
    return top_k(vectors.filter("vec_id % 100 = 0"), vectors)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels for evaluation."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(1, 3)
    labels = read_table(spark, sf_dir, "labels").filter(f"NOT {held_out}")
    scored = score_quality(
        docs, fit_quality_model(docs, labels.select("doc_id", "quality"))
    )
    return scored.select(
        "doc_id",
        *named_columns(
            held_out=held_out, score="quality", predicted="int(quality >= 0.5)"
        ),
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's PII counts and the spans of PII and of terms that reveal it."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    counts = {
        f"n_{kind}": f"bigint(size(filter(spans, s -> s.kind = '{kind}')))"
        for kind in PII_PATTERNS
    }
    entity_spans = f"filter(spans, s -> s.kind != '{TERM_KIND}')"
    return sanitize(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *named_columns(
            **counts,
            base_sha256=f"sha2({format_spans(entity_spans)}, 256)",
            spans=format_spans("spans"),
            sanitized_sha256="sha2(coalesce(sanitized, ''), 256)",
        ),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 2,048 tokens."""
    return plan_sequences(read_table(spark, sf_dir, "documents"))


def plan_sequences(docs: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Return each piece's placement and checksum, plus its token ids if ``keep_ids`` is set."""
    pieces = tokenize_and_chunk(docs, VOCABULARY).withColumn("ids_crc32", crc32("ids"))
    metadata_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    token_cols = ["ids"] * keep_ids
    packed = pack(pieces.select(*metadata_cols, *token_cols), docs)
    return packed.select(*metadata_cols, "sequence_id", "offset", *token_cols)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grade each document's toxicity from 0 to 3, holding out a fifth of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, 5)
    flags = (
        read_table(spark, sf_dir, "labels")
        .filter(f"NOT {held_out}")
        .select("doc_id", "toxic")
    )
    return score_severity(docs, fit_severity_model_from_flags(docs, flags)).select(
        "doc_id",
        "toxic",
        "severity",
        "grade",
        "toxic_probability",
        *named_columns(held_out=held_out),
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    grouped = group_near_duplicates(read_table(spark, sf_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and identify the overlapping items."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's language, holding out a quarter of the documents for evaluation."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(f"NOT {held_out}"))
    )
    return predictions.select(
        "doc_id",
        *named_columns(held_out=held_out, lang_pred="language", score="language_score"),
    )


def common_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and report per-document line counts."""
    return drop_common_lines(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )
