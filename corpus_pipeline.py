"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the corpus directory. Every stage
except the last preserves its input columns. See the underlying operators for how null ids and
texts, duplicate rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from smeltery.llm.contamination import drop_contaminated
from smeltery.llm.language import fit_language_model, filter_by_language_score
from smeltery.llm.lines import strip_common_lines
from smeltery.llm.queries import plan_sequences, read_table
from smeltery.llm.similarity import drop_near_duplicates
from smeltery.sources.workspace import Workspace, materialize, owning_workspace


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores low in every fitted language."""
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars``. Rows left with empty text are kept."""
    return strip_common_lines(docs).withColumn("n_chars", length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Blank texts never match."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with token ids and position in a 2,048-token sequence."""
    return plan_sequences(docs, keep_ids=True)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_common_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    Intermediate tables are written to the cluster's shared directory, and each is deleted once the
    next is complete. A stage's scratch data is deleted when the stage finishes.
    """
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    previous_path = None
    with Workspace(spark, "corpus") as workspace:
        for name, stage in cleaning_stages:
            with owning_workspace(spark, name):
                stage_output = workspace.save(stage(spark, docs, sf_dir))
            if previous_path:
                workspace.remove(previous_path)
            docs, previous_path = stage_output.rows, stage_output.path
        return materialize(last_stage(spark, docs, sf_dir), last_name)
