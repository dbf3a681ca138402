"""Entry points for a full lake refresh."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.company import load_sources_with_rules
from smeltery.functions.sql import literal, array_of_structs
from smeltery.lake import Lake, open_tables
from smeltery.plans.refresh import jobs


def lake_refresh(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest all sources, rebuild every layer of the lake, and report each job's row counts."""
    lake = Lake.at(spark, lake_dir)
    jobs.land_sources(open_tables(spark, data_dir), lake)
    return jobs.outcomes_to_df(spark, jobs.refresh_lake(lake)).drop("seconds", "error")


def validated_lake_refresh(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Rebuild the lake with value, foreign key and date rules; return counts per validated table."""
    lake = Lake.at(spark, lake_dir)
    specs = load_sources_with_rules(rules_file)
    jobs.land_sources(open_tables(spark, data_dir), lake)
    errors = [
        f"{outcome.job}: {outcome.error}"
        for outcome in jobs.refresh_lake(lake, specs)
        if outcome.error
    ]
    if errors:
        raise RuntimeError("\n".join(["the refresh is incomplete", *errors]))
    validation_counts = {
        spec.name: lake.silver_table(spec).notes.get("validation") for spec in specs
    }
    rows_expr = array_of_structs(
        {"table_name": literal(table)}
        | {name: f"{count}L" for name, count in counts.items()}
        for table, counts in validation_counts.items()
        if counts
    )
    return spark.sql(f"SELECT inline({rows_expr})")
