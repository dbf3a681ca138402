"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from smeltery.catalog import QUERIES
from smeltery.operators.joins import find_hot_keys, lookup
from smeltery.session import session_settings
from tests.support import get_final_plan


@pytest.fixture
def plan_of(spark, test_data):
    def get_query_plan(name: str) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
            return get_final_plan(QUERIES[name](spark, str(test_data / "sf0.001")))

    return get_query_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, how):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.shuffle.partitions": "32",
    }
    fact_df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "rand(1) AS x"
    )
    counts_df = fact_df.where("key < 200000").groupBy("key").count()
    with session_settings(spark, skew_join_conf):
        joined_df = lookup(fact_df, counts_df, "key", how)
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").max().groupBy().max()
        )


def test_salting_mitigates_skew_hidden_by_shuffle_compression(spark):
    fact_df = spark.range(0, 90_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(90_000).toDF("key")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }

    def get_max_partition_rows(hot_keys) -> int:
        df = lookup(fact_df, lookup_df, "key", hot=hot_keys).selectExpr(
            "spark_partition_id() AS task"
        )
        return max(count for _, count in df.groupBy("task").count().collect())

    with session_settings(spark, shuffle_join_conf):
        assert get_max_partition_rows(None) > 30_000
        assert get_max_partition_rows(find_hot_keys(fact_df, "key")) < 10_000


def test_salted_join_preserves_column_pruning(spark, test_data):
    tasks_df = spark.read.parquet(str(test_data / "sf0.001/tasks.parquet"))
    joined_df = lookup(
        tasks_df,
        tasks_df.select("project_id").distinct(),
        "project_id",
        "inner",
        {0: 4},
    )
    assert "description" not in get_final_plan(joined_df.select("id"))


def test_quality_report_scans_each_source_once(plan_of):
    assert plan_of("quality_report").count("FileScan") == 6


def test_mart_prunes_columns_pushes_down_filters_and_aggregates_before_join(plan_of):
    plan = plan_of("budget_metrics")
    columns = " ".join(re.findall(r"ReadSchema: (\S+)", plan))
    assert "salary" in columns and not re.search("email|skills|description", columns)
    assert "IsNotNull(manager_id)" in plan
    assert plan.index("Join") < plan.index("partial_sum(projects_assigned")


def test_top_performers_applies_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit.*Partial", plan_of("top_performers_by_department")
    )


@pytest.mark.parametrize(
    "name, parser",
    [
        ("scan_json_typed", "from_json"),
        ("read_by_extension", "from_json"),
        ("scan_csv_typed", "from_csv"),
    ],
)
def test_raw_file_is_parsed_once(plan_of, name, parser):
    assert plan_of(name).count(f"{parser}(") == 1


@pytest.mark.parametrize(
    "name",
    [
        "department_rankings",
        "regional_rollup",
        "unknown_value_monitor",
        "worst_columns",
        "salary_outliers",
        "monthly_payroll",
        "project_labour_cost",
        "client_name_matches",
        "columns_missing_together",
    ],
)
def test_plan_avoids_cross_joins_python_udfs_and_unpartitioned_windows(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoop|Python|Pandas", plan)
    assert not re.search(r"windowspecdefinition\((specified|[^,]+ (ASC|DESC))", plan)


def find_table_scans(plans: list[str], path: str) -> list[str]:
    """Return the FileScan lines in `plans` whose location ends with `path`."""
    lines = (line for plan in plans for line in plan.splitlines())
    return [line for line in lines if "FileScan" in line and f"{path}]" in line]


def test_upsert_scans_keys_once_and_prunes_partitions_for_rewrite(
    spark, test_data, lake, executed
):
    QUERIES["silver_employees_upsert"](spark, str(test_data / "sf0.001"), lake.root)
    key_scan, rewrite_scan = find_table_scans(executed, "silver/employees")
    assert "ReadSchema: struct<id:string,department_id:string>" in key_scan
    assert "dynamicpruning" in rewrite_scan


def test_rejected_row_values_are_nulled_before_shuffle(spark, test_data, executed):
    QUERIES["silver_employees"](spark, str(test_data / "sf0.001"))
    shuffle_input = (
        executed[-1].partition("REBALANCE_PARTITIONS_BY_COL")[2].splitlines()[1]
    )
    assert re.search(r"if \(_complete#\d+\) .* else null AS skills", shuffle_input)


@pytest.mark.usefixtures("without_broadcasts")
def test_incremental_refresh_aggregates_only_affected_departments(
    spark, test_data, lake, executed
):
    QUERIES["gold_incremental_refresh"](spark, str(test_data / "sf0.001"), lake.root)
    _, refresh_plan = (
        plan for plan in executed if "partial_sum(projects_assigned" in plan
    )
    assert "LeftSemi" in refresh_plan.partition("partial_sum(projects_assigned")[2]


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "name, scans",
    [
        ("foreign_key_check", 3),
        ("cascading_task_integrity", 2),
        ("project_labour_cost", 1),
    ],
)
def test_hot_key_detection_scans_tasks_at_most_once(
    spark, test_data, executed, name, scans
):
    QUERIES[name](spark, str(test_data / "sf0.001")).collect()
    assert len(find_table_scans(executed, "tasks.parquet")) == scans


def test_broadcast_join_skips_hot_key_detection(spark, test_data, executed):
    QUERIES["foreign_key_check"](spark, str(test_data / "sf0.001"))
    assert len(find_table_scans(executed, ".parquet")) == 12


@pytest.mark.usefixtures("without_broadcasts")
def test_joining_two_aggregates_adds_no_shuffle(plan_of):
    assert plan_of("experience_and_work_life").count("Exchange") == 2


def test_four_rankings_share_one_join(spark, test_data, executed):
    QUERIES["department_rankings"](spark, str(test_data / "sf0.001")).collect()
    # One join attaches the ranks; the other adds the offset for each range partition.
    assert len(re.findall(r"(?:Hash|Merge)Join", executed[-1])) == 2
