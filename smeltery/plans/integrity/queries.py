"""Data integrity checks across the source tables."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.company import (
    CLIENTS,
    DEPARTMENTS,
    EMPLOYEES,
    FOREIGN_KEYS,
    PROJECTS,
    SOURCES,
    TASKS,
    load_sources_with_rules,
)
from smeltery.lake import Lake, open_tables, read_silver_tables
from smeltery.operators.frames import prepend_literal_columns, union_all
from smeltery.plans.integrity import keys, values
from smeltery.plans.silver.validation import find_disallowed_values
from smeltery.rules import ForeignKey, TableSpec
from smeltery.session import run_concurrently


def foreign_key_check(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write each foreign key's valid and orphaned rows to separate partitions and count them."""
    tables = open_tables(spark, data_dir)
    lake = Lake.at(spark, lake_dir)

    def classify_rows(child: TableSpec) -> dict[str, DataFrame]:
        child_keys = (key for key in FOREIGN_KEYS if key.child is child)
        parents = {
            key.column: (tables.raw(key.parent), key.parent) for key in child_keys
        }
        return keys.with_parent_states(tables.silver(child), parents)

    children = dict.fromkeys(key.child for key in FOREIGN_KEYS)
    classified = dict(
        zip(children, run_concurrently(spark, classify_rows, children), strict=True)
    )

    def check_foreign_key(key: ForeignKey) -> DataFrame:
        table = lake.table("integrity", f"{key.child.silver_name}_by_{key.column}")
        table.write(
            classified[key.child][key.column], ["parent_state"], rebalance=False
        )
        return prepend_literal_columns(
            keys.count_orphans(table.read(), key.column),
            child_table=key.child.name,
            child_column=key.column,
            parent_table=key.parent.name,
        )

    return union_all(run_concurrently(spark, check_foreign_key, FOREIGN_KEYS))


def cascading_task_integrity(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate each task's full foreign key chain and write the tasks partitioned by validity."""
    inputs = read_silver_tables(
        spark, data_dir, TASKS, PROJECTS, EMPLOYEES, DEPARTMENTS, CLIENTS
    )
    table = Lake.at(spark, lake_dir).table("integrity", "tasks")
    table.write(keys.with_task_states(*inputs), ["is_valid"], rebalance=False)
    return table.read().selectExpr(
        "id", "project_id", "assigned_to", "project_state", "assignee_state", "is_valid"
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate ids in each source, distinguishing exact duplicates from conflicts."""
    tables = open_tables(spark, data_dir)

    def find_duplicates(spec: TableSpec) -> DataFrame:
        return prepend_literal_columns(
            keys.find_duplicate_keys(tables.raw(spec)), table_name=spec.name
        )

    return union_all(run_concurrently(spark, find_duplicates, SOURCES))


def employee_loss_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the employees and salaries dropped at each step between raw and gold."""
    tables = open_tables(spark, data_dir)
    return keys.build_row_loss_funnel(tables.raw(EMPLOYEES), tables.raw(DEPARTMENTS))


def department_headcount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each department's declared headcount with its employee records."""
    tables = open_tables(spark, data_dir)
    return keys.check_headcounts(tables.silver(DEPARTMENTS), tables.raw(EMPLOYEES))


def value_rule_violations(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine raw rows with invalid amounts, scores or dates, and count violations per rule."""
    tables = open_tables(spark, data_dir)
    checks = [
        (tables.raw(spec), spec, rules) for spec, rules in values.VALUE_RULES.items()
    ]
    quarantine = Lake.at(spark, lake_dir).table("quarantine", "rule_violations")
    quarantine.write(
        union_all(values.list_violations(*check) for check in checks), ["rule"]
    )
    return union_all(values.count_violations(*check) for check in checks)


def allowed_value_violations(
    spark: SparkSession, data_dir: str, rules_file: str | None = None
) -> DataFrame:
    """List disallowed status and priority values with their suggested corrections."""
    tables = open_tables(spark, data_dir)
    return union_all(
        prepend_literal_columns(
            find_disallowed_values(tables.silver(spec), spec), table_name=spec.name
        )
        for spec in load_sources_with_rules(rules_file)
        if spec.allowed
    )


def type_conformance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the strings that cannot be parsed as their column's expected date or numeric type."""
    tables = open_tables(spark, data_dir)
    return union_all(
        prepend_literal_columns(
            values.check_types(tables.raw(spec), expected_types), table_name=spec.name
        )
        for spec, expected_types in values.EXPECTED_TYPES.items()
    )
