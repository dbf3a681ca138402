"""The department reporting hierarchy and the project collaboration graph."""

from pyspark.sql import DataFrame

from smeltery.functions.sql import named_columns
from smeltery.operators.frames import with_expressions
from smeltery.operators.graph import select_anchor, connected_components
from smeltery.operators.hierarchy import roll_up, trace_roots
from smeltery.operators.joins import lookup, filter_by_parent
from smeltery.sources.workspace import materialize


def build_reporting_chain(
    departments: DataFrame, raw_employees: DataFrame
) -> DataFrame:
    """Return each department's parent, root and depth, with a ``state`` explaining a missing root.

    A department's parent is the department its manager works in. Managers are looked up in the raw
    employees table, so dropping one for an unrelated missing value does not break the chain.
    """
    department_managers = departments.groupBy(*named_columns(node="id")).agg(
        *named_columns(id="min(manager_id)")
    )
    managers = filter_by_parent(
        raw_employees.select("id", "department_id"), "id", department_managers
    )
    manager_home_departments = (
        filter_by_parent(managers, "department_id", departments)
        .groupBy("id")
        .agg(*named_columns(home="min(department_id)"))
    )
    edges = lookup(department_managers, manager_home_departments, "id").selectExpr(
        "node", "nullif(home, node) AS parent"
    )
    return trace_roots(edges).selectExpr(
        "node AS department_id",
        "parent AS parent_id",
        "root AS top_id",
        "int(depth) AS depth",
        "CASE WHEN root IS NOT NULL THEN 'rooted' WHEN in_cycle THEN 'in_cycle' "
        "ELSE 'below_cycle' END AS state",
    )


def compute_subtree_totals(
    reporting_chain: DataFrame, employees: DataFrame
) -> DataFrame:
    """Roll up headcount and salary for each rooted subtree from :func:`build_reporting_chain`."""
    employee_totals = employees.groupBy("department_id").agg(
        *named_columns(employees="count(*)", salary="sum(salary)")
    )
    rooted_departments = reporting_chain.filter("state = 'rooted'").join(
        employee_totals, "department_id", "left"
    )
    direct_totals = materialize(
        rooted_departments.fillna(0, ["employees", "salary"]), "departments"
    )
    forest = direct_totals.selectExpr(
        "department_id AS node",
        "parent_id AS parent",
        "1L AS departments",
        "depth AS deepest",
        "employees AS total_employees",
        "salary AS total_salary",
    )
    sum_aggs = dict.fromkeys(["departments", "total_employees", "total_salary"], "sum")
    subtree_totals = roll_up(forest, {**sum_aggs, "deepest": "max"}).withColumnRenamed(
        "node", "department_id"
    )
    return direct_totals.join(subtree_totals, "department_id").selectExpr(
        "department_id",
        "departments",
        "deepest - depth AS levels_below",
        "employees AS own_employees",
        "total_employees",
        "total_salary",
    )


def find_collaboration_groups(tasks: DataFrame) -> DataFrame:
    """Return each assignee's connected component in the shared-project graph, with its size.

    Project members are linked to a single anchor member rather than pairwise, so the graph has at
    most one edge per assignment regardless of project size.
    """
    assignments = tasks.selectExpr("project_id", "assigned_to AS node").distinct()
    anchors = assignments.groupBy("project_id").agg(
        *named_columns(anchor=select_anchor("node"))
    )
    node_anchor_pairs = lookup(assignments, anchors, "project_id", "inner").select(
        "node", "anchor"
    )
    edges = materialize(node_anchor_pairs, "assignments")
    nodes = edges.groupBy("node").agg(
        *named_columns(anchored_projects="count_if(node = anchor)")
    )
    members = with_expressions(
        nodes.join(connected_components(edges), "node", "left"),
        group_id="coalesce(component, node)",
    )
    group_sizes = members.groupBy("group_id").agg(
        *named_columns(
            group_employees="count(*)", group_projects="sum(anchored_projects)"
        )
    )
    return lookup(
        members.selectExpr("node AS employee_id", "group_id"),
        group_sizes,
        "group_id",
        "inner",
    )
