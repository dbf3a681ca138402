"""Primary and foreign key checks. Cleaning only validates that a key is present."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from smeltery.company import DEPARTMENTS, EMPLOYEES
from smeltery.functions.measures import percent
from smeltery.functions.parsing import parse_truncated_integer
from smeltery.functions.sql import literal, named_columns, names_where, quote
from smeltery.operators.cleaning import (
    meets_requirements,
    missing_conditions,
    drop_incomplete_rows,
)
from smeltery.operators.frames import aggregate_to_rows, with_expressions
from smeltery.operators.joins import (
    flag_has_parent,
    find_hot_keys_for_lookups,
    lookup,
    skewed_lookup,
)
from smeltery.rules import TableSpec
from smeltery.sources.workspace import materialize


def _get_raw_id_status(raw: DataFrame, spec: TableSpec, id_alias: str) -> DataFrame:
    """Return each raw id as ``id_alias``, with ``_kept`` true if any of its rows pass cleaning."""
    rows_with_id = drop_incomplete_rows(raw, ["id"], spec.placeholders)
    return rows_with_id.groupBy(*named_columns(**{id_alias: "id"})).agg(
        *named_columns(_kept=f"any({meets_requirements(raw, spec)})")
    )


def with_parent_states(
    child: DataFrame, raw_parents: Mapping[str, tuple[DataFrame, TableSpec]]
) -> dict[str, DataFrame]:
    """Map each foreign key column to the child rows with a ``parent_state`` column added.

    The state is 'valid', 'rejected' if cleaning dropped the parent, or 'absent' if the parent is
    not in the raw table.
    """
    state_expr = (
        "CASE WHEN _kept THEN 'valid' WHEN NOT _kept THEN 'rejected' ELSE 'absent' END"
    )
    parents = {
        column: _get_raw_id_status(*parent, column)
        for column, parent in raw_parents.items()
    }
    return {
        column: lookup(child, parents[column], column, hot=hot_keys).selectExpr(
            "* EXCEPT (_kept)", f"{state_expr} AS parent_state"
        )
        for column, hot_keys in find_hot_keys_for_lookups(child, parents).items()
    }


def count_orphans(df: DataFrame, foreign_key: str) -> DataFrame:
    """Aggregate a result of :func:`with_parent_states` into one row of valid and orphan counts."""
    is_orphan = "parent_state != 'valid'"
    return df.agg(
        *named_columns(
            child_rows="count(*)",
            valid_rows=f"count_if(NOT {is_orphan})",
            orphan_rows=f"count_if({is_orphan})",
            orphan_keys=f"count(DISTINCT IF({is_orphan}, {quote(foreign_key)}, NULL))",
            rejected_parent_rows="count_if(parent_state = 'rejected')",
        )
    )


def with_task_states(
    tasks: DataFrame,
    projects: DataFrame,
    employees: DataFrame,
    departments: DataFrame,
    clients: DataFrame,
) -> DataFrame:
    """Add the state of each silver task's project and assignee, and whether both are valid.

    Each state is 'absent', 'orphaned' if the parent exists but its department or client does not,
    or 'valid'. Parents are validated first, so the tasks table needs only two joins.
    """

    def get_parent_states(
        parents: DataFrame, key: str, state_column: str, valid_condition: str
    ) -> DataFrame:
        state_exprs = {state_column: f"IF(any({valid_condition}), 'valid', 'orphaned')"}
        flagged = flag_has_parent(
            parents, "department_id", departments, "has_department"
        )
        return flagged.groupBy(*named_columns(**{key: "id"})).agg(
            *named_columns(**state_exprs)
        )

    project_keys = projects.select("id", "department_id", "client_id").distinct()
    employee_keys = employees.select("id", "department_id").distinct()
    flagged_projects = flag_has_parent(project_keys, "client_id", clients, "has_client")
    project_states = get_parent_states(
        flagged_projects, "project_id", "project_state", "has_department AND has_client"
    )
    assignee_states = get_parent_states(
        employee_keys, "assigned_to", "assignee_state", "has_department"
    )
    hot_keys = find_hot_keys_for_lookups(
        tasks, {"project_id": project_states, "assigned_to": assignee_states}
    )
    joined = lookup(tasks, project_states, "project_id", hot=hot_keys["project_id"])
    joined = lookup(joined, assignee_states, "assigned_to", hot=hot_keys["assigned_to"])
    return with_expressions(
        joined.fillna("absent", ["project_state", "assignee_state"]),
        is_valid="project_state = 'valid' AND assignee_state = 'valid'",
    )


def find_duplicate_keys(raw: DataFrame, key: str = "id") -> DataFrame:
    """Return duplicate keys with their row count, distinct ``versions`` and conflicting columns.

    A key-only count finds the duplicates first, so full rows are compared only for those keys.
    Identical rows are combined before each shuffle, and a key's rows are never collected.
    """
    rows_with_key = drop_incomplete_rows(raw, [key])
    counts = rows_with_key.groupBy(quote(key)).agg(*named_columns(_rows="count(*)"))
    # Materialize the keys so their size is known and a small set can be broadcast to avoid a shuffle.
    duplicate_keys = materialize(counts.filter("_rows > 1").drop("_rows"), "repeated")
    versions = (
        skewed_lookup(rows_with_key, duplicate_keys, key, "left_semi")
        .groupBy(*map(quote, raw.columns))
        .agg(*named_columns(_copies="count(*)"))
    )
    # Wrap values in a struct so min and max do not ignore nulls.
    conflict_conditions = {
        name: f"min(struct({quote(name)})) != max(struct({quote(name)}))"
        for name in raw.columns
        if name != key
    }
    return versions.groupBy(quote(key)).agg(
        *named_columns(
            row_count="sum(_copies)",
            versions="count(*)",
            conflicting_columns=names_where(conflict_conditions),
        )
    )


def build_row_loss_funnel(
    raw_employees: DataFrame, raw_departments: DataFrame
) -> DataFrame:
    """Report the employee rows and total salary dropped at each step from raw to gold."""
    missing = missing_conditions(raw_employees, EMPLOYEES.required)
    missing_cases = " ".join(
        f"WHEN {condition} THEN 'missing_{name}'" for name, condition in missing.items()
    )
    employee_totals = raw_employees.groupBy(
        "department_id", *named_columns(gap=f"CASE {missing_cases} END")
    ).agg(*named_columns(employees="count(*)", salary="sum(salary)"))
    classified = with_expressions(
        lookup(
            employee_totals,
            _get_raw_id_status(raw_departments, DEPARTMENTS, "department_id"),
            "department_id",
        ),
        outcome="""CASE
            WHEN gap IS NOT NULL THEN gap
            WHEN _kept THEN 'reaches_gold'
            WHEN NOT _kept THEN 'department_rejected'
            ELSE 'department_absent' END""",
    )
    outcomes = [f"missing_{name}" for name in missing]
    outcomes += ["department_absent", "department_rejected", "reaches_gold"]

    def sum_for_outcome(column: str, outcome: str) -> str:
        return f"coalesce(sum({column}) FILTER (WHERE outcome = '{outcome}'), 0)"

    steps = (
        {
            "step": str(step),
            "outcome": literal(outcome),
            "employees": sum_for_outcome("employees", outcome),
            "share_pct": percent(
                sum_for_outcome("employees", outcome), "sum(employees)"
            ),
            "total_salary": sum_for_outcome("salary", outcome),
        }
        for step, outcome in enumerate(outcomes, 1)
    )
    return aggregate_to_rows(classified, steps)


def check_headcounts(departments: DataFrame, raw_employees: DataFrame) -> DataFrame:
    """Reconcile each silver department's declared headcount with its distinct employee counts."""
    declared_counts = departments.groupBy(*named_columns(department_id="id")).agg(
        *named_columns(declared=f"max({parse_truncated_integer('headcount')})")
    )
    actual_counts = (
        drop_incomplete_rows(raw_employees, ["id", "department_id"])
        .groupBy("department_id", "id")
        .agg(
            *named_columns(kept=f"any({meets_requirements(raw_employees, EMPLOYEES)})")
        )
        .groupBy("department_id")
        .agg(
            *named_columns(raw_employees="count(*)", silver_employees="count_if(kept)")
        )
    )
    joined = declared_counts.join(actual_counts, "department_id", "left")
    return with_expressions(
        joined.fillna(0, ["raw_employees", "silver_employees"]),
        difference="try_subtract(raw_employees, declared)",
        agrees="raw_employees = declared",
    )
