"""Recover employee rows rejected during cleaning by backfilling values from other tables."""

from pyspark.sql import DataFrame

from smeltery.company import CHANGE_ORDER, EMPLOYEES
from smeltery.functions.sql import named_columns, names_where
from smeltery.operators.cleaning import (
    meets_requirements,
    missing_conditions,
    drop_incomplete_rows,
    to_silver,
)
from smeltery.operators.frames import with_expressions
from smeltery.operators.joins import select_distinct_keys, skewed_lookup
from smeltery.plans.maintenance.changes import append_silver
from smeltery.plans.payroll.history import deduplicate_pay_changes
from smeltery.sources.tables import StoredTable
from smeltery.sources.workspace import Workspace

BACKFILL_COLUMNS = [name for name in EMPLOYEES.required if name != "id"]

# Values derived from salary history: the latest change's department and the first change's date.
_HISTORY_BACKFILL_EXPRS = {
    "department_id": "max_by(department_id, valid_from)",
    "hire_date": "string(min(valid_from))",
}


def backfill_rejected_rows(
    raw_df: DataFrame, raw_updates_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Return each rejected row as ``raw``, with its required columns backfilled where possible.

    Missing values come from the id's latest update that has a value, falling back to the silver
    salary history; ``from_updates`` and ``from_history`` list the columns filled from each. The
    ``outcome`` is 'no_id', 'already_present' (another row with that id passes cleaning),
    'incomplete' or 'recovered'. The lookup data is first combined into one row per id, so the
    rejected rows are joined only once.
    """
    update_missing_exprs = missing_conditions(raw_updates_df, BACKFILL_COLUMNS)
    order_by = ", ".join(CHANGE_ORDER)
    update_exprs = {
        f"updated_{name}": f"max_by({name}, struct({order_by})) FILTER (WHERE NOT {update_missing_exprs[name]})"
        for name in BACKFILL_COLUMNS
    }
    history_exprs = {
        f"paid_{name}": _HISTORY_BACKFILL_EXPRS.get(name, "string(NULL)")
        for name in BACKFILL_COLUMNS
    }
    update_values_df = (
        drop_incomplete_rows(raw_updates_df, ["id"])
        .groupBy("id")
        .agg(*named_columns(**update_exprs))
    )
    history_values_df = (
        deduplicate_pay_changes(history_df)
        .groupBy(*named_columns(id="employee_id"))
        .agg(*named_columns(**history_exprs))
    )
    valid_ids_df = with_expressions(
        select_distinct_keys(
            raw_df.filter(meets_requirements(raw_df, EMPLOYEES)), "id"
        ),
        present="true",
    )
    lookup_df = update_values_df.join(history_values_df, "id", "full").join(
        valid_ids_df, "id", "full"
    )

    missing_exprs = missing_conditions(raw_df, EMPLOYEES.required)
    normalized_exprs = {
        name: f"IF({condition}, NULL, {name})"
        for name, condition in missing_exprs.items()
    }
    rejected_df = raw_df.filter(f"NOT {meets_requirements(raw_df, EMPLOYEES)}").select(
        *named_columns(**normalized_exprs, raw="struct(*)")
    )
    backfill_exprs = {
        name: f"coalesce({name}, updated_{name}, paid_{name})"
        for name in BACKFILL_COLUMNS
    }
    filled_from_updates = {
        name: f"{name} IS NULL AND updated_{name} IS NOT NULL"
        for name in BACKFILL_COLUMNS
    }
    filled_from_history = {
        name: f"coalesce({name}, updated_{name}) IS NULL AND paid_{name} IS NOT NULL"
        for name in BACKFILL_COLUMNS
    }
    outcome_expr = f"""CASE
        WHEN id IS NULL THEN 'no_id'
        WHEN present THEN 'already_present'
        WHEN {" OR ".join(f"{expr} IS NULL" for expr in backfill_exprs.values())} THEN 'incomplete'
        ELSE 'recovered' END"""
    lineage_exprs = {
        "from_updates": names_where(filled_from_updates),
        "from_history": names_where(filled_from_history),
    }
    return skewed_lookup(rejected_df, lookup_df, "id").select(
        "id",
        *named_columns(**backfill_exprs, **lineage_exprs, outcome=outcome_expr),
        "raw",
    )


def reprocess_rejected_rows(
    backfilled_df: DataFrame, employees: StoredTable, quarantine: StoredTable
) -> int:
    """Append recovered rows to silver, quarantine the rest and return the number appended.

    Ids already in silver, from an earlier run or an upsert, are left unchanged.
    """
    quarantine.write(
        backfilled_df.filter("outcome != 'recovered'").select("raw.*", "outcome")
    )
    columns = (
        name if name in BACKFILL_COLUMNS else f"raw.{name}"
        for name in EMPLOYEES.columns
    )
    recovered_df = to_silver(
        backfilled_df.filter("outcome = 'recovered'").select(*columns), EMPLOYEES
    )
    employees.recover()
    with Workspace(employees.spark, "recovery") as workspace:
        existing_ids_df = select_distinct_keys(employees.read(), "id")
        inserts = workspace.save(
            skewed_lookup(recovered_df, existing_ids_df, "id", "left_anti")
        )
        return (
            append_silver(employees, EMPLOYEES, inserts.rows) if inserts.counted else 0
        )
