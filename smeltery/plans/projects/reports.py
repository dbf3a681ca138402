"""Reports on silver projects, tasks and clients.

Tasks are pre-aggregated by project or employee before any join to avoid skew. A project with a
third of all tasks is aggregated in parallel and then joined as a single row.
"""

from datetime import date

from pyspark.sql import DataFrame

from smeltery.functions.measures import percent
from smeltery.functions.parsing import parse_known_date, parse_string_list
from smeltery.functions.sql import literal, named_columns
from smeltery.operators.frames import with_expressions
from smeltery.operators.joins import as_of_join, select_distinct_keys, filter_by_parent
from smeltery.operators.ranking import max_row_per_key
from smeltery.plans.payroll.history import deduplicate_pay_changes
from smeltery.sources.workspace import materialize

_IS_DONE = "status = 'Done'"


def summarize_effort(tasks: DataFrame) -> DataFrame:
    """Return the task count and the sum and mean of estimated and actual hours."""
    return tasks.agg(
        *named_columns(
            tasks="count(*)",
            total_estimated_hours="sum(estimated_hours)",
            avg_estimated_hours="avg(estimated_hours)",
            total_actual_hours="sum(actual_hours)",
            avg_actual_hours="avg(actual_hours)",
        )
    )


def summarize_portfolio(projects: DataFrame) -> DataFrame:
    """Aggregate budget, cost, milestones and quality per department and status.

    Zero-filled values are excluded from the ratios and averages.
    """
    cost_filter = "FILTER (WHERE budget > 0 AND actual_cost > 0)"
    milestone_filter = "FILTER (WHERE total_milestones > 0)"
    return projects.groupBy("department_id", "status").agg(
        *named_columns(
            projects="count(*)",
            total_budget="sum(budget)",
            costed_projects=f"count(*) {cost_filter}",
            over_budget_projects="count_if(budget > 0 AND actual_cost > budget)",
            cost_budget_pct=percent(
                f"sum(actual_cost) {cost_filter}", f"sum(budget) {cost_filter}"
            ),
            milestone_pct=percent(
                f"sum(milestones_completed) {milestone_filter}",
                f"sum(total_milestones) {milestone_filter}",
            ),
            avg_quality="avg(quality_score) FILTER (WHERE quality_score > 0)",
            avg_utilization="avg(resource_utilization) FILTER (WHERE resource_utilization > 0)",
        )
    )


def summarize_task_progress(
    projects: DataFrame, tasks: DataFrame, as_of: date
) -> DataFrame:
    """Summarize each project's done, overdue and undated tasks, assignees and hours on a date."""
    measures = {
        "tasks": "count(*)",
        "done_tasks": f"count_if({_IS_DONE})",
        "overdue_tasks": f"count_if(NOT {_IS_DONE} AND due < {literal(as_of)})",
        "undated_tasks": f"count_if(NOT {_IS_DONE} AND due IS NULL)",
        "assignees": "count(DISTINCT assigned_to)",
        "estimated_hours": "sum(estimated_hours)",
        "actual_hours": "sum(actual_hours)",
    }
    parsed_tasks = with_expressions(tasks, due=parse_known_date("due_date"))
    task_totals = parsed_tasks.groupBy("project_id").agg(*named_columns(**measures))
    progress = select_distinct_keys(projects, "project_id").join(
        task_totals, "project_id", "left"
    )
    return with_expressions(
        progress.fillna(0, list(measures)), done_pct=percent("done_tasks", "tasks")
    )


def summarize_workload(employees: DataFrame, tasks: DataFrame) -> DataFrame:
    """Compare each employee's declared project count with their assigned workload."""
    declared_counts = employees.groupBy(*named_columns(employee_id="id")).agg(
        *named_columns(declared_projects="max(projects_assigned)")
    )
    measures = {
        "actual_projects": "count(DISTINCT project_id)",
        "tasks": "count(*)",
        "open_tasks": f"count_if(NOT {_IS_DONE})",
        "open_hours": f"sum(IF({_IS_DONE}, 0, estimated_hours))",
    }
    task_totals = tasks.groupBy(*named_columns(employee_id="assigned_to")).agg(
        *named_columns(**measures)
    )
    workload = declared_counts.join(task_totals, "employee_id", "left").fillna(
        0, list(measures)
    )
    return with_expressions(workload, project_gap="actual_projects - declared_projects")


def compute_labour_cost(
    tasks: DataFrame, history: DataFrame, hours_per_month: float
) -> DataFrame:
    """Compute labour cost per project using each assignee's salary as of the task creation date.

    Uses actual hours when available and falls back to estimated hours. Tasks without a known
    salary are grouped into one row per project with a null currency.
    """
    task_hours = tasks.selectExpr(
        "project_id",
        "assigned_to AS employee_id",
        f"{parse_known_date('created_date')} AS day",
        "IF(actual_hours > 0, actual_hours, estimated_hours) AS hours",
    )
    daily_hours = task_hours.groupBy("project_id", "employee_id", "day")
    daily_hours = materialize(
        daily_hours.agg(*named_columns(tasks="count(*)", hours="sum(hours)")), "work"
    )
    pay_changes = deduplicate_pay_changes(history).drop("department_id")
    hours_with_salary = as_of_join(
        daily_hours, pay_changes, "employee_id", "day", "valid_from"
    )
    return hours_with_salary.groupBy("project_id", "currency").agg(
        *named_columns(
            tasks="sum(tasks)",
            hours="sum(hours)",
            labour_cost=f"sum(hours * double(salary)) / {literal(hours_per_month)}",
        )
    )


def summarize_manager_accounts(clients: DataFrame, projects: DataFrame) -> DataFrame:
    """Summarize clients, contract value at risk of churn and projects per account manager."""
    order_by = ["contract_value", "account_manager_id", "churn_risk_score"]
    unique_clients = max_row_per_key(clients.select("id", *order_by), ["id"], order_by)
    project_totals = projects.groupBy(*named_columns(id="client_id")).agg(
        *named_columns(projects="count(*)", budget="sum(budget)")
    )
    enriched_clients = unique_clients.join(project_totals, "id", "left")
    return enriched_clients.groupBy("account_manager_id").agg(
        *named_columns(
            clients="count(*)",
            contract_value="sum(contract_value)",
            value_at_risk="sum(contract_value * double(churn_risk_score))",
            projects="coalesce(sum(projects), 0)",
            project_budget="coalesce(sum(budget), 0)",
            clients_without_projects="count_if(projects IS NULL)",
        )
    )


def find_tech_stack_gaps(
    projects: DataFrame, departments: DataFrame, employees: DataFrame
) -> DataFrame:
    """Check each project technology against the department's stack and count skilled employees."""
    join_keys = ["department_id", "technology"]

    def count_ids_by_technology(
        df: DataFrame, technologies_expr: str, alias: str
    ) -> DataFrame:
        exploded = df.selectExpr(
            "department_id", "id", f"explode({technologies_expr}) AS technology"
        )
        return exploded.groupBy(*join_keys).agg(
            *named_columns(**{alias: "count(DISTINCT id)"})
        )

    tech_stacks = departments.selectExpr(
        "id AS department_id",
        f"explode({parse_string_list('tech_stack')}) AS technology",
    )
    coverage = (
        count_ids_by_technology(projects, "array_distinct(technologies)", "projects")
        .join(
            tech_stacks.distinct().selectExpr("*", "true AS in_stack"),
            join_keys,
            "left",
        )
        .join(
            count_ids_by_technology(
                employees, parse_string_list("skills"), "skilled_employees"
            ),
            join_keys,
            "left",
        )
        .fillna({"in_stack": False, "skilled_employees": 0})
    )
    return filter_by_parent(coverage, "department_id", departments)
