"""Schemas, cleaning rules and foreign keys for the company's source tables.

Columns are listed in the same order as in the source files.
"""

import json
from datetime import date
from importlib import resources
from pathlib import Path

from smeltery.rules import Defaults, Feed, ForeignKey, TableSpec, apply_rules

DEPARTMENTS = TableSpec(
    name="departments",
    export="departments.csv",
    date_column="founded_date",
    columns={
        "id": "string",
        "name": "string",
        "budget": "string",
        "location": "string",
        "manager_id": "string",
        "headcount": "string",
        "founded_date": "string",
        "description": "string",
        "tech_stack": "string",
        "quarterly_budget": "string",
        "yearly_revenue": "string",
        "cost_center": "string",
        "region": "string",
        "office_size": "string",
        "last_audit_date": "string",
    },
    required=("id", "manager_id"),
    defaults=Defaults(
        dates=("founded_date", "last_audit_date"),
        floats=("budget", "quarterly_budget", "yearly_revenue"),
        integers=("headcount", "office_size"),
        strings=("location", "description", "region"),
        lists=("tech_stack",),
    ),
    journaled=("id",),
)

EMPLOYEES = TableSpec(
    name="employees",
    export="employees.json",
    date_column="hire_date",
    columns={
        "id": "string",
        "name": "string",
        "email": "string",
        "department_id": "string",
        "position": "string",
        "hire_date": "string",
        "salary": "int",
        "performance_score": "float",
        "skills": "string",
        "education": "string",
        "years_experience": "int",
        "certifications": "string",
        "projects_assigned": "int",
        "is_manager": "boolean",
        "phone": "string",
        "address": "string",
        "emergency_contact": "string",
        "emergency_phone": "string",
        "work_location": "string",
        "employment_type": "string",
        "last_review_date": "string",
        "next_review_date": "string",
        "attendance_rate": "float",
        "overtime_hours": "int",
        "training_hours": "int",
        "sick_days": "int",
        "vacation_days_used": "int",
        "vacation_days_remaining": "int",
    },
    required=("id", "department_id", "employment_type", "education", "hire_date"),
    defaults=Defaults(
        dates=("last_review_date", "next_review_date"),
        floats=("performance_score",),
        integers=(
            "years_experience",
            "projects_assigned",
            "overtime_hours",
            "vacation_days_used",
            "vacation_days_remaining",
        ),
        strings=("position", "work_location"),
        booleans=("is_manager",),
        lists=("skills", "certifications"),
    ),
    # PII and attendance data stay in the bronze layer.
    dropped=(
        "name",
        "email",
        "phone",
        "address",
        "emergency_contact",
        "emergency_phone",
        "attendance_rate",
        "training_hours",
        "sick_days",
    ),
    journaled=("department_id",),
)

SALARY_HISTORY = TableSpec(
    name="salary_history",
    export="salary_history.parquet",
    date_column="effective_date",
    columns={
        "id": "string",
        "employee_id": "string",
        "salary": "bigint",
        "effective_date": "date",
        "change_reason": "string",
        "department_id": "string",
        "position": "string",
        "currency": "string",
        "bonus_amount": "bigint",
        "stock_options": "bigint",
    },
    required=("id", "employee_id", "department_id"),
    defaults=Defaults(
        dates=("effective_date",),
        floats=("salary", "bonus_amount", "stock_options"),
        strings=("change_reason", "position", "currency"),
    ),
)

CLIENTS = TableSpec(
    name="client_accounts",
    export="clients.csv",
    date_column="contract_start_date",
    columns={
        "id": "string",
        "company_name": "string",
        "industry": "string",
        "contact_person": "string",
        "email": "string",
        "phone": "string",
        "address": "string",
        "country": "string",
        "contract_start_date": "string",
        "contract_value": "int",
        "status": "string",
        "account_manager_id": "string",
        "annual_revenue": "int",
        "employee_count": "int",
        "last_contact_date": "string",
        "customer_since": "string",
        "churn_risk_score": "float",
        "satisfaction_score": "float",
        "payment_history": "string",
        "contract_type": "string",
        "upsell_potential": "float",
    },
    required=("id", "account_manager_id"),
    defaults=Defaults(
        dates=("contract_start_date", "last_contact_date", "customer_since"),
        floats=("churn_risk_score", "satisfaction_score", "upsell_potential"),
        integers=("contract_value", "annual_revenue", "employee_count"),
        strings=(
            "company_name",
            "industry",
            "contact_person",
            "email",
            "phone",
            "address",
            "country",
            "status",
            "payment_history",
            "contract_type",
        ),
    ),
    date_label="contract_start",
)

TASKS = TableSpec(
    name="tasks",
    export="tasks.json",
    date_column="created_date",
    columns={
        "id": "string",
        "project_id": "string",
        "name": "string",
        "description": "string",
        "status": "string",
        "priority": "string",
        "assigned_to": "string",
        "created_date": "string",
        "due_date": "string",
        "estimated_hours": "int",
        "actual_hours": "int",
        "dependencies": "string",
        "tags": "string",
    },
    required=("id", "project_id", "assigned_to"),
    defaults=Defaults(
        dates=("created_date", "due_date"),
        integers=("estimated_hours", "actual_hours", "dependencies"),
        strings=("name", "description", "status", "priority"),
        lists=("tags",),
    ),
)

PROJECTS = TableSpec(
    name="projects",
    export="projects.parquet",
    date_column="start_date",
    columns={
        "id": "string",
        "name": "string",
        "department_id": "string",
        "client_id": "string",
        "start_date": "date",
        "end_date": "date",
        "status": "string",
        "budget": "bigint",
        "priority": "string",
        "description": "string",
        "technologies": "array<string>",
        "team_size": "bigint",
        "risk_level": "string",
        "success_metrics": "string",
        "actual_cost": "double",
        "estimated_completion_date": "date",
        "project_type": "string",
        "complexity": "string",
        "dependencies": "bigint",
        "milestones_completed": "bigint",
        "total_milestones": "bigint",
        "quality_score": "double",
        "customer_feedback": "string",
        "resource_utilization": "double",
    },
    required=("id", "department_id", "client_id"),
    defaults=Defaults(
        dates=("start_date", "end_date", "estimated_completion_date"),
        floats=("budget", "actual_cost", "quality_score", "resource_utilization"),
        integers=(
            "team_size",
            "dependencies",
            "milestones_completed",
            "total_milestones",
        ),
        strings=(
            "name",
            "status",
            "priority",
            "description",
            "risk_level",
            "success_metrics",
            "project_type",
            "complexity",
            "customer_feedback",
        ),
        lists=("technologies",),
    ),
    casts={
        "budget": "double",
        "team_size": "int",
        "dependencies": "int",
        "milestones_completed": "int",
        "total_milestones": "int",
    },
    leading_partitions=("status",),
)

SOURCES = (DEPARTMENTS, EMPLOYEES, SALARY_HISTORY, CLIENTS, TASKS, PROJECTS)

FOREIGN_KEYS = (
    ForeignKey(EMPLOYEES, "department_id", DEPARTMENTS),
    ForeignKey(TASKS, "assigned_to", EMPLOYEES),
    ForeignKey(TASKS, "project_id", PROJECTS),
    ForeignKey(SALARY_HISTORY, "employee_id", EMPLOYEES),
    ForeignKey(PROJECTS, "department_id", DEPARTMENTS),
    ForeignKey(PROJECTS, "client_id", CLIENTS),
)

# Date of the full export, used as the default as-of date for reports.
EXPORT_DATE = date(2025, 6, 30)

# Recognised education levels, in ascending order.
EDUCATION_LEVELS = (
    "High School",
    "Associate's Degree",
    "Bachelor's Degree",
    "Master's Degree",
    "PhD",
)

# CDC metadata columns, which precede the full record in each change feed row.
CHANGE_COLUMNS = {"update_id": "bigint", "changed_at": "timestamp_ntz"}

# Sort key for changes to the same record; the highest value is the latest change.
CHANGE_ORDER = ("changed_at", "update_id")

EMPLOYEE_UPDATES = Feed("employee_updates", {**CHANGE_COLUMNS, **EMPLOYEES.columns})
TASK_UPDATES = Feed("task_updates", {**CHANGE_COLUMNS, **TASKS.columns})
LANDED_FILES = Feed(
    "bronze_files",
    {"path": "string", "landed_at": "timestamp_ntz", "content": "string"},
)


def load_sources_with_rules(rules_file: str | None = None) -> list[TableSpec]:
    """Return the source specs with optional rules from a JSON file (the bundled one by default)."""
    rules_path = (
        Path(rules_file)
        if rules_file
        else resources.files(__package__) / "validation.json"
    )
    return apply_rules(SOURCES, json.loads(rules_path.read_text("utf-8")))
