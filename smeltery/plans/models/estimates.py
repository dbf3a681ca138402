"""Target and feature definitions for each model. Amounts are log-transformed for fitting."""

from pyspark.sql import DataFrame

from smeltery.functions.parsing import parse_string_list, parse_truncated_integer
from smeltery.functions.sql import literal
from smeltery.operators.anomalies import score_anomalies
from smeltery.operators.clustering import assign_clusters
from smeltery.operators.frames import with_expressions
from smeltery.operators.learning import (
    predict_with_naive_bayes,
    label_tokens,
    predict_with_ridge,
)
from smeltery.rules import UNKNOWN


def _entry_tokens(column: str) -> str:
    return f"transform({parse_string_list(column)}, entry -> '{column}=' || entry)"


def estimate_salaries(employees_df: DataFrame) -> DataFrame:
    """Predict silver employees' salaries from position, experience, education and manager role."""
    predictions_df = predict_with_ridge(
        employees_df.select(
            "id", "salary", "position", "years_experience", "education", "is_manager"
        ),
        key="id",
        labelled="salary > 0",
        target="ln(salary)",
        # Zero experience is usually an imputed default, so it gets its own indicator feature.
        numbers=["years_experience", "years_experience = 0", "is_manager"],
        tokens=label_tokens(["position", "education"]),
    )
    return predictions_df.selectExpr(
        "id",
        "salary",
        "held_out",
        "exp(prediction) AS predicted_salary",
        "coalesce(salary, exp(prediction)) AS completed_salary",
    )


def predict_positions(employees_df: DataFrame) -> DataFrame:
    """Predict each silver employee's position from their skills and certifications."""
    predictions_df = predict_with_naive_bayes(
        employees_df.select("id", "position", "skills", "certifications"),
        key="id",
        labelled=f"position != {literal(UNKNOWN)}",
        target="position",
        tokens=f"concat({_entry_tokens('skills')}, {_entry_tokens('certifications')})",
    )
    return predictions_df.selectExpr(
        "id", "position", "held_out", "prediction AS predicted_position", "confidence"
    )


def estimate_hours(tasks_df: DataFrame) -> DataFrame:
    """Predict silver tasks' actual hours from estimated hours, priority, dependencies and tags."""
    predictions_df = predict_with_ridge(
        tasks_df.select(
            "id", "estimated_hours", "actual_hours", "priority", "dependencies", "tags"
        ),
        key="id",
        labelled="actual_hours > 0",
        target="ln(actual_hours / greatest(estimated_hours, 1))",
        numbers=[
            "ln(greatest(estimated_hours, 1))",
            "estimated_hours <= 0",
            f"coalesce({parse_truncated_integer('dependencies')}, 0)",
        ],
        tokens=f"concat({label_tokens(['priority'])}, {_entry_tokens('tags')})",
    )
    return predictions_df.selectExpr(
        "id",
        "estimated_hours",
        "actual_hours",
        "held_out",
        "greatest(estimated_hours, 1) * exp(prediction) AS predicted_hours",
    )


def forecast_costs(projects_df: DataFrame) -> DataFrame:
    """Forecast each budgeted silver project's final cost by modelling its cost-to-budget ratio."""
    categorical_columns = ["complexity", "risk_level", "priority", "project_type"]
    predictions_df = predict_with_ridge(
        projects_df.filter("budget > 0").select(
            "id", "budget", "actual_cost", "team_size", *categorical_columns
        ),
        key="id",
        labelled="actual_cost > 0",
        target="ln(actual_cost) - ln(budget)",
        numbers=["ln(budget)", "ln(greatest(team_size, 1))"],
        tokens=label_tokens(categorical_columns),
    )
    forecast_df = predictions_df.selectExpr(
        "id",
        "budget",
        "actual_cost",
        "held_out",
        "budget * exp(prediction) AS predicted_cost",
    )
    return with_expressions(forecast_df, overrun_expected="predicted_cost > budget")


def segment_clients(clients_df: DataFrame, num_segments: int) -> DataFrame:
    """Cluster silver clients by size and contract value, with the smallest-contract segment first."""
    feature_columns = ["contract_value", "annual_revenue", "employee_count"]
    all_positive = f"least({', '.join(feature_columns)}) > 0"
    return assign_clusters(
        clients_df.select("id", *feature_columns),
        all_positive,
        [f"ln({name})" for name in feature_columns],
        num_segments,
    )


def score_employee_anomalies(
    raw_employees_df: DataFrame, review_threshold: float
) -> DataFrame:
    """Return each raw employee record's anomaly score and ``needs_review`` flag.

    Raw records are scored because the zeros imputed in silver would be mistaken for outliers.
    """
    features = {
        "salary": "sign(salary) * log1p(abs(double(salary)))",
        "performance_score": "performance_score",
        "years_experience": "double(years_experience)",
        # Hours have a long tail of legitimate values, so compress it with a square root transform.
        "overtime_hours": "sign(overtime_hours) * sqrt(abs(double(overtime_hours)))",
        "training_hours": "sign(training_hours) * sqrt(abs(double(training_hours)))",
    }
    scored_df = score_anomalies(raw_employees_df.select("id", *features), features)
    return with_expressions(
        scored_df, needs_review=f"(anomaly_score > {literal(review_threshold)}) IS TRUE"
    )
