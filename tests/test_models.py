"""Test that models beat simple baselines on holdout data and handle edge-case rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression

from smeltery.operators import learning
from smeltery.operators.learning import predict_with_naive_bayes, predict_with_ridge
from smeltery.plans.models import queries
from tests.awkward import write_edge_case_extracts
from tests.support import add_extracts, make_employee, rows, make_task


@pytest.fixture
def sample(test_data) -> str:
    return str(test_data / "sf0.1")


def split(result_df, label_filter: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return training and holdout rows, asserting a disjoint 10-30% holdout of labelled rows."""
    pdf = result_df.toPandas()
    labelled = pdf.query(label_filter)
    assert pdf.held_out.sum() == labelled.held_out.sum()
    assert 0.1 <= labelled.held_out.mean() <= 0.3
    training = labelled[~labelled.held_out]
    holdout = labelled[labelled.held_out]
    assert not set(training.id) & set(holdout.id)
    return training, holdout


def error(actual: pd.Series, predicted) -> float:
    return (actual - predicted).abs().mean()


def test_salary_imputation_beats_median_baseline(spark, sample):
    training, holdout = split(queries.salary_imputation(spark, sample), "salary > 0")
    baseline = error(holdout.salary, training.salary.median())
    assert error(holdout.salary, holdout.predicted_salary) <= 0.8 * baseline


def test_position_imputation_beats_majority_class_baseline(spark, sample):
    training, holdout = split(
        queries.position_imputation(spark, sample), "position != 'Unknown'"
    )
    baseline = (holdout.position == training.position.mode()[0]).mean()
    assert (holdout.position == holdout.predicted_position).mean() >= baseline + 0.25
    assert set(holdout.predicted_position) <= set(training.position)


def test_task_hours_estimate_beats_planned_hours_baseline(spark, sample):
    _, holdout = split(queries.task_hours_estimate(spark, sample), "actual_hours > 0")
    baseline = error(holdout.actual_hours, holdout.estimated_hours)
    assert error(holdout.actual_hours, holdout.predicted_hours) <= 0.9 * baseline


def test_cost_forecast_beats_budget_baseline(spark, sample):
    _, holdout = split(queries.project_cost_forecast(spark, sample), "actual_cost > 0")
    assert error(holdout.actual_cost, holdout.predicted_cost) <= 0.8 * error(
        holdout.actual_cost, holdout.budget
    )


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    employees = [
        make_employee(f"e{n}", salary=1000 + 90 * n, years_experience=n // 4)
        for n in range(60)
    ]
    original_df = queries.salary_imputation(
        spark, add_extracts(tmp_path / "a", employees=employees)
    )
    holdout_ids = {id for (id,) in rows(original_df.where("held_out"), "id")}
    modified = [
        {**row, "salary": 1} if row["id"] in holdout_ids else row for row in employees
    ]
    modified_df = queries.salary_imputation(
        spark, add_extracts(tmp_path / "b", employees=modified)
    )
    before, after = (
        dict(rows(df, "id", "predicted_salary")) for df in (original_df, modified_df)
    )
    assert holdout_ids and after == pytest.approx(before)


@pytest.mark.parametrize(
    "query, column",
    [
        (queries.salary_imputation, "predicted_salary"),
        (queries.position_imputation, "confidence"),
        (queries.task_hours_estimate, "predicted_hours"),
        (queries.project_cost_forecast, "predicted_cost"),
    ],
)
def test_edge_case_rows_get_finite_positive_estimates(spark, tmp_path, query, column):
    estimates = query(spark, write_edge_case_extracts(tmp_path, seed=9)).toPandas()[
        column
    ]
    assert len(estimates) and np.isfinite(estimates).all() and (estimates > 0).all()


def test_constant_training_set_fits_and_empty_training_set_predicts_null(
    spark, tmp_path
):
    employees = [
        *(make_employee(f"e{n}", salary=500, position="Clerk") for n in range(6)),
        make_employee("new"),
    ]
    data_dir = add_extracts(tmp_path, employees=employees, tasks=[make_task("t")])
    assert set(
        rows(queries.salary_imputation(spark, data_dir), "round(completed_salary)")
    ) == {(500,)}
    positions_df = queries.position_imputation(spark, data_dir)
    assert set(rows(positions_df, "predicted_position", "confidence")) == {
        ("Clerk", 1.0)
    }
    assert rows(queries.task_hours_estimate(spark, data_dir)) == [
        ("t", 0, 0, False, None)
    ]


def test_client_segments_have_low_variance_and_are_ordered_by_contract_value(
    spark, sample
):
    clients = queries.client_segments(spark, sample).toPandas()
    features = clients[["contract_value", "annual_revenue", "employee_count"]]
    is_valid = (features > 0).all(axis=1)
    assert (clients.segment.notna() == is_valid).all()
    log_features = np.log(features[is_valid])
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    segments = scaled.groupby(clients.segment[is_valid])
    assert list(segments.contract_value.mean().sort_values().index) == [1, 2, 3]
    within_cluster_sse = ((scaled - segments.transform("mean")) ** 2).to_numpy().sum()
    assert within_cluster_sse <= 0.2 * (scaled**2).to_numpy().sum()


@pytest.mark.parametrize(
    "expected", [{0: None}, {5: 1}, {5: 1, 9: 2}, {0: None, 1000: 1, 1001: 2, 10**9: 3}]
)
def test_client_segments_handle_few_distinct_values(spark, tmp_path, expected):
    defaults = {
        "id": "c",
        "account_manager_id": "m",
        "annual_revenue": "7",
        "employee_count": "7",
    }
    values = [*expected, *[max(expected)] * 200]
    data_dir = add_extracts(
        tmp_path,
        client_accounts=[{**defaults, "contract_value": str(n)} for n in values],
    )
    segments_df = queries.client_segments(spark, data_dir)
    assert set(rows(segments_df, "contract_value", "segment")) == set(expected.items())


def test_only_injected_anomalies_are_flagged(spark, tmp_path):
    rng = random.Random(10)

    def make_record(id: str, years: int, **overrides) -> dict:
        defaults = {
            "salary": round(3000 * 1.08**years * rng.uniform(0.9, 1.1)),
            "performance_score": rng.uniform(2, 4),
            "overtime_hours": rng.randrange(5, 20),
        }
        return {"id": id, "years_experience": years, **defaults, **overrides}

    anomalies = [
        make_record("junior paid as senior", 0, salary=13_000),
        make_record("off the scale", 5, performance_score=45.0, salary=None),
    ]
    inliers = [make_record(f"e{n}", rng.randrange(21)) for n in range(500)]
    blank = {"id": "blank", "performance_score": float("nan")}
    data_dir = add_extracts(tmp_path, employees=[*anomalies, *inliers, blank])
    scored_df = queries.record_anomaly_scores(spark, data_dir)
    flagged = dict(rows(scored_df.where("needs_review"), "id", "main_feature"))
    assert flagged.keys() == {row["id"] for row in anomalies}
    assert flagged["off the scale"] == "performance_score"
    assert rows(scored_df.where("anomaly_score IS NULL"), "id", "known_features") == [
        ("blank", 0)
    ]


def test_high_cardinality_positions_are_predicted_from_unique_skills(spark, tmp_path):
    employees = [
        make_employee(
            f"e{n}", position=f"Position {n % 1500}", skills=f'["Skill {n % 1500}"]'
        )
        for n in range(15_000)
    ]
    predictions_df = queries.position_imputation(
        spark, add_extracts(tmp_path, employees=employees)
    )
    assert set(rows(predictions_df, "predicted_position = position")) == {(True,)}


def test_join_based_naive_bayes_matches_reference_formula(spark):
    rng = random.Random(3)
    records = [
        (n, rng.choice([*"ABCDEFG", None]), rng.sample(range(40), rng.randint(1, 4)))
        for n in range(80)
    ]
    records.append((99, None, [77]))
    df = spark.createDataFrame(records, "id int, label string, t array<int>")
    options = {"labelled": "label IS NOT NULL", "tokens": "CAST(t AS array<string>)"}
    predictions = predict_with_naive_bayes(
        df, key="id", target="label", **options
    ).collect()
    training = [row for row in predictions if row.label and not row.held_out]
    token_counts = Counter((row.label, token) for row in training for token in row.t)
    totals = Counter(label for label, _ in token_counts.elements())
    vocab = {token for _, token in token_counts}
    for row in predictions:
        scores = Counter(example.label for example in training)
        for label in scores:
            counts = [
                token_counts[label, token] + 1 for token in row.t if token in vocab
            ]
            scores[label] *= math.prod(counts) / (totals[label] + len(vocab)) ** len(
                counts
            )
        assert scores[row.prediction] == pytest.approx(max(scores.values()))
        assert row.confidence == pytest.approx(
            scores[row.prediction] / sum(scores.values())
        )


@pytest.mark.parametrize("model", ["broadcast", "shuffled"])
def test_naive_bayes_scoring_bounds_matches_per_task(
    spark, request, monkeypatch, executed, model
):
    # All 500 token sets share a token with each of the 20 classes, giving over 10,000 join matches.
    df = spark.range(500).selectExpr("id", "string(id % 20) AS label")
    options = {
        "labelled": "true",
        "target": "label",
        "tokens": "array('common', 'own' || id)",
    }
    expected = predict_with_naive_bayes(df, key="id", **options)
    if model == "shuffled":
        request.getfixturevalue("without_broadcasts")
    monkeypatch.setattr(learning, "_MATCHES_PER_TASK", 1000, raising=False)
    executed.clear()
    actual = predict_with_naive_bayes(df, key="id", **options)
    (scoring_plan,) = (plan for plan in executed if "Window" in plan)
    partition_counts = re.findall(
        r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", scoring_plan
    )
    assert partition_counts == {"broadcast": ["11"], "shuffled": ["11", "11"]}[model]
    assert rows(actual, "id", "prediction") == rows(expected, "id", "prediction")
    before, after = (
        dict(rows(result, "id", "confidence")) for result in (expected, actual)
    )
    assert after == pytest.approx(before)


def test_rare_tag_in_large_vocabulary_affects_prediction(spark, tmp_path):
    def make_completed_task(id: str, tag: str, hours: int) -> dict:
        return make_task(id, tags=f'["{tag}"]', estimated_hours=100, actual_hours=hours)

    tasks = [
        make_completed_task(f"t{n}", f"tag {n % 1500}", 90 + n % 23)
        for n in range(15_000)
    ]
    tasks += [make_completed_task(f"rare {n}", "rare", 300) for n in range(3)]
    estimates_df = queries.task_hours_estimate(
        spark, add_extracts(tmp_path, tasks=tasks)
    )
    assert set(
        rows(estimates_df.where("id LIKE 'rare%'"), "predicted_hours > 250")
    ) == {(True,)}


def test_wide_model_omits_per_feature_metadata_from_schema(spark, monkeypatch):
    schemas, original_fit = [], LinearRegression.fit

    def fit_spy(estimator, training_df):
        schemas.append(training_df.schema.json())
        return original_fit(estimator, training_df)

    monkeypatch.setattr(LinearRegression, "fit", fit_spy)
    df = spark.range(30_000).selectExpr("id", "id % 2000 AS kind", "id % 7 AS size")
    features = {"numbers": ["size"], "tokens": "array(string(kind))"}
    result_df = predict_with_ridge(
        df, key="id", labelled="true", target="kind % 5 + 2 * size", **features
    )
    assert (
        result_df.selectExpr("avg(abs(prediction - kind % 5 - 2 * size))").first()[0]
        < 0.05
    )
    assert schemas and max(map(len, schemas)) < 5000
