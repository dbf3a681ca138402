"""Test exact profiles on small datasets and approximate profiles against exact counts."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise

import pytest

from smeltery.definitions import get_definition_sql, build_standalone_sql
from smeltery.functions.measures import Thresholds
from smeltery.functions.missing import PLACEHOLDERS
from smeltery.operators import profiling
from smeltery.plans.payroll.queries import approx_salary_quantiles
from smeltery.plans.quality import queries, report
from smeltery.session import session_settings
from smeltery.sources.exports import read_export
from tests.awkward import write_edge_case_extracts
from tests.support import connect_duckdb, rows


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, test_data, tmp_path) -> str:
    use_sample = request.param == "sample"
    return (
        str(test_data / "sf0.1")
        if use_sample
        else write_edge_case_extracts(tmp_path, seed=3)
    )


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


@pytest.mark.usefixtures("either_ansi_mode")
def test_placeholder_column_is_flagged_red(spark):
    names = [None, "", " ", *PLACEHOLDERS, "Ada"]
    people_df = spark.createDataFrame(
        [(name, 0.0, False) for name in names], "name string, pay float, lead boolean"
    )
    assert rows(profiling.profile_missing_values(people_df)) == [
        ("lead", 0, 15, 0.0, "Green"),
        ("name", 14, 15, 93.33, "Red"),
        ("pay", 0, 15, 0.0, "Green"),
    ]


def test_percentages_round_half_even_and_flags_use_unrounded_values(spark):
    null_counts = {"a": 50, "b": 150, "c": 4000, "d": 4001, "e": 12000, "f": 12001}
    df = spark.range(40_000).selectExpr(
        *(f"IF(id < {n}, NULL, id) AS {c}" for c, n in null_counts.items())
    )
    assert rows(
        profiling.profile_missing_values(df), "`column`", "null_percentage", "flag"
    ) == [
        ("a", 0.12, "Green"),
        ("b", 0.38, "Green"),
        ("c", 10.0, "Green"),
        ("d", 10.0, "Yellow"),
        ("e", 30.0, "Yellow"),
        ("f", 30.0, "Red"),
    ]
    strict_df = profiling.profile_missing_values(
        df.select("a", "b"), Thresholds(yellow=0.1, red=0.2)
    )
    assert rows(strict_df, "`column`", "flag") == [("a", "Yellow"), ("b", "Red")]


def test_empty_table_is_flagged_green(spark):
    assert rows(profiling.profile_missing_values(spark.range(0))) == [
        ("id", 0, 0, 0.0, "Green")
    ]


def test_arrays_count_as_missing_only_when_null_or_empty(spark):
    arrays_df = spark.createDataFrame(
        [(None,), ([],), ([" ", None],)], "`odd.name` array<string>"
    )
    assert rows(profiling.count_missing_values(arrays_df)) == [("odd.name", 2, 3)]


def test_alert_compares_with_previous_available_month(spark):
    records = [
        ("2024-01-09", "x"),
        ("2024-04-01", None),
        ("2024-05-01", "x"),
        ("soon", None),
    ]
    trend_df = report.compute_monthly_trend(
        spark.createDataFrame(records, "day string, note string"), "day"
    )
    assert rows(
        trend_df.filter("column_name = 'note'"),
        "month",
        "flag",
        "previous_flag",
        "alert",
    ) == [
        ("0000-01", "Red", None, False),
        ("2024-01", "Green", None, False),
        ("2024-04", "Red", "Green", True),
        ("2024-05", "Green", "Red", False),
    ]


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    sql = """SELECT table_name, column_name, count($present(value)),
        count(DISTINCT $present(value)) FROM raw_cells WHERE column_type <> 'VARCHAR[]'
        GROUP BY ALL ORDER BY ALL"""
    estimates = rows(queries.approx_distinct_profile(spark, data_dir))
    for approx, exact in zip(
        estimates, query_duckdb(data_dir, build_standalone_sql(sql)), strict=True
    ):
        assert approx[:3] == exact[:3]
        assert abs(approx[3] - exact[3]) <= max(2, 0.05 * exact[3])
        assert min(exact[2], 1) <= approx[3] <= exact[2]


def test_frequent_keys_include_heavy_hitters_and_exclude_rare_keys(spark, data_dir):
    sql = """SELECT table_name, column_name, value, count(*),
        sum(count(*)) OVER (PARTITION BY table_name, column_name) FROM raw_cells
        WHERE table_name IN ('tasks', 'salary_history') AND NOT $missing(value)
            AND column_name IN ('project_id', 'assigned_to', 'employee_id', 'department_id')
        GROUP BY 1, 2, 3"""
    reported = {
        row[:3]: row[3:] for row in rows(queries.approx_frequent_keys(spark, data_dir))
    }
    for *key, count, total in query_duckdb(data_dir, build_standalone_sql(sql)):
        estimate = reported.pop(tuple(key), None)
        if estimate:
            assert (
                estimate[1] == total
                and abs(estimate[0] - count) <= 0.005 * total <= count
            )
        else:
            assert count < 0.01 * total
    assert not reported


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 99 = 1 THEN 'warm' ELSE string(id) END AS key"
    df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        key_expr, "string(NULL) AS empty"
    )
    estimates = dict(
        rows(
            profiling.find_frequent_values(df, ["key", "empty"]),
            "value",
            "count_estimate",
        )
    )
    assert estimates == pytest.approx({"hot": 100_000, "warm": 3031}, abs=300)


def test_salary_quantile_rank_error_is_within_one_percent(spark, data_dir):
    sql = """SELECT position, currency, list(salary ORDER BY salary) FROM silver_salary_history
        WHERE salary > 0 GROUP BY ALL ORDER BY ALL"""
    bands = rows(approx_salary_quantiles(spark, data_dir))
    for band, (*key, salaries) in zip(
        bands, query_duckdb(data_dir, build_standalone_sql(sql)), strict=True
    ):
        count = len(salaries)
        assert (*band[:4], band[-1]) == (*key, count, salaries[0], salaries[-1])
        for probability, estimate in zip(
            (0.1, 0.5, 0.9, 0.99), band[4:-1], strict=True
        ):
            assert estimate in salaries
            assert bisect_left(salaries, estimate) <= (probability + 0.01) * count
            assert bisect_right(salaries, estimate) >= (probability - 0.01) * count


def test_sampled_report_is_deterministic_and_within_tolerance(spark, data_dir):
    sampled_report = rows(queries.sampled_quality_report(spark, data_dir))
    assert sampled_report == rows(queries.sampled_quality_report(spark, data_dir))
    assert len(Counter((row[0], row[2]) for row in sampled_report)) == 6
    full_report = sorted(query_duckdb(data_dir, get_definition_sql("quality_report")))
    for (*key, sample_size, estimate, flag), (
        *expected_key,
        null_count,
        row_count,
        _,
        _,
    ) in zip(sampled_report, full_report, strict=True):
        assert key == expected_key
        assert abs(sample_size - row_count / 10) <= 1.5 * math.sqrt(row_count) + 1
        if sample_size:
            assert abs(estimate - 100 * null_count / row_count) <= 250 / math.sqrt(
                sample_size
            )
        else:
            assert estimate is None and flag is None


@pytest.mark.parametrize("suffix", ["parquet", "json"])
def test_sampling_is_independent_of_file_splits(spark, tmp_path, suffix):
    path = str(tmp_path / f"copies.{suffix}")
    df = spark.range(0, 20_000, numPartitions=2).selectExpr(
        "IF(id % 3 = 0, '', 'same') AS x"
    )
    df.write.option("parquet.block.size", 256).format(suffix).save(path)

    def profile_sample(split_bytes: str, seed: int = 0) -> list[tuple]:
        with session_settings(
            spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
        ):
            return rows(
                report.estimate_missing_from_sample(
                    read_export(spark, path, multiline=False), path, 0.1, seed
                )
            )

    assert profile_sample("1g") == profile_sample("3k") != profile_sample("1g", seed=1)
    assert 1800 < profile_sample("1g")[0][1] < 2200


@pytest.mark.parametrize("suffix", ["csv", "json"])
def test_large_text_file_is_sampled_without_window_over_raw_rows(
    spark, tmp_path, suffix
):
    path = tmp_path / f"large.{suffix}"
    values = ["same" if row_number % 3 else "N/A" for row_number in range(1, 5001)]
    lines = (
        ["x", *values]
        if suffix == "csv"
        else [f'{{"x": "{value}"}}' for value in values]
    )
    path.write_text("\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3k"}):
        report_df = report.estimate_missing_from_sample(
            read_export(spark, str(path), multiline=False), str(path), 0.1, 0
        )
        [(sample_size, estimate)] = rows(report_df, "sample_rows", "estimated_pct")
    hash_expr = "shiftrightunsigned(xxhash64(0L, '', int(id)), 11) / pow(2, 53)"
    sample = [
        values[row.id - 1]
        for row in spark.range(1, 5001).filter(f"{hash_expr} < 0.1").collect()
    ]
    assert sample_size == len(sample)
    assert estimate == pytest.approx(100 * sample.count("N/A") / sample_size)
    plan_lines = report_df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert all(
        "- Aggregate" in child
        for node, child in pairwise(plan_lines)
        if "- Window" in node
    )
