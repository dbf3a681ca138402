"""Test that every query handles empty source tables."""

import pytest

from smeltery.catalog import QUERIES
from tests.support import RAW_COLUMNS, add_extracts, run_checks_concurrently

# These queries return a fixed number of rows (e.g. one per column, rule or job) even on empty input.
FIXED_ROW_COUNTS = {
    "lake_refresh": 8,
    "validated_lake_refresh": 6,
    "incremental_lake_load": 8,
    "stage_row_audit": 18,
    "default_fill_impact": 25,
    "org_totals": 1,
    "data_quality_report": 111,
    "quality_report": 111,
    "sampled_quality_report": 111,
    "quality_flag_summary": 1,
    "completeness_summary": 1,
    "completeness_by_source": 6,
    "approx_distinct_profile": 110,
    "foreign_key_check": 6,
    "employee_loss_funnel": 8,
    "value_rule_violations": 9,
    "type_conformance_report": 22,
    "task_effort_totals": 1,
    "stream_quality_report": 28,
    "missing_count_scalar": 28,
    "missing_count_array": 1,
    "quality_flag": 13,
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    empty_data_dir = add_extracts(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in RAW_COLUMNS}
    )
    yield from run_checks_concurrently(
        request, lambda name: QUERIES[name](spark, empty_data_dir).collect()
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_sources(results, name):
    result = results[name].result()
    assert len(result) == FIXED_ROW_COUNTS.get(name, 0)
    assert all(row.asDict().get("succeeded", True) for row in result)
