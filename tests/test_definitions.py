"""Test that every query with a SQL definition returns the same result as that SQL."""

import pytest

from smeltery.catalog import QUERIES
from smeltery.definitions import get_definition_sql, definition_files
from tests.awkward import write_edge_case_extracts
from tests.support import (
    PROCESSING_TIME_COLUMNS,
    assert_matches_sql,
    run_checks_concurrently,
)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(request.getfixturevalue("test_data") / "sf0.01")
    return write_edge_case_extracts(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    def compare(name: str) -> None:
        result = QUERIES[name](spark, data_dir).drop(
            *PROCESSING_TIME_COLUMNS, "data_files"
        )
        assert_matches_sql(result, get_definition_sql(name), data_dir)

    yield from run_checks_concurrently(request, compare)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in definition_files()]
)
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()
