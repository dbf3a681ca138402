"""Test the corpus queries' SQL equivalence, physical plans and handling of empty tables."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from smeltery.definitions import get_definition_sql
from smeltery.llm import queries
from smeltery.llm.__main__ import main
from smeltery.sources.workspace import Workspace
from tests.llm.support import QUERIES_WITH_SQL, QUERIES_WITHOUT_SQL
from tests.support import assert_matches_sql, run_checks_concurrently


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, corpus, name):
    assert_matches_sql(
        getattr(queries, name)(spark, corpus), get_definition_sql(name), corpus
    )


@pytest.fixture(scope="module")
def over_nothing(request, spark, corpus, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.read_schema(Path(corpus, f"{table}.parquet"))
        pq.write_table(schema.empty_table(), folder / f"{table}.parquet")
    yield from run_checks_concurrently(
        request, lambda name: getattr(queries, name)(spark, str(folder)).collect()
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_query_on_empty_tables(over_nothing, name):
    assert over_nothing[name].result() == []


@pytest.mark.parametrize(
    "name", ["url_verdicts", "personal_data_spans", "common_line_removal"]
)
def test_plans_have_no_python_udfs_or_cartesian_products(
    spark, corpus, monkeypatch, name
):
    steps, original_save = [], Workspace.save
    monkeypatch.setattr(
        Workspace, "save", lambda self, df: steps.append(df) or original_save(self, df)
    )
    steps.append(getattr(queries, name)(spark, corpus))
    plans = "".join(
        step._jdf.queryExecution().executedPlan().toString() for step in steps
    )
    assert not re.search(
        "Python|Arrow|Pandas|RDD|CartesianProduct|NestedLoop|html", plans
    )


def test_cli_runs_query_and_writes_result(spark, corpus, tmp_path):
    main(["common_line_removal", corpus, str(tmp_path / "out")])
    output = spark.read.parquet(str(tmp_path / "out"))
    assert_matches_sql(output, get_definition_sql("common_line_removal"), corpus)
