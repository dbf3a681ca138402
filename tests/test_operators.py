"""Test distributed operators against brute-force references on random and edge-case data."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations

import pytest

from smeltery.definitions import build_standalone_sql
from smeltery.operators import joins, ranking
from smeltery.operators.graph import connected_components
from smeltery.operators.hierarchy import roll_up, trace_roots
from smeltery.operators.matching import find_one_edit_pairs
from smeltery.plans.organization.queries import collaboration_groups
from smeltery.session import session_settings
from tests.support import (
    add_extracts,
    assert_same_rows,
    connect_duckdb,
    rows,
    make_task,
)


@pytest.fixture
def chance() -> random.Random:
    return random.Random(6)


@pytest.fixture
def many_ranges(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def expected_components(edges) -> list[set]:
    components = {}
    for a, b in edges:
        smaller, larger = sorted(
            (components.setdefault(node, {node}) for node in (a, b)), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in components.values()}.values()
    )


def test_parent_checks_separate_valid_rows_from_orphans(spark):
    child_df = spark.createDataFrame([("a",), ("a",), ("A",), (None,)], "parent string")
    parent_df = spark.createDataFrame([("a",), ("a",), (None,)], "id string")
    assert rows(joins.filter_by_parent(child_df, "parent", parent_df)) == [
        ("a",),
        ("a",),
    ]
    valid_df, orphan_df = joins.split_by_parent(child_df, "parent", parent_df)
    assert (rows(valid_df), rows(orphan_df)) == ([("a",), ("a",)], [(None,), ("A",)])
    flagged_df = joins.flag_has_parent(child_df, "parent", parent_df, "found")
    assert rows(flagged_df) == [(None, False), ("A", False), ("a", True), ("a", True)]


@pytest.mark.usefixtures("either_ansi_mode")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE int(id) END AS key"
    fact_df = spark.range(0, 200, numPartitions=8).selectExpr(key_expr)
    lookup_df = spark.sql(
        "SELECT * FROM VALUES (1L, 'a'), (1, 'b'), (NULL, 'c'), (7, 'd') t (key, name)"
    )
    hot_keys = joins.find_hot_keys(fact_df, "key")
    assert len(hot_keys) == 3
    salted, unsalted = (
        joins.lookup(fact_df, lookup_df, "key", how, keys) for keys in (hot_keys, None)
    )
    assert salted.columns == unsalted.columns and rows(salted) == rows(unsalted)


def test_as_of_join(spark, chance):
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(15)]
    history = {
        (chance.randrange(6), chance.choice(days)): chance.choice([n, None])
        for n in range(30)
    }
    lookups = [
        (chance.choice([*range(8), None]), chance.choice([*days, None]))
        for _ in range(300)
    ]

    def get_value_as_of(key, day):
        starts = [
            start
            for row_key, start in history
            if row_key == key and day and start <= day
        ]
        return history[key, max(starts)] if starts else None

    joined_df = joins.as_of_join(
        spark.createDataFrame(lookups, "key int, day date"),
        spark.createDataFrame(
            [(*version, pay) for version, pay in history.items()],
            "key int, since date, pay int",
        ),
        "key",
        "day",
        "since",
    )
    assert_same_rows(
        joined_df.collect(), [(*row, get_value_as_of(*row)) for row in lookups]
    )


@pytest.mark.usefixtures("many_ranges")
def test_ranks(spark, chance):
    def choose_nullable(*choices):
        return chance.choice([None, *choices])

    records = [
        (
            choose_nullable(1.5, chance.random(), 0.0, -0.0),
            choose_nullable(2**62 + chance.randrange(50)),
        )
        for _ in range(400)
    ]

    def rank(record, index):
        greater = (
            other[index] is not None and other[index] > record[index]
            for other in records
        )
        return None if record[index] is None else 1 + sum(greater)

    ranked_df = ranking.with_ranks(
        spark.createDataFrame(records, "x double, n bigint"), by_x="x", by_n="n"
    )
    assert_same_rows(
        ranked_df.collect(), [(*row, rank(row, 0), rank(row, 1)) for row in records]
    )


@pytest.mark.usefixtures("many_ranges")
def test_exact_quantiles(spark, chance):
    groups = {
        size: [chance.choice([7, chance.randrange(999)]) for _ in range(size)]
        for size in (1, 2, 4, 5, 600)
    }
    groups[None] = [3, 1, 2]
    probabilities = {"low": Fraction(1, 4), "high": Fraction(3, 4), "top": Fraction(1)}
    records = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    quantiles_df = ranking.exact_quantiles(
        spark.createDataFrame(records, "g int, v int"), ["g"], "v", probabilities
    )
    expected = [
        (
            name,
            *(
                sorted(values)[math.ceil(p * len(values)) - 1]
                for p in probabilities.values()
            ),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(quantiles_df.collect(), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark, chance):
    edges = [(n, n + 1) for n in range(2000)]
    edges += [(9999, n) for n in range(5000, 6000)]
    edges += [
        (chance.randrange(20_000, 20_900), chance.randrange(20_000, 20_900))
        for _ in range(500)
    ]
    ignored_edges = [(None, 1), (None, None), (-5, -5), *edges[:10]]
    result_df = connected_components(
        spark.createDataFrame(edges + ignored_edges, "x int, y int")
    )
    expected = [
        (node, min(nodes))
        for nodes in expected_components(edges)
        if len(nodes) > 1
        for node in nodes
    ]
    assert_same_rows(result_df.collect(), expected)


def test_graph_with_only_self_loops_has_no_components(spark):
    assert connected_components(
        spark.createDataFrame([(1, 1)], "x int, y int")
    ).isEmpty()


@pytest.mark.parametrize("source", ["sample", "made up"])
def test_collaboration_groups(spark, test_data, tmp_path, chance, source):
    tasks = [
        make_task("t", f"k{chance.randrange(200)}", f"k{chance.randrange(200)}")
        for _ in range(170)
    ]
    synthetic_dir = add_extracts(
        tmp_path, tasks=[*tasks, *tasks[:9], make_task("t", "N/A")], task_updates=[]
    )
    data_dir = str(test_data / "sf0.1") if source == "sample" else synthetic_dir
    with connect_duckdb(data_dir) as connection:
        edges = connection.sql(
            build_standalone_sql("SELECT assigned_to, project_id FROM silver_tasks")
        )
        groups = expected_components(
            (("person", assignee), ("project", project))
            for assignee, project in edges.fetchall()
        )
    expected = []
    for group in groups:
        people = sorted(name for node_type, name in group if node_type == "person")
        expected += [
            (name, people[0], len(people), len(group) - len(people)) for name in people
        ]
    assert_same_rows(collaboration_groups(spark, data_dir).collect(), expected)


def test_trace_roots_handles_long_chains_cycles_and_their_descendants(spark, chance):
    parents = {
        n: chance.choice([None, *chance.sample(range(150), 20)]) for n in range(150)
    }
    parents |= {1000: None} | {n: n - 1 for n in range(1001, 1020)}
    parents |= {2000: 2006} | {n: n - 1 for n in range(2001, 2150)}
    parents |= {3000: 3000, 3001: 3002, 3002: 3001}

    def find_root(node):
        path = [node]
        while (parent := parents[path[-1]]) is not None and parent not in path:
            path.append(parent)
        return (
            (path[-1], len(path) - 1, False)
            if parent is None
            else (None, None, parent == node)
        )

    roots_df = trace_roots(
        spark.createDataFrame(list(parents.items()), "node int, parent int")
    )
    assert_same_rows(
        roots_df.collect(), [(*edge, *find_root(edge[0])) for edge in parents.items()]
    )


def test_roll_up_aggregates_subtrees(spark, chance):
    parents = {
        n: chance.choice([n - 1] * 12 + [0, None]) if n else None for n in range(300)
    }
    values = {n: chance.randrange(-9, 99) for n in parents}
    subtree_values = defaultdict(list)
    for node, value in values.items():
        while node is not None:
            subtree_values[node].append(value)
            node = parents[node]
    records = [(n, parents[n], values[n], values[n]) for n in parents]
    hierarchy_df = spark.createDataFrame(
        records, "node int, parent int, total bigint, most int"
    )
    totals_df = roll_up(hierarchy_df, {"total": "sum", "most": "max"})
    assert_same_rows(
        totals_df.collect(), [(n, sum(v), max(v)) for n, v in subtree_values.items()]
    )


def test_roll_up_raises_on_cycle(spark):
    cycle_df = spark.createDataFrame(
        [(1, 2, 1), (2, 1, 1)], "node int, parent int, n bigint"
    )
    with pytest.raises(ValueError, match="cycle"):
        roll_up(cycle_df, {"n": "sum"})


def test_finds_pairs_with_edit_distance_one(spark, chance):
    texts = {
        "".join(chance.choices("ab😀", k=chance.randint(1, 5))) for _ in range(250)
    }
    for length in (63, 64, 65, 128, 10_000):
        base = "".join(chance.choices("abcé", k=length))
        texts.add(base)
        for pos in (0, 62, 63, 64, 65, length - 1, length):
            texts |= {
                base[:pos] + "x" + base[pos:],
                base[:pos] + "y" + base[pos + 1 :],
                base[:pos] + base[pos + 1 :],
            }

    def is_one_edit_apart(a, b):
        shorter, longer = sorted((a, b), key=len)
        pos = next(
            (i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y),
            len(shorter),
        )
        return longer[pos + 1 :] == shorter[pos + (len(a) == len(b)) :]

    pairs_df = find_one_edit_pairs(
        spark.createDataFrame([(text,) for text in texts], "text string")
    )
    expected = [
        pair for pair in combinations(sorted(texts), 2) if is_one_edit_apart(*pair)
    ]
    assert_same_rows(map(sorted, pairs_df.collect()), expected)


def test_batch_detection_finds_all_hot_keys(spark):
    fact_df = spark.range(300_000).selectExpr(
        "IF(id % 2 = 0, id % 300, id) AS key", "id AS other"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        assert list(map(len, joins.find_hot_keys_batch(fact_df, ["key", "other"]))) == [
            150,
            0,
        ]


def test_key_prefilter_keeps_all_matches_with_few_false_positives(
    spark, without_broadcasts
):
    fact_df = spark.range(20_000).selectExpr(
        "nullif(id DIV 2, 0) AS key", "'mine' AS _cell"
    )
    lookup_df = spark.range(0, 10_000, 10).selectExpr(
        "int(nullif(id, 0)) AS key", "0 AS _bits"
    )
    filtered_df = joins.prefilter_by_keys(fact_df, lookup_df, "key")
    matches = [(key or None, "mine") for key in range(0, 10_000, 10)] * 2
    assert_same_rows(
        joins.lookup(filtered_df, lookup_df, "key", "left_semi").collect(), matches
    )
    assert filtered_df.count() < 1.01 * len(matches)
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1
    assert joins.prefilter_by_keys(fact_df, lookup_df.limit(0), "key").isEmpty()


def test_saturated_key_prefilter_keeps_all_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "_SIEVE_CELLS", 2)
    assert (
        joins.prefilter_by_keys(spark.range(3000), spark.range(2000), "id").count()
        == 3000
    )
