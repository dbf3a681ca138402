"""Test URL verdicts against brute-force matching of every rule to every URL."""

import random
import re

import pytest

from smeltery.llm.urls import apply_url_rules
from smeltery.session import session_settings
from tests.llm.support import (
    HELPER_COLUMN_NAMES,
    ascii_lower,
    assert_extra_columns_survive,
)
from tests.support import assert_same_rows, rows

PAGES_SCHEMA = "page_id bigint, url string"
RULES = "host string, path string, verdict string"

# All URLs and rules in this module are synthetic.
EDGE_CASE_URLS = [
    None,
    "",
    "a.b/no-scheme",
    "://",
    "http://A.B",
    "http://a.b?q=/x",
    "http://a.b#/x",
    "http://a.b:80/x",
    "http://É.b/é😀?x#y",
    "http://..b/",
    "x://a.b/://c.d/\nx",
    "http://" + "a." * 20_000 + "b/" + "x" * 100_000,
]


def expected_verdict(url: str | None, rules: list[tuple]) -> tuple:
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_nested_rule_verdicts_match_brute_force(spark, without_broadcasts):
    rng = random.Random(1)

    def random_host() -> str:
        return ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 3)))

    def random_path() -> str:
        return "".join(["/", *rng.choices("xy/é😀", k=4)][: rng.randint(0, 5)])

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = (
        [f"https://{random_host()}{random_path()}" for _ in range(1500)]
        + ["http://a.b/x"] * 800
        + EDGE_CASE_URLS
    )
    records = [*enumerate(urls), (None, urls[0]), (0, urls[0])]
    pages = spark.createDataFrame(records, PAGES_SCHEMA).selectExpr(
        "*",
        "'replaced' AS host",
        *(f"'mine' AS `{name}`" for name in HELPER_COLUMN_NAMES),
    )
    result = apply_url_rules(pages, spark.createDataFrame(rules * 2, RULES))
    expected = [(id, *expected_verdict(url, rules)) for id, url in records]
    assert_same_rows(
        rows(result, "page_id", "host", "path", "rule", "verdict"), expected
    )
    assert_extra_columns_survive(result)


def test_edge_case_rules_and_empty_tables(spark):
    pages = spark.createDataFrame(
        [(1, "http://www.a.b"), (2, "http://c.d/")], PAGES_SCHEMA
    )
    edge_case_rules = [
        ("A.B", None, "allow"),
        (None, "/", "allow"),
        ("d", "/", None),
        ("d", "/", "maybe"),
    ]
    rules = spark.createDataFrame(edge_case_rules, RULES)
    verdicts = rows(
        apply_url_rules(pages, rules, default="block"), "page_id", "rule", "verdict"
    )
    assert verdicts == [(1, "a.b", "allow"), (2, None, "block")]
    assert (
        rows(apply_url_rules(pages, rules.limit(0)), "rule", "verdict")
        == [(None, "allow")] * 2
    )
    assert apply_url_rules(pages.limit(0), rules.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="default verdict"):
        apply_url_rules(pages, rules, default="maybe")


def test_skewed_url_is_distributed_across_partitions(spark, without_broadcasts):
    pages = spark.range(9000).selectExpr("'http://a.b/' || id * sign(id % 3) AS url")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = apply_url_rules(
            pages, spark.createDataFrame([("b", "/", "block")], RULES)
        )
        partition_verdicts = result.selectExpr(
            "spark_partition_id() AS task", "verdict"
        )
        partition_sizes = rows(
            partition_verdicts.groupBy("task", "verdict").count(), "count", "verdict"
        )
    assert partition_sizes[-1][0] < 2500 and {
        verdict for _, verdict in partition_sizes
    } == {"block"}
