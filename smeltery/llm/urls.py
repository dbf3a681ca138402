"""URL allow and block rules on host and path, applied with a sort-merge range join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    expr,
    get,
    lit,
    sequence,
    split,
    substring,
    transform,
    when,
)

from smeltery.functions.sql import let, named_columns
from smeltery.llm.documents import ascii_lower
from smeltery.operators.joins import broadcast_if_small, skewed_lookup
from smeltery.sources.workspace import Workspace, materialize

VERDICTS = ("allow", "block")

_RAW_HOST = "coalesce(regexp_extract(url, '://([^/?#]*)', 1), '')"
_PATH = "coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '')"
_HOST = let("written", _RAW_HOST, ascii_lower("written"))
_HOST_LABELS = "split(host, '[.]')"

_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 8
_BOUNDARY_BYTES = 256


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased. The
    path runs from there to ``?``, ``#`` or the end. Both are empty if the URL is null or has no
    ``://``. All rows are kept, including duplicates. Other columns pass through, and empty input
    gives an empty result.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest rule (host plus path) takes precedence; ties
    go to the longer host and then to ``block``. A null path is treated as empty. Rules with no host
    or with a verdict other than ``allow`` or ``block`` are ignored. If no rule matches, ``rule`` is
    null and the verdict is ``default``.

    With the host labels reversed, each rule covers one contiguous interval of keys. A URL has one
    key per parent domain. Keys and interval endpoints are sorted together and matched in a single
    sweep, so the rules are never broadcast and can be as numerous as the pages.
    """
    if default not in VERDICTS:
        raise ValueError(
            f"the default verdict must be one of {VERDICTS}, not {default!r}"
        )
    url_columns = {"host": expr(_HOST), "path": expr(_PATH)}
    parsed_pages = pages.drop("rule", "verdict").withColumns(url_columns)
    with Workspace(pages.sparkSession, "urls") as workspace:
        intervals = workspace.save(_build_rule_intervals(rules)).rows
        host_paths = workspace.save(parsed_pages.select("host", "path").distinct()).rows
        max_labels = intervals.selectExpr("coalesce(max(labels), 1)").first()[0]
        matches = _match_innermost_intervals(
            _build_lookup_points(host_paths, max_labels), intervals
        ).groupBy("host", "path")
        best_matches = matches.agg(
            *named_columns(rule="max(rule).name", verdict="max(rule).verdict")
        )
        best_matches = broadcast_if_small(materialize(best_matches, "url-rules"))
    return skewed_lookup(parsed_pages, best_matches, ["host", "path"]).fillna(
        {"verdict": default}
    )


def _key(labels_expr: str) -> str:
    return f"binary(concat(array_join({labels_expr}, '.'), '/', path))"


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    normalized_rules = rules.filter(
        col("verdict").isin(*VERDICTS) & (col("host") != "")
    ).select(
        *named_columns(host=ascii_lower("host"), path="coalesce(path, '')"), "verdict"
    )
    lower_bound = _key(f"reverse({_HOST_LABELS})")
    return (
        normalized_rules.groupBy("host", "path")
        .agg(*named_columns(verdict="max(verdict)"))
        .selectExpr(
            f"{lower_bound} AS low",
            # 0xFF never occurs in UTF-8, so the upper bound sorts after every key with this prefix.
            f"concat({lower_bound}, X'FF') AS high",
            f"size({_HOST_LABELS}) AS labels",
            """struct(
                length(host || path) AS length, length(host) AS host_length,
                verdict, host || path AS name
            ) AS rule""",
        )
    )


def _build_lookup_points(host_paths: DataFrame, max_labels: int) -> DataFrame:
    """Build a lookup key for each host and parent domain, up to ``max_labels`` labels deep."""
    domains = host_paths.selectExpr(
        "*",
        f"explode(sequence(1, least(size({_HOST_LABELS}), {max_labels}))) AS labels",
    )
    key_expr = _key(f"slice(reverse({_HOST_LABELS}), 1, labels)")
    return domains.selectExpr("host", "path", f"{key_expr} AS key")


def _match_innermost_intervals(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Match each point to its innermost enclosing interval, dropping unmatched points.

    Prefix intervals nest, so the open intervals form a stack. Its height is the running sum of
    pushes and pops, and its top is the last rule pushed at that height. Keys are partitioned into
    ranges that are swept independently; an interval is pushed in every range it overlaps.
    """
    boundaries = _compute_range_boundaries(
        points.select("key").union(intervals.select("low"))
    )
    overlapping_ranges = sequence(
        _find_range_index("low", boundaries), _find_range_index("high", boundaries)
    )
    endpoint_events = intervals.withColumn(
        "range", explode(overlapping_ranges)
    ).selectExpr("range", "stack(2, low, 1, rule, high, -1, NULL) AS (key, push, rule)")
    lookup_events = points.withColumns(
        {"range": _find_range_index("key", boundaries), "push": lit(0)}
    )
    running_window = "ORDER BY key, push DESC ROWS UNBOUNDED PRECEDING"
    return (
        lookup_events.unionByName(endpoint_events, allowMissingColumns=True)
        .withColumn(
            "height", expr(f"sum(push) OVER (PARTITION BY range {running_window})")
        )
        .withColumn(
            "rule",
            expr(
                f"last(rule, true) OVER (PARTITION BY range, height {running_window})"
            ),
        )
        .filter("push = 0 AND height > 0")
    )


def _compute_range_boundaries(keys: DataFrame) -> list[bytes]:
    """Sample boundaries for roughly equal-sized ranges, so a skewed host spans many of them."""
    num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_samples = num_partitions * _RANGES_PER_PARTITION * _SAMPLES_PER_RANGE
    hashed_keys = keys.selectExpr(
        "xxhash64(key) AS draw", f"substr(key, 1, {_BOUNDARY_BYTES}) AS cut"
    )
    sampled_keys = sorted(
        bytes(row.cut) for row in hashed_keys.orderBy("draw").take(num_samples)
    )
    return sampled_keys[::_SAMPLES_PER_RANGE]


def _find_range_index(key_col: str, boundaries: list[bytes]) -> Column:
    """Count the boundaries less than or equal to the key, using binary search."""
    hex_boundaries = split(
        lit(" ".join(boundary.hex().upper() for boundary in boundaries)), " "
    )
    hex_key = F.hex(substring(key_col, 1, _BOUNDARY_BYTES))
    steps = [1 << power for power in range(len(boundaries).bit_length(), -1, -1)]

    def binary_search(target: Column) -> Column:
        return aggregate(
            lit(steps),
            lit(0),
            lambda idx, step: when(
                get(hex_boundaries, idx + step - 1) <= target, idx + step
            ).otherwise(idx),
        )

    return transform(array(hex_key), binary_search)[0]
