"""Traversal of parent-child hierarchies of any depth by pointer jumping.

Each iteration multiplies the distance a pointer spans, so the iteration count is logarithmic in the
maximum depth. The state has one row per node; the transitive closure is never built.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from smeltery.functions.sql import named_columns, quote
from smeltery.operators.joins import flag_has_parent, lookup
from smeltery.sources.workspace import Workspace

# Three pointer jumps between writes quadruple the distance covered.
_JUMPS_PER_PASS = 3


def trace_roots(parent_links: DataFrame) -> DataFrame:
    """Resolve each node's root and depth, and detect cycles.

    ``parent_links`` has one row per ``node`` with its ``parent``, which is another node or null.
    The result adds ``root`` and ``depth``, both null if no root is reachable, and ``in_cycle``,
    which is true if the node is its own ancestor.
    """
    workspace = Workspace(parent_links.sparkSession, "roots")
    initial_df = parent_links.selectExpr(
        "node",
        "parent",
        "coalesce(parent, node) AS ancestor",
        "bigint(parent IS NOT NULL) AS steps",
        "parent IS NULL AS rooted",
    )
    state = workspace.save(initial_df, counting="NOT rooted")
    ancestor_count = None
    while state.counted:
        previous = state
        state = workspace.save(_jump_pointers(state.rows), counting="NOT rooted")
        workspace.remove(previous.path)
        if state.counted == previous.counted:
            # No new node reached a root, so none will. The remaining ancestors converge on the
            # cycles, and are exactly the cycle nodes once their distinct count stops decreasing.
            previous_ancestor_count = ancestor_count
            ancestor_count = _unrooted_ancestors(state.rows).distinct().count()
            if ancestor_count == previous_ancestor_count:
                break
    resolved_df = state.rows.selectExpr(
        "node",
        "parent",
        "IF(rooted, ancestor, NULL) AS root",
        "IF(rooted, steps, NULL) AS depth",
    )
    return flag_has_parent(
        resolved_df, "node", _unrooted_ancestors(state.rows), "in_cycle", "ancestor"
    )


def _unrooted_ancestors(state_df: DataFrame) -> DataFrame:
    return state_df.filter("NOT rooted").select("ancestor")


def _jump_pointers(state_df: DataFrame) -> DataFrame:
    next_ancestors = state_df.selectExpr(
        "node AS ancestor", "struct(ancestor, steps, rooted) AS onward"
    )
    unresolved_df = state_df.filter("NOT rooted")
    for _ in range(_JUMPS_PER_PASS):
        unresolved_df = lookup(unresolved_df, next_ancestors, "ancestor").selectExpr(
            "node",
            "parent",
            "onward.ancestor",
            "steps + onward.steps AS steps",
            "onward.rooted",
        )
    return state_df.filter("rooted").unionByName(unresolved_df)


def roll_up(forest: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Aggregate columns over each ``node`` and all of its descendants.

    ``forest`` has one row per ``node`` with its ``parent`` and must be acyclic; :func:`trace_roots`
    detects cycles. ``measures`` maps column names to ``"sum"``, ``"min"`` or ``"max"``.

    After ``k`` iterations a node holds the aggregate of the top ``2**k`` levels of its subtree.
    Propagating it to the ancestor ``2**k`` levels up doubles the levels that ancestor covers.
    """
    workspace = Workspace(forest.sparkSession, "subtrees")
    columns = list(map(quote, measures))
    aggregations = named_columns(
        ancestor="max(ancestor)",
        **{name: f"{function}({quote(name)})" for name, function in measures.items()},
    )
    has_ancestor = "ancestor IS NOT NULL"
    state = workspace.save(
        forest.selectExpr("node", "parent AS ancestor", *columns), has_ancestor
    )
    while state.counted:
        next_ancestors = state.rows.selectExpr(
            "node AS ancestor", "ancestor AS next_ancestor"
        )
        advanced_df = lookup(state.rows, next_ancestors, "ancestor").selectExpr(
            "node", "next_ancestor AS ancestor", *columns
        )
        propagated_df = state.rows.filter(has_ancestor).selectExpr(
            "ancestor AS node", *columns
        )
        merged_df = (
            advanced_df.unionByName(propagated_df, allowMissingColumns=True)
            .groupBy("node")
            .agg(*aggregations)
        )
        previous = state
        state = workspace.save(merged_df, has_ancestor)
        workspace.remove(previous.path)
        if state.counted == previous.counted:
            raise ValueError("the parent links contain a cycle")
    return state.rows.drop("ancestor")
