"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame

from smeltery.functions.sql import named_columns
from smeltery.operators.joins import lookup
from smeltery.sources.workspace import Workspace, materialize


def select_anchor(node: str) -> str:
    """Return a SQL aggregate that selects a group's anchor node.

    Linking each member to the anchor avoids generating all pairwise edges. The anchor is the node
    that leader election would choose, so the group merges in the first iteration.
    """
    return f"min({_hash_rank(node)}).id"


def _hash_rank(node: str) -> str:
    return f"struct(xxhash64({node}) AS rank, {node} AS id)"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node of its ``component``.

    ``edges`` has two columns of the same type. Direction, duplicates, self-loops and nulls are
    ignored.

    Each iteration merges every node into a nearby leader and rewrites the edges between leaders.
    Leaders are chosen by hash, so even a sorted chain shrinks by a constant factor: there are
    O(log n) iterations, each on fewer edges than the last. Neighbours are aggregated rather than
    collected into lists, so a high-degree node costs no more than other nodes.
    """
    with Workspace(edges.sparkSession, "components") as workspace:
        graph = workspace.save(_normalize_edges(edges.toDF("a", "b")))
        leader_mappings = []
        while graph.counted:
            leaders = workspace.save(_choose_leaders(graph.rows)).rows
            leader_mappings.append(leaders)
            previous, graph = graph, workspace.save(
                _contract_edges(graph.rows, leaders)
            )
            workspace.remove(previous.path)
        if not leader_mappings:
            return edges.toDF("node", "component").filter("false")
        final_leaders = leader_mappings.pop()
        while leader_mappings:
            final_leaders = _follow_leaders(leader_mappings.pop(), final_leaders)
        labels = materialize(final_leaders, "labels")
    component_ids = labels.groupBy("leader").agg(*named_columns(component="min(node)"))
    return lookup(labels, component_ids, "leader", "inner").select("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame) -> DataFrame:
    """Point each node at its lowest-hash neighbour (or itself), then apply one pointer jump."""
    min_rank = f"least({_hash_rank('a')}, {_hash_rank('b')})"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_rank} AS candidate"
    )
    leaders = candidates.groupBy("node").agg(*named_columns(leader="min(candidate).id"))
    return _follow_leaders(leaders, leaders)


def _follow_leaders(leaders: DataFrame, next_leaders: DataFrame) -> DataFrame:
    """Replace each leader with its own leader in ``next_leaders``, if it has one."""
    joined_df = lookup(leaders, next_leaders.toDF("leader", "next_leader"), "leader")
    return joined_df.selectExpr("node", "coalesce(next_leader, leader) AS leader")


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup(
            edges, leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint, "inner"
        )
    return _normalize_edges(edges.selectExpr("leader_a AS a", "leader_b AS b"))
