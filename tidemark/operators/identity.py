"""Entity resolution: group keys that are transitively linked by shared values."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemark.functions.names import quote_identifier
from tidemark.operators.skew import salted_join
from tidemark.scratch import materialize, materialize_if_large


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a ``leader``: the node with the lowest seeded hash among itself and its neighbours."""
    candidates_df = edges.selectExpr(
        "stack(4, a, a, a, b, b, b, b, a) AS (node, candidate)"
    )
    return candidates_df.groupBy("node").agg(
        expr(f"min_by(candidate, xxhash64({seed}, candidate)) AS leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    joined_df = edges
    for endpoint in "ab":
        joined_df = salted_join(
            joined_df,
            leaders.toDF(endpoint, f"leader_{endpoint}"),
            [endpoint],
            like=edges,
        )
    endpoint_exprs = (
        "least(leader_a, leader_b) AS a",
        "greatest(leader_a, leader_b) AS b",
    )
    return (
        joined_df.where("leader_a != leader_b").selectExpr(*endpoint_exprs).distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` in the edges ``a``-``b`` with a ``leader`` that identifies its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Each iteration merges nodes into a neighbour and drops finished components. The graph shrinks by a constant factor,
    so even a long path takes O(log n) iterations. Each iteration is materialized to truncate its lineage.
    """
    edges, leader_mappings = materialize(edges), []
    for seed in count():
        leader_mappings.append(materialize_if_large(_assign_leaders(edges, seed)))
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))
        if edges.isEmpty():
            break

    components_df = leader_mappings.pop()
    for mapping_df in reversed(leader_mappings):
        joined_df = salted_join(
            mapping_df, components_df.toDF("leader", "final"), ["leader"], "left"
        )
        components_df = materialize_if_large(
            joined_df.selectExpr("node", "coalesce(final, leader) AS leader")
        )
    return components_df


def find_linked_groups(df: DataFrame, key: str, link_column: str) -> DataFrame:
    """Return the keys linked directly or transitively by ``link_column``, with ``group_id`` and ``group_size``.

    ``group_id`` is the smallest key in the group. Keys that share a value are connected to the smallest of them
    rather than pairwise, so the edge count stays linear even when millions of keys share a value.
    """
    links_df = df.selectExpr(
        f"{quote_identifier(key)} AS a", f"{quote_identifier(link_column)} AS link"
    ).where("link IS NOT NULL")
    distinct_links_df = materialize(links_df.distinct())
    shared_links_df = (
        distinct_links_df.groupBy("link")
        .agg(expr("min(a) AS b"), expr("count(*) AS holders"))
        .where("holders > 1")
    )
    members_df = connected_components(
        salted_join(distinct_links_df, shared_links_df, ["link"])
        .where("a != b")
        .select("a", "b")
        .distinct()
    )
    groups_df = members_df.groupBy("leader").agg(
        expr("min(node) AS group_id"), expr("count(*) AS group_size")
    )
    return salted_join(members_df, groups_df, ["leader"]).selectExpr(
        f"node AS {quote_identifier(key)}", "group_id", "group_size"
    )
