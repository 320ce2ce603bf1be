"""Connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each pass
maps every node to the lowest-hashing node among itself and its neighbors, shrinking the graph by a
constant factor. A chain of n nodes therefore takes about log n passes, each smaller than the last.
The hash seed is reused for a few consecutive passes, which collapses stars and cliques of any size.
"""

from itertools import count

from pyspark.sql import DataFrame

from wardline.functions.sql import aliased_columns
from wardline.operators.lookup import LookupTable
from wardline.operators.scratch import written

_PASSES_PER_HASH = 3


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Compute the connected components of an edge list (`node`, `other`), excluding nodes with only self-loops.

    Returns `node` and `component`, an arbitrary representative node of the same component.
    """
    edges_df = written(_deduplicate_edges(edges_df))
    leader_lookups: list[LookupTable] = []
    for iteration in count():
        if edges_df.isEmpty():
            break
        leader_lookups.append(
            LookupTable(
                _choose_leaders(edges_df, iteration // _PASSES_PER_HASH), ["node"]
            )
        )
        edges_df = written(_contract_edges(edges_df, leader_lookups[-1]))
    if not leader_lookups:
        return edges_df.selectExpr("node", "other AS component")

    labels_df = leader_lookups.pop().table.withColumnRenamed("leader", "component")
    for leader_lookup in reversed(leader_lookups):
        component_lookup = LookupTable(
            labels_df.withColumnRenamed("node", "leader"), ["leader"]
        )
        labels_df = component_lookup.onto(leader_lookup.table).selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return labels_df


def _choose_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    def hash_expr(column: str) -> str:
        return f"xxhash64({seed}, {column})"

    bidirectional_df = edges_df.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    min_neighbor_df = bidirectional_df.groupBy("node").agg(
        *aliased_columns(other=f"min_by(other, {hash_expr('other')})")
    )
    return min_neighbor_df.selectExpr(
        "node", f"IF({hash_expr('other')} < {hash_expr('node')}, other, node) AS leader"
    )


def _contract_edges(edges_df: DataFrame, leader_lookup: LookupTable) -> DataFrame:
    partially_relabeled_df = leader_lookup.onto(edges_df).selectExpr(
        "other AS node", "leader AS other"
    )
    return _deduplicate_edges(
        leader_lookup.onto(partially_relabeled_df).selectExpr("leader AS node", "other")
    )


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    endpoint_exprs = ("least(node, other) AS node", "greatest(node, other) AS other")
    return edges_df.filter("node <> other").selectExpr(*endpoint_exprs).distinct()
