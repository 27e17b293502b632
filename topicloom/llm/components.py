"""Connected components by graph contraction.

Each round maps every node to the lowest-ranked node among itself and its neighbours, then continues
on the contracted graph (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020). Even rounds rank by node id, which collapses stars and cliques quickly. Odd rounds rank
pseudo-randomly, which shortens chains by a constant factor.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.frames import stage
from topicloom.operators.distribution import find_hot_keys, salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node in an edge list with columns ``one, other``.

    Each component is labelled with its smallest node id. ``edges`` is read several times, so it
    should be materialised. Only aggregations and salted joins are used, so no single task receives
    all edges of a high-degree node.
    """
    mappings = []
    for round_number in count():
        mappings.append(stage(_min_rank_neighbours(edges, round_number), "merges"))
        edges = stage(_contract_edges(edges, mappings[-1]), "edges")
        if edges.isEmpty():
            break
    first_mapping, *later_mappings = mappings
    if not later_mappings:
        return first_mapping.toDF("node", "component")
    roots = later_mappings.pop()
    for mapping in reversed(later_mappings):
        roots = stage(_compose_mappings(mapping, roots), "roots")
    # The first round preserves each component's smallest node, so it is present in roots.
    labels = roots.groupBy("target").agg(F.min("node").alias("smallest"))
    return _compose_mappings(first_mapping, _compose_mappings(roots, labels)).toDF(
        "node", "component"
    )


def _min_rank_neighbours(edges: DataFrame, round_number: int) -> DataFrame:
    def rank_node(node_col: str):
        rank = (
            F.xxhash64(node_col, F.lit(round_number))
            if round_number % 2
            else F.col(node_col)
        )
        return F.struct(rank.alias("rank"), F.col(node_col).alias("id"))

    min_endpoint = F.least(rank_node("one"), rank_node("other")).alias("first")
    endpoints = edges.select(
        F.explode(F.array("one", "other")).alias("node"), min_endpoint
    )
    return endpoints.groupBy("node").agg(
        F.min_by("first.id", "first.rank").alias("target")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    contracted = edges
    for node_col, target_col in (("one", "a"), ("other", "b")):
        is_hot = find_hot_keys(edges, node_col)
        contracted = salted_join(
            contracted,
            mapping.toDF(node_col, target_col),
            [node_col],
            is_hot,
            part_by=edges.columns,
        )
    endpoints = [F.least("a", "b").alias("one"), F.greatest("a", "b").alias("other")]
    return contracted.filter(F.col("a") != F.col("b")).select(endpoints).distinct()


def _compose_mappings(mapping: DataFrame, next_mapping: DataFrame) -> DataFrame:
    lookup = next_mapping.toDF("target", "further")
    is_hot = find_hot_keys(mapping, "target")
    joined = salted_join(mapping, lookup, ["target"], is_hot, "left", ["node"])
    return joined.select("node", F.coalesce("further", "target").alias("target"))
