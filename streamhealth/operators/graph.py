"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamhealth.scratch import (
    repartition_for_write,
    materialize,
    materialize_with_count,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``a``-``b`` edge list with its connected component, ``group``.

    A component is identified by one of its nodes. In every iteration, each node chooses its
    neighbour with the smallest hash, then merges into that neighbour or that neighbour's choice,
    whichever has the smaller hash. This shrinks the graph by a constant factor, so even a long
    chain takes a logarithmic number of iterations, and a star of any size takes one. Adjacency
    lists are never collected, so high-degree nodes are safe.

    Nodes that only have self-loops are omitted.
    """
    edges, edge_count = materialize_with_count(_drop_self_loops(edges))
    mappings, edges_halved = [], True
    for seed in count():
        chosen_neighbours = materialize(
            repartition_for_write(
                _choose_min_hash_neighbours(edges, seed), 2 * edge_count
            )
        )
        mappings.append(_merge_chosen_neighbours(chosen_neighbours, seed))
        contracted = _contract_edges(edges, mappings[-1])
        previous_edge_count = edge_count
        # Parallel edges don't affect neighbour choice, so only pay for the deduplication shuffle
        # when the previous iteration failed to halve the edge count.
        contracted = contracted if edges_halved else contracted.distinct()
        edges, edge_count = materialize_with_count(
            repartition_for_write(contracted, previous_edge_count)
        )
        if not edge_count:
            break
        edges_halved = edge_count <= previous_edge_count // 2
    # Compose in reverse, starting from the smallest mapping, so each iteration's nodes are joined
    # only once.
    return reduce(
        lambda acc, mapping: _compose_mappings(mapping, acc), reversed(mappings)
    )


def _join_next_group(first: DataFrame, second: DataFrame) -> DataFrame:
    """Look up each ``group`` of ``first`` as a node in ``second``, adding the result as ``next``."""
    next_groups = second.select(
        F.col("node").alias("group"), F.col("group").alias("next")
    )
    return first.join(next_groups, "group", "left")


def _compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return each node's group after applying the ``first`` mapping and then the ``second``."""
    return _join_next_group(first, second).select(
        "node", F.coalesce("next", "group").alias("group")
    )


def _merge_chosen_neighbours(chosen_neighbours: DataFrame, seed: int) -> DataFrame:
    next_has_smaller_hash = F.xxhash64("next", F.lit(seed)) < F.xxhash64(
        "group", F.lit(seed)
    )
    group = F.when(next_has_smaller_hash, F.col("next")).otherwise(F.col("group"))
    return _join_next_group(chosen_neighbours, chosen_neighbours).select(
        "node", group.alias("group")
    )


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(F.col("a") != F.col("b"))


def _choose_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    directed_edges = (
        F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    )
    return (
        edges.select(F.inline(F.array(*directed_edges)))
        .groupBy("node")
        .agg(F.min_by("other", F.xxhash64("other", F.lit(seed))).alias("group"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(mapping, F.col(endpoint) == F.col("node")).withColumn(
            endpoint, F.col("group")
        )
        edges = edges.select("a", "b")
    return _drop_self_loops(edges)
