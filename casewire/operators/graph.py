"""Graph operators whose iteration count is logarithmic in the length of the longest chain."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from casewire.operators.skew import salted_join
from casewire.workspace.scratch import materialize, materialize_and_count


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve `node -> target` edges (at most one per node) to their terminal targets.

    Returns `node`, the terminal `target` and `hops`; the last two are null if the chain enters a
    cycle. Pointer jumping doubles the lookahead each iteration. A terminating chain has a node at
    every distance from its end, so if an iteration resolves no nodes, only cyclic chains remain.
    """
    chains = edges.select(
        "node", "target", lit(1).cast("bigint").alias("hops"), lit(False).alias("ended")
    )
    chains, n_unresolved = materialize_and_count(chains)
    while n_unresolved:
        successors = chains.select(
            col("node").alias("target"),
            struct("target", "hops", "ended").alias("ahead"),
        )
        extended = salted_join(
            chains.where("NOT ended"), successors, "target", "left"
        ).select(
            "node",
            coalesce("ahead.target", "target").alias("target"),
            (col("hops") + coalesce("ahead.hops", lit(0))).alias("hops"),
            coalesce("ahead.ended", lit(True)).alias("ended"),
        )
        prev_n_unresolved = n_unresolved
        chains, n_unresolved = materialize_and_count(
            chains.where("ended").unionByName(extended), ~col("ended")
        )
        if n_unresolved == prev_n_unresolved:
            break
    return chains.select(
        "node",
        *(when(col("ended"), col(name)).alias(name) for name in ("target", "hops"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node with an undirected edge `a - b` to another.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the
    neighbour with the smallest hash, and the contracted graph is rehashed until no edges remain.
    The graph shrinks by a constant factor per iteration regardless of its shape, and no component
    has to fit in a single task. Each component is labelled with one of its node ids. Alternate
    iterations rank by node id instead, which collapses a star centred on its smallest node at once.
    """
    mappings: list[DataFrame] = []
    edges, n_edges = materialize_and_count(_simplify_edges(edges))
    if not n_edges:
        return edges.toDF("node", "component")
    while n_edges:
        mapping = materialize(_choose_leaders(edges, seed=len(mappings)))
        mappings.append(mapping)
        for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
            edges = edges.join(
                mapping.withColumnRenamed("node", endpoint), endpoint
            ).select(col("component").alias(endpoint), other_endpoint)
        edges, n_edges = materialize_and_count(_simplify_edges(edges))

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return components


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, normalise edges so that `a < b`, and deduplicate them."""
    endpoints = (least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return edges.where("a <> b").select(*endpoints).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the smallest of itself and its neighbours, by hash if `seed` is odd."""
    rank_a, rank_b = (
        xxhash64(lit(seed), endpoint) if seed % 2 else col(endpoint)
        for endpoint in "ab"
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            when(rank_a <= rank_b, col("a")).otherwise(col("b")).alias("leader"),
            least(rank_a, rank_b).alias("rank"),
        )
        .groupBy("node")
        .agg(min_by("leader", "rank").alias("component"))
    )
