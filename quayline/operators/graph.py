"""Iterative graph algorithms built on joins and aggregations, checkpointed every iteration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quayline.frames import union_all
from quayline.operators.joins import ShardedTable, lookup_join
from quayline.workspace import checkpoint

_EDGE_COLUMNS = ("source", "target")


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("source") != F.col("target"))


def _checkpoint_and_count(
    df: DataFrame, condition: Column | bool = True
) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        df.observe(observation, F.count_if(F.lit(condition)).alias("found"))
    )
    return checkpointed, observation.get["found"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to every ``node`` of the undirected (``source``, ``target``) edges.

    A component is identified by one of its nodes. Nodes with only self-loops are excluded.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). In each iteration every
    node merges into the neighbour, or itself, with the lowest hash. That removes a constant
    fraction of the nodes regardless of topology, so even a long chain takes O(log n) iterations,
    each on less data than the one before.
    """
    directed_edges = _drop_self_loops(edges).select(*_EDGE_COLUMNS)
    symmetric_edges = directed_edges.union(
        directed_edges.select(*reversed(_EDGE_COLUMNS))
    ).distinct()
    active_edges, edge_count = _checkpoint_and_count(symmetric_edges)
    mappings = [_find_min_neighbours(active_edges, seed=0)]
    while edge_count:
        active_edges, edge_count = _checkpoint_and_count(
            _contract_edges(active_edges, mappings[-1])
        )
        if edge_count:
            mappings.append(_find_min_neighbours(active_edges, seed=len(mappings)))

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, components.toDF("component", "later"), ["component"]
        )
        components = joined.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return components


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashed_nodes = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in _EDGE_COLUMNS
    )
    min_node = F.min(F.least(*hashed_nodes))["node"]
    return edges.groupBy(F.col("source").alias("node")).agg(min_node.alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in _EDGE_COLUMNS:
        joined = lookup_join(edges, mapping, {endpoint: "node"}, "inner")
        edges = joined.withColumn(endpoint, F.col("component")).drop("component")
    return _drop_self_loops(edges).distinct()


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum total ``cost`` from every ``source`` to every other reachable ``target``.

    Edges are directed and costs must be non-negative. ``direct_cost`` is the single-edge cost.

    Runs Bellman-Ford from all sources at once: each iteration extends by one edge only the paths
    improved in the previous one, until convergence. Sink nodes cannot shorten a path, so they are
    excluded until a final extension, and a source with no improved path leaves the active set.
    The outgoing edges of high-degree nodes are sharded to spread the skewed join over many tasks.
    """
    edges = checkpoint(_drop_self_loops(edges).select(*_EDGE_COLUMNS, "cost"))
    sources = edges.select("source").distinct()
    non_sink_edges, improved_count = _checkpoint_and_count(
        lookup_join(edges, sources, {"target": "source"}, "left_semi")
    )
    paths = non_sink_edges.withColumn("improved", F.lit(True))
    converged = []
    hops = _build_hop_table(non_sink_edges)
    while improved_count:
        active_sources = paths.filter("improved").select("source").distinct()
        converged.append(lookup_join(paths, active_sources, ["source"], "left_anti"))
        active_paths = lookup_join(paths, active_sources, ["source"], "left_semi")
        relaxed = _aggregate_min_costs(
            active_paths, _extend_paths(paths.filter("improved"), hops), "known"
        )
        is_improved = F.col("known").isNull() | (F.col("cost") < F.col("known"))
        paths, improved_count = _checkpoint_and_count(
            relaxed.select(*_EDGE_COLUMNS, "cost", is_improved.alias("improved")),
            F.col("improved"),
        )
    return _aggregate_min_costs(
        edges,
        _extend_paths(union_all([*converged, paths]), _build_hop_table(edges)),
        "direct_cost",
    )


def _aggregate_min_costs(
    known_paths: DataFrame, candidates: DataFrame, known_cost_col: str
) -> DataFrame:
    """Return each pair's minimum ``cost`` over all paths, and its minimum over ``known_paths``."""
    paths = known_paths.select(
        *_EDGE_COLUMNS, "cost", F.col("cost").alias(known_cost_col)
    )
    return (
        paths.unionByName(candidates, allowMissingColumns=True)
        .groupBy(*_EDGE_COLUMNS)
        .agg(F.min("cost").alias("cost"), F.min(known_cost_col).alias(known_cost_col))
    )


def _build_hop_table(edges: DataFrame) -> ShardedTable:
    return ShardedTable.of(edges.toDF("target", "next_stop", "hop_cost"), ["target"])


def _extend_paths(paths: DataFrame, hops: ShardedTable) -> DataFrame:
    """Extend every path by one edge. The self-loop filter also drops paths with no next hop."""
    extended = hops.join_to(paths).select(
        "source",
        F.col("next_stop").alias("target"),
        (F.col("cost") + F.col("hop_cost")).alias("cost"),
    )
    return _drop_self_loops(extended)
