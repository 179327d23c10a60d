"""Graph algorithms on an edge table with the string columns ``source`` and ``target``.

Each algorithm runs to convergence, with no iteration limit. State is checkpointed to the shared scratch
folder, so query plans stay short and a lost executor costs at most the current iteration.

Paginated pages form long chains, where one shuffle per hop would be slow. Edges are therefore partitioned into
blocks of at most roughly ``block_links`` edges, distributed across the cores, and each task traverses its block
locally as far as it can. Small and large graphs use the same code path.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
    zip_with,
)

from logkiln.operators.ordered import with_running_aggregates
from logkiln.scratch import IterationCheckpoint, materialize, materialize_with_count
from logkiln.workers import rebatch_by_size, distribute_package

EDGES_PER_BLOCK = 1_000_000
# Union-find on fewer edges than this takes less time than launching a task.
MIN_EDGES_PER_TASK = 10_000

# Number of recent PageRank iterations used for Anderson acceleration.
ACCELERATION_HISTORY_SIZE = 6


def connected_components(
    links: DataFrame, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return the ``component`` (a representative node) of every ``node`` linked to another, ignoring edge direction.

    Node IDs may be strings or numbers. In each iteration, every task runs union-find on its edges one block at a
    time. Each node is mapped to the lowest-hash node that any block connects it to, and the edges are relabelled
    (local contraction; Łącki, Mirrokni and Włodarczyk, 2018). Regardless of partitioning, the graph shrinks by
    a constant factor per iteration, so even a long chain needs only a logarithmic number of iterations.
    """

    def deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
        undirected = edges.filter("source != target").selectExpr(
            "least(source, target) as source", "greatest(source, target) as target"
        )
        return materialize_with_count(undirected.distinct())

    distribute_package(links.sparkSession)
    links, edge_count = deduplicate_edges(links)
    mappings = []
    while edge_count:
        mapping = _find_min_rank_roots(
            links.coalesce(math.ceil(edge_count / MIN_EDGES_PER_TASK)),
            block_links,
            seed=len(mappings),
        )
        mappings.append(mapping)
        for end in ("source", "target"):
            links = (
                links.join(mapping.toDF(end, "moved"), end)
                .withColumn(end, col("moved"))
                .drop("moved")
            )
        links, edge_count = deduplicate_edges(links)
    if not mappings:
        return links.toDF("node", "component")

    components = mappings.pop()
    while mappings:
        resolved = mappings.pop().join(
            components.toDF("component", "final"), "component", "left"
        )
        components = materialize(
            resolved.select("node", coalesce("final", "component").alias("component"))
        )
    return components


def _find_min_rank_roots(links: DataFrame, block_links: int, seed: int) -> DataFrame:
    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_union_find, rebatch_by_size(batches, block_links))

    node_type = links.schema["source"].dataType.simpleString()
    ranked = links.withColumns(
        {f"{end}_rank": xxhash64(lit(seed), end) for end in ("source", "target")}
    )
    block_roots = ranked.mapInArrow(
        find_roots, f"node {node_type}, root {node_type}, rank bigint"
    )
    return materialize(
        block_roots.groupBy("node").agg(min_by("root", "rank").alias("component"))
    )


def _encode_edge_endpoints(block: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode a block's edges, returning the distinct nodes and the source and target indices."""
    nodes = pa.concat_arrays(
        [block["source"].combine_chunks(), block["target"].combine_chunks()]
    ).dictionary_encode()
    return nodes.dictionary, *np.split(nodes.indices.to_numpy().astype(np.intp), 2)


def _union_find(block: pa.Table) -> pa.RecordBatch:
    """Map each ``node`` to its ``root``: the node with the lowest ``rank`` in its component within the block."""
    nodes, source, target = _encode_edge_endpoints(block)
    rank = np.empty(len(nodes), np.int64)
    rank[source], rank[target] = (
        block["source_rank"].to_numpy(),
        block["target_rank"].to_numpy(),
    )
    rank_order = np.argsort(rank)
    position = np.argsort(rank_order)
    parent = np.arange(len(nodes))
    source = position[source]
    target = position[target]
    while len(source):
        np.minimum.at(parent, np.maximum(source, target), np.minimum(source, target))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[source] != parent[target]
        source = parent[source[unmerged]]
        target = parent[target[unmerged]]
    root = rank_order[parent[position]]
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(root), "rank": rank[root]}
    )


@dataclass(frozen=True)
class _EdgeBlocks:
    """Edges pre-partitioned into blocks, so that each iteration shuffles only node rows.

    Blocks are filled in order of source name, which co-locates related pages. For each ``node`` with outgoing edges,
    ``sources`` holds its first block (``home``) and its number of blocks (``span``), which exceeds 1 only for hubs.
    """

    sources: DataFrame
    links: DataFrame
    partitions: int

    def follow(
        self,
        nodes: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block's edges, cogrouped with the ``nodes`` that have outgoing edges in that block."""
        assigned = nodes.withColumn(
            "block", expr("explode(sequence(home, home + span - 1))")
        ).drop("home", "span")
        cogrouped = self.links.groupBy("block").cogroup(
            assigned.repartition(self.partitions, "block").groupBy("block")
        )
        return cogrouped.applyInArrow(func, schema)


@contextmanager
def _partition_edges(links: DataFrame, block_links: int) -> Iterator[_EdgeBlocks]:
    """Partition edges into blocks and cache them for the duration of the context.

    Adds ``share``, the edge's fraction of its source's total ``weight``, and ``leaves``, a flag for cross-block edges.
    """
    distribute_package(links.sparkSession)
    links, edge_count = materialize_with_count(links)
    block_size = max(
        min(
            block_links,
            math.ceil(edge_count / links.sparkSession.sparkContext.defaultParallelism),
        ),
        1,
    )
    sources = links.groupBy("source").agg(
        F.sum("weight").alias("total"), count("*").alias("degree")
    )
    sources = materialize(
        with_running_aggregates(
            sources, [], ["source"], {"end": (F.sum, "degree")}
        ).selectExpr(
            "source",
            "total",
            f"(end - degree) div {block_size} as home",
            f"ceil(degree / {block_size}) as span",
        )
    )
    targets = sources.selectExpr(
        "source as target", "if(span = 1, home, -1) as target_block"
    )
    assigned = links.join(sources, "source").withColumn(
        "block", expr("home + pmod(xxhash64(target), span)")
    )
    assigned = assigned.join(targets, "target", "left").selectExpr(
        "block",
        "source",
        "target",
        "weight / total as share",
        "coalesce(target_block != block, false) as leaves",
    )
    num_partitions = math.ceil(edge_count / block_size) or 1
    # Lost cache partitions are recomputed from the materialized tables.
    cached = (
        assigned.repartition(num_partitions, "block")
        .sortWithinPartitions("block")
        .persist()
    )
    try:
        yield _EdgeBlocks(
            sources.selectExpr("source as node", "home", "span"), cached, num_partitions
        )
    finally:
        cached.unpersist()


def shortest_hops_from(
    links: DataFrame, start: str, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each ``node`` reachable from ``start``, its ``depth``, and its smallest ``parent`` one level up.

    In each iteration, every block runs a breadth-first search from the nodes whose depth just improved, and the
    results are merged into one table. The iteration count is the maximum number of block crossings on a shortest path.
    """
    links = links.filter(
        (col("target") != start) & (col("source") != col("target"))
    ).distinct()
    discovered = links.sparkSession.range(1, numPartitions=1).select(
        lit(start).alias("node"),
        lit(0).alias("depth"),
        lit(None).cast("string").alias("parent"),
    )
    best_path = F.min(when(isnotnull("depth"), struct("depth", "parent"))).alias("way")
    in_frontier = expr("home is not null and not depth <=> depth_before")
    with _partition_edges(links.withColumn("weight", lit(1)), block_links) as blocks:
        checkpoint = IterationCheckpoint().store
        state = blocks.sources.withColumn("depth_before", lit(None).cast("int"))
        passthrough = [
            F.max(name).alias(name) for name in ("home", "span", "depth_before")
        ]
        while True:
            merged = (
                state.unionByName(discovered, allowMissingColumns=True)
                .groupBy("node")
                .agg(best_path, *passthrough)
            )
            state, frontier_size = checkpoint(
                merged.select("*", "way.*").drop("way"), count_if(in_frontier)
            )
            if not frontier_size:
                return state.filter("depth is not null").select(
                    "node", "depth", "parent"
                )
            frontier = state.filter(in_frontier).select("node", "depth", "home", "span")
            discovered = blocks.follow(
                frontier, _bfs_block, "node string, depth int, parent string"
            )
            state = state.withColumn("depth_before", col("depth"))


def _lookup_node_values(
    nodes: pa.Array, table: pa.Table, column: str, default: float
) -> np.ndarray:
    return (
        table[column]
        .take(pc.index_in(nodes, table["node"]))
        .fill_null(default)
        .to_numpy()
        .copy()
    )


def _bfs_block(links: pa.Table, frontier: pa.Table) -> pa.Table:
    """Search one block from ``frontier``, returning each reached node's minimum ``depth`` and smallest ``parent``."""
    unreached = np.iinfo(np.int32).max - 1
    nodes, source, target = _encode_edge_endpoints(links.sort_by("source"))
    depth = _lookup_node_values(nodes, frontier, "depth", unreached)
    edge_offsets = np.searchsorted(source, np.arange(len(nodes) + 1))
    improved = np.flatnonzero(depth < unreached)
    while len(improved):
        degree = edge_offsets[improved + 1] - edge_offsets[improved]
        out_edges = np.arange(degree.sum()) + np.repeat(
            edge_offsets[improved + 1] - degree.cumsum(), degree
        )
        out_edges = out_edges[depth[source[out_edges]] + 1 < depth[target[out_edges]]]
        np.minimum.at(depth, target[out_edges], depth[source[out_edges]] + 1)
        improved = np.unique(target[out_edges])
    shortest_path_edges = np.flatnonzero(depth[source] + 1 == depth[target])
    reached, first_index = np.unique(target[shortest_path_edges], return_index=True)
    parent = source[shortest_path_edges[first_index]]
    return pa.table(
        {
            "node": nodes.take(reached),
            "depth": depth[reached],
            "parent": nodes.take(parent),
        }
    )


def page_rank(
    nodes: DataFrame,
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
    block_links: int = EDGES_PER_BLOCK,
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` over edges with a ``weight``, to within a relative ``tolerance``.

    In each iteration, a node starts with 1 plus its estimated inflow from other blocks (``assumed``), and every block
    propagates those scores along its own edges. The 1 accounts for teleportation and for the rank that dangling nodes
    distribute uniformly. The largest residual between actual and estimated inflow bounds the relative error of every
    score. Each new estimate is the combination of recent results that minimizes the residual (Anderson acceleration;
    Anderson, 1965), which converges in far fewer iterations than plain fixed-point iteration.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")

    def propagate(block: pa.Table, input_scores: pa.Table) -> pa.Table:
        return _propagate_block_scores(
            block, input_scores, damping, negligible=tolerance / 100
        )

    indices = range(ACCELERATION_HISTORY_SIZE)
    products = array(
        *(F.sum(get("errors", i) * get("errors", j)) for i in indices for j in indices)
    )
    convergence_metrics = struct(
        expr("zeroifnull(max(abs(errors[0]))) as error"),
        F.sum("score").alias("total"),
        products.alias("products"),
    )
    with _partition_edges(links, block_links) as blocks:
        checkpoint = IterationCheckpoint().store
        empty_array = array().cast("array<double>")
        state = nodes.select("node").join(blocks.sources, "node", "left")
        state = state.withColumns(
            {"assumed": lit(0.0), "results": empty_array, "errors": empty_array}
        )
        while True:
            input_scores = state.selectExpr(
                "node", "1 + assumed as score", "home", "span"
            )
            flows = blocks.follow(
                input_scores, propagate, "node string, gained double, sent double"
            )
            flows = flows.groupBy("node").agg(
                F.sum("gained").alias("gained"), F.sum("sent").alias("sent")
            )
            next_state = (
                state.join(flows, "node", "left")
                .fillna(0, ["gained", "sent"])
                .selectExpr(
                    "node",
                    "home",
                    "span",
                    "1 + assumed + gained as score",
                    f"slice(array_prepend(results, sent), 1, {ACCELERATION_HISTORY_SIZE}) as results",
                    f"slice(array_prepend(errors, sent - assumed), 1, {ACCELERATION_HISTORY_SIZE}) as errors",
                )
            )
            state, metrics = checkpoint(next_state, convergence_metrics)
            # Normalizing the scores to sum to 1 can double the error. The second bound allows for floating-point noise.
            if metrics.error <= max(tolerance / 2.1, 1e-14 * (metrics.total or 0)):
                return state.select(
                    "node", (col("score") / metrics.total).alias("score")
                )
            terms = zip_with(
                "results",
                lit(_min_norm_weights(metrics.products)),
                lambda result, weight: result * weight,
            )
            state = state.withColumn(
                "assumed", aggregate(terms, lit(0.0), lambda acc, x: acc + x)
            )


def _min_norm_weights(inner_products: list[float | None]) -> list[float]:
    """Return weights that sum to 1 and minimize the norm of a linear combination of vectors.

    ``inner_products`` is their flattened Gram matrix, with None for vectors that do not exist yet.
    """
    gram = np.array([product for product in inner_products if product is not None])
    gram = gram.reshape(math.isqrt(len(gram)), -1)
    scale = 1 / np.sqrt(np.diag(gram))
    weights = scale * np.linalg.solve(
        gram * np.outer(scale, scale) + 1e-10 * np.eye(len(gram)), scale
    )
    return (weights / weights.sum()).tolist()


def _propagate_block_scores(
    links: pa.Table, input_scores: pa.Table, damping: float, negligible: float
) -> pa.Table:
    """Return each node's inflow from one block, along internal edges (``gained``) and cross-block edges (``sent``)."""
    nodes, source, target = _encode_edge_endpoints(links)
    edge_weights = damping * links["share"].to_numpy()
    cross_block_weights = edge_weights * links["leaves"].to_numpy()
    initial_scores = _lookup_node_values(nodes, input_scores, "score", 0.0)
    internal_inflow = np.zeros(len(nodes))
    delta = initial_scores
    while np.abs(delta).sum() > negligible:
        delta = np.bincount(
            target, delta[source] * (edge_weights - cross_block_weights), len(nodes)
        )
        internal_inflow += delta
    external_inflow = np.bincount(
        target,
        (initial_scores + internal_inflow)[source] * cross_block_weights,
        len(nodes),
    )
    return pa.table(
        {
            "node": nodes,
            "gained": internal_inflow,
            "sent": external_inflow.astype(float),
        }
    )
