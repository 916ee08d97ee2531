"""Connected components and shortest paths on edge tables with the columns ``src`` and ``dst``.

Node ids are strings; connected components also accepts numeric ids. Each iteration is materialized
to scratch space, which truncates lineage and limits recomputation after executor loss to one step.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.execution import task_code
from listenlake.operators.joins import join_dimension
from listenlake.operators.ranking import first_per_key
from listenlake.storage.scratch import materialize


def connect_members(
    memberships: DataFrame, group_cols: Sequence[str], member_col: str
) -> DataFrame:
    """Return the connected ``component`` of each member that shares a group with another member.

    Each group is linked as a star around its smallest member to avoid generating all pairs.
    """
    hubs = memberships.groupBy(*group_cols).agg(F.min(member_col).alias("dst"))
    star_edges = join_dimension(memberships, hubs, group_cols).select(
        F.col(member_col).alias("src"), "dst"
    )
    return connected_components(star_edges).withColumnRenamed("node", member_col)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, the smallest reachable node id.

    This alternates the small-star and large-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond", which shorten paths geometrically. Between iterations, each task
    merges the components within its partition. This only reduces the iteration count: the two
    steps converge regardless of how the edges are partitioned.
    """
    oriented_edges = (
        edges.where("src != dst")
        .select(
            F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
        )
        .distinct()
    )
    while True:
        merged = oriented_edges.hint("rebalance", "src").mapInArrow(
            _merge_partition, oriented_edges.schema
        )
        star_edges = materialize(merged.distinct())
        if _are_disjoint_stars(star_edges):
            return star_edges.union(star_edges.select("dst", "dst").distinct()).toDF(
                "node", "component"
            )
        oriented_edges = _large_star(materialize(_small_star(star_edges)))


def _small_star(oriented_edges: DataFrame) -> DataFrame:
    """Link each node and its out-neighbours to the smallest of those neighbours."""
    min_neighbours = oriented_edges.groupBy("src").agg(F.min("dst").alias("lowest"))
    return (
        join_dimension(oriented_edges, min_neighbours, "src")
        .selectExpr("if(dst = lowest, src, dst) AS src", "lowest AS dst")
        .distinct()
    )


def _large_star(oriented_edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest out-neighbour of its destination, if there is one."""
    min_neighbours = oriented_edges.groupBy(F.col("src").alias("dst")).agg(
        F.min("dst").alias("lowest")
    )
    return (
        join_dimension(oriented_edges, min_neighbours, "dst", "left")
        .select("src", F.coalesce("lowest", "dst").alias("dst"))
        .distinct()
    )


def _are_disjoint_stars(edges: DataFrame) -> bool:
    """Return whether every node is a leaf with a single edge or a root with no outgoing edges."""
    endpoints = edges.select(
        F.posexplode(F.array("dst", "src")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return degrees.where("points = 1 AND links > 1").isEmpty()


@task_code
def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on a partition, linking nodes to the smallest id in their local component."""
    batch_list = list(batches)
    if not batch_list:
        return
    edges = pa.Table.from_batches(batch_list)
    nodes = pa.chunked_array(edges["src"].chunks + edges["dst"].chunks).unique().sort()
    src, dst = (
        pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in ("src", "dst")
    )

    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.record_batch({"src": nodes.take(leaves), "dst": nodes.take(root[leaves])})


def propagate_labels(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its shortest ``distance`` and that seed's ``label``.

    Ties are broken by the smallest label. Edges are undirected and have unit length. ``seeds``
    has the same three columns, one row per node. Edges are partitioned by component and each
    partition is searched exhaustively, so even long paths converge in one pass. Only components
    too large for one partition need further passes.
    """
    edges = materialize(edges)
    symmetric_edges = edges.select("src", "dst").union(edges.select("dst", "src"))
    components = connected_components(edges).withColumnRenamed("node", "src")
    active_edges = join_dimension(symmetric_edges, components, "src")

    labels = materialize(seeds.select("node", "distance", "label"))
    while True:
        labelled_edges = join_dimension(
            active_edges, labels.withColumnRenamed("node", "src"), "src", "left"
        )
        updates = labelled_edges.hint("rebalance", "component").mapInArrow(
            _search_partition, labels.schema
        )
        labels = materialize(
            first_per_key(labels.union(updates), ["node"], ["distance", "label"])
        )
        unconverged = materialize(_unconverged_components(active_edges, labels))
        if unconverged.isEmpty():
            return labels
        active_edges = materialize(
            join_dimension(active_edges, unconverged, "component", "left_semi")
        )


def _unconverged_components(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the components where relaxing an edge would still improve a distance or label."""
    candidates = labels.selectExpr(
        "node AS src", "struct(distance + 1 AS distance, label) AS offered"
    )
    current = labels.selectExpr("node AS dst", "struct(distance, label) AS held")
    compared = join_dimension(
        join_dimension(edges, candidates, "src"), current, "dst", "left"
    )
    return (
        compared.where("held IS NULL OR offered < held").select("component").distinct()
    )


@task_code
def _search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run a multi-source shortest-path search from the labelled nodes of one partition."""
    batch_list = list(batches)
    if not batch_list:
        return
    edges = pa.Table.from_batches(batch_list).sort_by("src")
    nodes = pa.chunked_array(edges["src"].chunks + edges["dst"].chunks).unique().sort()
    src, dst = (
        pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in ("src", "dst")
    )
    successors = pa.LargeListArray.from_arrays(
        np.searchsorted(src, np.arange(len(nodes) + 1)), dst
    )

    # Pack the distance (high bits) and label rank (low bits) so one comparison orders by both.
    seeds = edges.filter(edges["distance"].is_valid())
    labels = seeds["label"].unique().sort()
    max_cost = np.iinfo(np.int64).max
    costs = np.full(len(nodes), max_cost)
    distances = seeds["distance"].to_numpy().astype(np.int64)
    ranks = pc.index_in(seeds["label"], labels).to_numpy()
    costs[pc.index_in(seeds["src"], nodes).to_numpy()] = distances << 32 | ranks
    frontier = np.flatnonzero(costs < max_cost)
    while len(frontier):
        neighbours = successors.take(frontier)
        targets = neighbours.flatten().to_numpy()
        candidate_costs = np.repeat(costs[frontier] + 2**32, neighbours.value_lengths())
        frontier = np.unique(targets[candidate_costs < costs[targets]])
        np.minimum.at(costs, targets, candidate_costs)

    reached = np.flatnonzero(costs < max_cost)
    distances, ranks = np.divmod(costs[reached], 2**32)
    columns = [nodes.take(reached), distances.astype(np.int32), labels.take(ranks)]
    yield pa.record_batch(columns, ["node", "distance", "label"])
