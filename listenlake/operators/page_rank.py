"""Weighted PageRank over pre-partitioned edges, shuffling only the scores in each iteration.

Edges are partitioned once by source node. The edges of a high-degree node are split across several
shards, and its score is replicated to each. The total score of dangling nodes is tracked by one
virtual node, the dangling pool, so an iteration is a single join and sum with no action in between.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.operators.joins import join_dimension
from listenlake.storage.scratch import cached, materialize

_CHECKPOINT_INTERVAL = 5
_DANGLING_POOL = -1
_SHARD_KEY = ["number", "shard"]


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    shard_edges: int = 100_000,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, redistributing dangling scores uniformly.

    ``edges`` has one row per ``src`` and ``dst``, with a ``weight``.
    """
    spark = nodes.sparkSession
    vertices = _build_vertices(nodes, edges, shard_edges)
    num_nodes, num_non_dangling = vertices.agg(
        F.greatest(F.count("*"), F.lit(1)), F.count("outflow")
    ).first()
    dangling_pool = _vertex_address(
        F.lit(_DANGLING_POOL), F.lit(math.ceil(num_nodes / shard_edges))
    )
    scores = vertices.select("address", F.lit(1 / num_nodes).alias("score")).union(
        spark.range(1).select(dangling_pool, F.lit(1 - num_non_dangling / num_nodes))
    )
    # The pool redistributes its score uniformly, so reuse the initial scores as its edge weights.
    transitions = _build_transitions(vertices, edges, dangling_pool).union(
        scores.select(dangling_pool, "address", "score")
    )

    # Teleportation is also uniform, so apply it through the dangling pool's edges.
    teleport = F.when(F.col("number") == _DANGLING_POOL, 1 - damping).otherwise(0)
    updated_score = F.sum(F.col("share") * (damping * F.col("score") + teleport))
    scores = scores.select("address.*", "score")
    with cached(_partition_by_shard(transitions)) as sharded_transitions:
        # Spark only knows a cache's partitioning once the cache is populated.
        sharded_transitions.count()
        for iteration in range(1, iterations + 1):
            replicated_scores = scores.selectExpr(
                "number", "explode(sequence(1, shards)) AS shard", "score"
            )
            scores = (
                sharded_transitions.join(
                    replicated_scores.hint("shuffle_hash"), _SHARD_KEY
                )
                .groupBy("target", "target_shards")
                .agg(updated_score)
                .toDF("number", "shards", "score")
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores)
    return (
        vertices.select("node", "address.number")
        .join(scores, "number")
        .select("node", "score")
    )


def _vertex_address(vertex_id: Column, num_shards: Column) -> Column:
    """Build a struct of a node's numeric id and the number of shards its edges span."""
    return F.struct(
        vertex_id.cast("bigint").alias("number"), num_shards.cast("int").alias("shards")
    )


def _build_vertices(nodes: DataFrame, edges: DataFrame, shard_edges: int) -> DataFrame:
    """Return each ``node`` with its ``address`` and total ``outflow`` (null if dangling)."""
    out_edge_stats = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("outflow"),
        F.ceil(F.count("*") / shard_edges).alias("shards"),
    )
    address = _vertex_address(
        F.monotonically_increasing_id(), F.coalesce("shards", F.lit(1))
    )
    nodes_with_stats = nodes.select("node").join(out_edge_stats, "node", "left")
    return materialize(
        nodes_with_stats.select("node", "outflow", address.alias("address"))
    )


def _build_transitions(
    vertices: DataFrame, edges: DataFrame, dangling_pool: Column
) -> DataFrame:
    """Compute transition probabilities between vertex addresses.

    Each edge into a dangling node is also routed to the dangling pool.
    """
    sources = vertices.selectExpr("node AS src", "address AS origin", "outflow")
    target_addresses = F.when(
        F.col("outflow").isNull(), F.array("address", dangling_pool)
    ).otherwise(F.array("address"))
    targets = vertices.select(
        F.col("node").alias("dst"), target_addresses.alias("targets")
    )
    return join_dimension(
        join_dimension(edges, sources, "src"), targets, "dst"
    ).selectExpr("origin", "explode(targets) AS target", "weight / outflow AS share")


def _partition_by_shard(transitions: DataFrame) -> DataFrame:
    """Repartition by source node and shard, with a fixed partition count that joins can rely on."""
    num_partitions = int(
        transitions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    flattened = transitions.selectExpr(
        "origin.number",
        "pmod(hash(target.number), origin.shards) + 1 AS shard",
        "target.number AS target",
        "target.shards AS target_shards",
        "share",
    )
    return materialize(flattened).repartition(num_partitions, *_SHARD_KEY)
