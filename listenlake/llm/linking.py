"""Build verified connected components from LSH candidates without materializing all pairs.

Band buckets with the same minimum node, their *hub*, form a candidate group. Each shingle set is
shuffled to the group once. A task compares members that share a bucket and are not yet connected,
first by sketch and then on the full sets, and emits only edges that merge two components.

Nearly every group fits in one task and needs a single pass. Larger groups are split into blocks,
whose members are first compared with each other and with the hub; this connects a cluster of near
duplicates in linear time. Members left outside the largest component are pruned if they have too
many unique shingles to reach the threshold. The rest are compared against all other blocks, one
pair of blocks (a *tile*) at a time, so no connection is missed.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.llm.arrays import Ragged
from listenlake.llm.bloom import BloomFilter
from listenlake.llm.hyperminhash import BUCKETS, REGISTER, may_reach_threshold
from listenlake.llm.tasks import Columns, iter_groups, map_batches
from listenlake.operators.graph import connected_components
from listenlake.operators.joins import join_dimension
from listenlake.storage.scratch import materialize

BLOCK_SHINGLES = 2**19

# Overhead added to each set's shingle count, which also bounds the number of members per block.
_SET_OVERHEAD = 512


def find_verified_components(
    members: DataFrame, sets: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one verified edge.

    ``members`` has ``hub``, ``node`` and a bitmask of the ``bands`` in which the node has that
    hub. ``sets`` has each node's ``n_shingles``, ``shingles`` and ``registers``.
    """
    members = members.join(sets.select("node", "n_shingles"), "node")
    hubs = materialize(
        members.groupBy("hub").agg(
            _num_blocks(F.lit(True), block_shingles).alias("blocks"),
            F.min("n_shingles").alias("smallest"),
        )
    )
    block_ids_expr = (
        "if(node = hub, sequence(0L, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    )
    tiles = (
        join_dimension(members, hubs, "hub")
        .withColumn("block", F.explode(F.expr(block_ids_expr)))
        .selectExpr("*", "node AS component", "block AS partner")
    )
    components = connected_components(_link_tiles(tiles, sets, threshold))

    multi_block_hubs = hubs.where("blocks > 1")
    if multi_block_hubs.isEmpty():
        return components
    members = materialize(join_dimension(members, multi_block_hubs, "hub"))
    sets = BloomFilter.of_keys(members, "node").possible(sets, "node")
    candidates = _prune_candidates(members, sets, threshold)
    labelled = candidates.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    edges = _link_tiles(
        _build_cross_component_tiles(materialize(labelled), block_shingles),
        sets,
        threshold,
    )
    return connected_components(edges.union(components))


def _num_blocks(condition: Column, block_shingles: int) -> Column:
    weight = F.when(condition, F.col("n_shingles") + _SET_OVERHEAD).otherwise(0)
    return F.ceil(F.sum(weight) / block_shingles)


def _prune_candidates(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop members whose upper bound on Jaccard similarity is below the threshold.

    The bound assumes the smallest possible neighbour containing all the member's shared shingles.
    """
    unique_shingle_counts = (
        sets.join(members.select("node"), "node", "left_semi")
        .select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("n_own"))
    )
    max_intersection = F.col("n_shingles") - F.zeroifnull("n_own")
    min_union = F.greatest("smallest", max_intersection) + F.zeroifnull("n_own")
    return members.join(unique_shingle_counts, "node", "left").where(
        max_intersection * threshold.denominator >= min_union * threshold.numerator
    )


def _build_cross_component_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Pair each block outside a hub's largest component with every block of that hub.

    Blocks within the largest component are never paired with each other.
    """
    component_sizes = members.groupBy("hub", "component").count()
    largest = component_sizes.groupBy("hub").agg(
        F.expr("max(struct(count, component)).component AS main")
    )
    flagged = join_dimension(members, largest, "hub").withColumn(
        "outside", F.expr("component != main")
    )
    block_counts = flagged.groupBy("hub").agg(
        _num_blocks(F.col("outside"), block_shingles).alias("n_outer"),
        _num_blocks(~F.col("outside"), block_shingles).alias("n_inner"),
    )
    return join_dimension(flagged, block_counts.where("n_outer > 0"), "hub").selectExpr(
        "*",
        "if(outside, 0, n_outer) + pmod(xxhash64(node), if(outside, n_outer, n_inner)) AS block",
        "explode(sequence(0L, n_outer + if(outside, n_inner, 0) - 1)) AS partner",
    )


def _link_tiles(tiles: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return verified edges between the members of each ``block`` and its ``partner`` block."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tile in iter_groups(batches, "hub", "low", "high"):
            if edges := list(_link_tile(tile, threshold)):
                yield list(tile["node"].to_numpy()[np.transpose(edges)])

    keyed = tiles.selectExpr(
        *("hub", "node", "bands", "component", "block"),
        *("least(block, partner) AS low", "greatest(block, partner) AS high"),
    )
    partitioned = keyed.join(sets, "node").repartition("hub", "low", "high")
    ordered = partitioned.sortWithinPartitions("hub", "low", "high", "node")
    return map_batches(ordered, link_partition, "src long, dst long")


def _link_tile(tile: pa.RecordBatch, threshold: Fraction) -> Iterator[tuple[int, int]]:
    """Yield pairs of row indices that meet the threshold, one pair per component merge."""
    bands = tile["bands"].to_numpy()
    block = tile["block"].to_numpy()
    component = tile["component"].to_numpy().copy()
    registers = Ragged.from_binary(tile["registers"], REGISTER).values.reshape(
        -1, BUCKETS
    )
    sets = Ragged.from_lists(tile["shingles"], np.uint64)

    is_pending = block == tile["high"][0].as_py()
    for i in np.flatnonzero(block == tile["low"][0].as_py()):
        is_pending[i] = False
        candidates = np.flatnonzero(
            is_pending & (bands & bands[i] != 0) & (component != component[i])
        )
        if not len(candidates):
            continue
        candidates = candidates[
            may_reach_threshold(registers[i], registers[candidates], float(threshold))
        ]
        for j in candidates[_are_similar(sets[i], sets.take(candidates), threshold)]:
            if component[j] != component[i]:
                component[component == component[j]] = component[i]
                yield i, j


def _are_similar(
    query: np.ndarray, candidates: Ragged, threshold: Fraction
) -> np.ndarray:
    is_shared = (
        query.take(np.searchsorted(query, candidates.values), mode="clip")
        == candidates.values
    )
    intersection_sizes = Ragged(is_shared, candidates.bounds).sums()
    union_sizes = len(query) + candidates.lengths - intersection_sizes
    return (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
