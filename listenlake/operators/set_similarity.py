"""Exact nearest-neighbour search by Jaccard similarity over small sets.

A self-join on shared elements would pair all items that contain a frequent element. Instead:

* Identical sets are deduplicated. Only the smallest item ids of each set are kept as candidate
  neighbours, since ties are broken by id.
* Small sets are indexed by each sufficiently large subset. Among sets of the same size that contain
  a subset, again only the smallest ids can be selected, so every lookup returns few rows.
* The few sets too large for subset enumeration are matched by prefix filtering: two sets with
  enough overlap share several of their rarest elements, which together form the join key.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.execution import task_code
from listenlake.operators.joins import join_dimension
from listenlake.operators.ranking import top_k
from listenlake.storage.scratch import materialize

# Maximum set size for subset enumeration, giving at most 1,023 subsets per set.
MAX_SMALL_SET_SIZE = 10

# Signatures are lengthened while their count per set and partner size stays within this limit.
_SIGNATURES_PER_SIZE = 256


def top_k_similar_sets(items: DataFrame, k: int, threshold: Fraction) -> DataFrame:
    """Find each item's ``k`` nearest neighbours with a similarity of at least ``threshold``.

    ``items`` has the columns ``id`` and ``elements``, a sorted set. Returns ``id``, ``position``,
    ``neighbour``, ``shared`` and ``similarity``. Ties are broken by the smaller neighbour id.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    # Keep k + 1 candidates throughout, because an item may match itself.
    max_candidates = k + 1
    sets = materialize(
        top_k(items, ["id"], max_candidates, ["elements"])
        .groupBy("elements")
        .agg(F.collect_list("id").alias("leaders"))
        .withColumn("size", F.array_size("elements"))
    )
    overlaps = _small_set_overlaps(sets, max_candidates, threshold).unionByName(
        _large_set_overlaps(sets, threshold)
    )
    union_size = F.array_size("elements") + F.col("other_size") - F.col("shared")
    scored = (
        overlaps.where(F.col("shared") >= _min_overlap(union_size, threshold))
        .groupBy("elements", "neighbour")
        .agg(
            F.max("shared").alias("shared"),
            F.max(F.col("shared") / union_size).alias("similarity"),
        )
    )
    neighbour_struct = F.struct("position", "neighbour", "shared", "similarity")
    neighbour_lists = (
        top_k(scored, [F.desc("similarity"), "neighbour"], max_candidates, ["elements"])
        .groupBy("elements")
        .agg(F.sort_array(F.collect_list(neighbour_struct)).alias("nearest"))
    )
    non_self_matches = F.filter("nearest", lambda entry: entry.neighbour != F.col("id"))
    return (
        join_dimension(items, neighbour_lists, "elements")
        .select("id", F.posexplode(F.slice(non_self_matches, 1, k)))
        .selectExpr(
            "id", "pos + 1 AS position", "col.neighbour", "col.shared", "col.similarity"
        )
    )


def _min_overlap(size: Column, ratio: Fraction) -> Column:
    """Return the minimum required overlap, ``ceil(size * ratio)``."""
    return F.ceil(size * ratio.numerator / ratio.denominator)


def _small_set_overlaps(
    sets: DataFrame, max_candidates: int, threshold: Fraction
) -> DataFrame:
    """Compute overlaps between small sets using an inverted index of their subsets.

    An overlap is underestimated if a neighbour matches on only part of the intersection. In that
    case, ``max_candidates`` others are at least as similar and have smaller ids, so the neighbour
    is never selected.
    """
    mask = F.col("mask")
    subsets = (
        sets.where(F.col("size") <= MAX_SMALL_SET_SIZE)
        .withColumn("mask", F.explode(F.expr("sequence(1, shiftleft(1, size) - 1)")))
        .where(F.bit_count(mask) >= _min_overlap(F.col("size"), threshold))
        .withColumn(
            "subset", F.filter("elements", lambda _, index: F.bit_get(mask, index) == 1)
        )
    )
    index_entries = subsets.select(
        "subset",
        F.col("size").alias("other_size"),
        F.explode("leaders").alias("neighbour"),
    )
    inverted_index = top_k(
        index_entries, ["neighbour"], max_candidates, ["subset", "other_size"]
    )
    # Force a sort-merge join: Spark cannot estimate the subset fan-out and might wrongly broadcast.
    return join_dimension(subsets, inverted_index.hint("merge"), "subset").select(
        "elements", "neighbour", "other_size", F.array_size("subset").alias("shared")
    )


def candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``set_id``, ``other_id`` pairs that include a large set and may meet the threshold.

    If two sets need ``n`` common elements, the ``q`` rarest of those precede the last ``n - q``
    elements of either set. Each combination of ``q`` elements from that prefix is a signature.
    """
    members = sets.select("set_id", "size", F.explode("elements").alias("element"))
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "element")))["element"]
    ordered_sets = (
        join_dimension(members, members.groupBy("element").count(), "element")
        .groupBy("set_id", "size")
        .agg(rarest_first.alias("ordered"))
    )
    sizes = sets.select("size").distinct()
    partner_sizes = F.sequence(
        _min_overlap(F.col("size"), threshold).cast("int"), "size"
    )
    size_pairs = (
        sizes.where(F.col("size") > MAX_SMALL_SET_SIZE)
        .select(
            F.explode(partner_sizes).alias("smaller"), F.col("size").alias("larger")
        )
        .join(sizes.toDF("smaller"), "smaller")
    )
    signature_positions = size_pairs.mapInArrow(
        partial(_generate_signature_positions, threshold=threshold),
        "size int, other_size int, places array<int>",
    )
    signatures = join_dimension(
        ordered_sets, materialize(signature_positions), "size"
    ).selectExpr(
        "set_id",
        "size",
        "other_size",
        "xxhash64(transform(places, at -> ordered[at])) signature",
    )
    other_signatures = signatures.toDF(
        "other_id", "other_size", "size", "signature"
    ).hint("merge")
    matched = join_dimension(
        signatures, other_signatures, ["size", "other_size", "signature"]
    )
    return matched.select("set_id", "other_id").distinct()


@task_code
def _generate_signature_positions(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield the element positions of each signature for each pair of sizes, in both directions."""
    fields = {
        "size": pa.int32(),
        "other_size": pa.int32(),
        "places": pa.list_(pa.int32()),
    }
    for smaller, larger in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        min_overlap = math.ceil(threshold * (smaller + larger) / (1 + threshold))
        length = 1
        max_unmatched = larger - min_overlap
        while (
            length < min_overlap
            and math.comb(max_unmatched + length + 1, max_unmatched)
            <= _SIGNATURES_PER_SIZE
        ):
            length += 1
        for size, other_size in {(smaller, larger), (larger, smaller)}:
            positions = list(combinations(range(size - min_overlap + length), length))
            columns = [
                [size] * len(positions),
                [other_size] * len(positions),
                positions,
            ]
            yield pa.record_batch(columns, pa.schema(fields))


def _large_set_overlaps(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute exact overlaps, in both directions, for candidate pairs that include a large set."""
    min_partner_size = math.ceil((MAX_SMALL_SET_SIZE + 1) * threshold)
    eligible = sets.where(F.col("size") >= min_partner_size).withColumn(
        "set_id", F.array_min("leaders")
    )
    pairs = candidate_pairs(eligible, threshold)
    other_sets = eligible.selectExpr(
        "set_id AS other_id",
        "elements AS other_elements",
        "size AS other_size",
        "leaders",
    )
    overlaps = join_dimension(
        join_dimension(pairs, eligible.select("set_id", "elements"), "set_id"),
        other_sets,
        "other_id",
    ).withColumn(
        "shared", F.array_size(F.array_intersect("elements", "other_elements"))
    )
    return overlaps.select(
        "elements", F.explode("leaders").alias("neighbour"), "other_size", "shared"
    )
