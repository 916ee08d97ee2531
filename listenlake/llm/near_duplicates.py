"""Near-duplicate detection using LSH banding over HyperMinHash sketches of word shingles.

Two documents are linked if the Jaccard similarity of their shingle sets meets the threshold.
Sketches only generate candidates; each match is verified on the full sets. A text without words
never matches anything, including other texts without words.

Documents with identical sets are collapsed into one node first, so exact duplicates add no search
cost. Texts are shuffled only if they share a band with a different text.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.llm import hyperminhash
from listenlake.llm.arrays import Ragged, mix64
from listenlake.llm.bloom import bloom_join, bloom_left_join
from listenlake.llm.documents import mark_group_representatives, row_key, sanitized_text
from listenlake.llm.linking import BLOCK_SHINGLES, find_verified_components
from listenlake.llm.tasks import Columns, make_text_udf
from listenlake.operators.joins import join_dimension
from listenlake.storage.scratch import materialize


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the minimum id in the connected component, or null if all its ids are null.
    ``kept`` is true when it equals the row's ``doc_id``, so duplicate rows get the same result.
    ``block_shingles`` bounds task memory and does not affect the result.
    """
    sketches, clusters = _cluster_documents(
        docs, threshold, shingle_words, block_shingles
    )
    rows = sketches.select("row_key.doc_id", "n_shingles", "set_key")
    component_id = F.coalesce("least_id", "doc_id")
    return bloom_left_join(rows, clusters, "set_key").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep exactly one row per component, choosing the minimum id and preserving all columns."""
    sketches, clusters = _cluster_documents(
        docs, threshold, shingle_words, BLOCK_SHINGLES
    )
    row_components = join_dimension(sketches, clusters, "set_key").select(
        "row_key", "component"
    )
    rows = docs.select(row_key(), F.struct("*").alias("document"))
    labelled = bloom_left_join(rows, materialize(row_components.distinct()), "row_key")
    duplicates = labelled.where("component IS NOT NULL")
    representatives = mark_group_representatives(
        duplicates, "component", F.bitwise_not("row_key.doc_id")
    ).where("elected")
    singletons = labelled.where("component IS NULL")
    return singletons.select("document.*").union(representatives.select("document.*"))


def _cluster_documents(
    docs: DataFrame, threshold: float, shingle_words: int, block_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return row sketches, and ``component`` and ``least_id`` for each set with duplicates."""
    band_width = hyperminhash.band_width(threshold)
    texts = docs.select(row_key(), sanitized_text())
    sketches = materialize(_compute_sketches(texts, shingle_words))
    nodes = materialize(
        sketches.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(
            F.count("*").alias("copies"),
            F.min("row_key.doc_id").alias("doc_id"),
            F.first("row_key").alias("row_key"),
            F.first("registers").alias("registers"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = materialize(_find_lsh_candidates(nodes, band_width))
    candidates = materialize(
        nodes.join(members, "node", "left_semi").select("row_key", "node")
    )
    candidate_texts = bloom_join(texts, candidates, "row_key").dropDuplicates(["node"])
    sets = materialize(_build_shingle_sets(candidate_texts, shingle_words))
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    components = find_verified_components(
        members, sets, exact_threshold, block_shingles
    )

    clusters = (
        nodes.join(components, "node", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .select("set_key", "doc_id", F.coalesce("component", "node").alias("component"))
    )
    min_ids = clusters.groupBy("component").agg(F.min("doc_id").alias("least_id"))
    return sketches, materialize(
        join_dimension(clusters.drop("doc_id"), min_ids, "component")
    )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the size, 128-bit digest and densified registers of each text's shingle set."""

    def sketch_texts(column: pa.Array) -> Columns:
        sets = hyperminhash.shingle_sets(column, shingle_words)
        digest_halves = sets.sums(np.uint64), Ragged(
            mix64(sets.values), sets.bounds
        ).sums(np.uint64)
        matrices = np.column_stack(digest_halves), hyperminhash.densify(
            hyperminhash.sketch(sets)
        )
        return sets.lengths, *(
            Ragged.from_matrix(matrix).to_binary() for matrix in matrices
        )

    sketch_udf = make_text_udf(
        sketch_texts, "n_shingles long, set_key binary, registers binary"
    )
    return texts.select("row_key", sketch_udf("text").alias("sketch")).select(
        "row_key", "sketch.*"
    )


def _find_lsh_candidates(nodes: DataFrame, band_width: int) -> DataFrame:
    """Return each ``node`` that shares an LSH bucket, with its ``hub`` and ``bands`` bitmask.

    The hub is the minimum node in the bucket.
    """
    band_bytes = band_width * hyperminhash.REGISTER.itemsize
    banded = nodes.withColumn(
        "band",
        F.explode(F.sequence(F.lit(0), F.lit(hyperminhash.BUCKETS // band_width - 1))),
    ).selectExpr(
        "node",
        "band",
        f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) AS bucket",
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("size")
    )
    shared_buckets = materialize(buckets.where("size > 1").drop("size"))
    members = bloom_join(banded, shared_buckets, "bucket").groupBy("hub", "node")
    return members.agg(F.expr("bit_or(shiftleft(1L, band)) AS bands"))


def _build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_texts(column: pa.Array) -> Columns:
        sets = hyperminhash.shingle_sets(column, shingle_words)
        signed_sets = Ragged(sets.values.view(np.int64), sets.bounds)
        registers = Ragged.from_matrix(hyperminhash.sketch(sets))
        return sets.lengths, signed_sets.to_lists(), registers.to_binary()

    shingle_udf = make_text_udf(
        shingle_texts, "n_shingles long, shingles array<long>, registers binary"
    )
    return texts.select("node", shingle_udf("text").alias("set")).select(
        "node", "set.*"
    )
