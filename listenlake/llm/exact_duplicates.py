"""Two-pass exact deduplication using a Bloom filter. No Python runs on the executors.

The first pass finds digests that may be duplicated. The second shuffles and compares only the rows
with those digests; all other rows are known to be unique and bypass the shuffle.

Texts are duplicates if they are identical after ASCII lowercasing; null is treated as empty.
Exactly one row per duplicate group is kept: the one with the largest ``doc_id``, with nulls ranked
lowest. Ties on the id are broken by a row hash.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.llm.bloom import MAX_BLOCKS, BloomFilter
from listenlake.llm.documents import mark_group_representatives
from listenlake.storage.scratch import materialize


def find_exact_duplicates(docs: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    ``max_blocks`` limits the size of the broadcast filter and does not affect the result.
    """
    digests = materialize(docs.select("doc_id", _text_digest()))
    flagged = _mark_duplicates(digests, max_blocks)
    return flagged.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Deduplicate documents by text, preserving all columns."""
    hashed_docs = docs.select("doc_id", _text_digest(), F.struct("*").alias("document"))
    return _mark_duplicates(hashed_docs, max_blocks).where("kept").select("document.*")


def _text_digest() -> Column:
    text = F.coalesce("text", F.lit(""))
    # On pure ASCII text, lower() gives the same result as translate() and is many times faster.
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.sha2(lowered, 256).alias("text_sha256")


def _mark_duplicates(df: DataFrame, max_blocks: int) -> DataFrame:
    bloom = BloomFilter.of_repeated_keys(df, "text_sha256", max_blocks)
    unique = bloom.impossible(df, "text_sha256").withColumns(
        {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1).cast("long"),
            "kept": F.lit(True),
        }
    )
    candidates = mark_group_representatives(
        bloom.possible(df, "text_sha256"), "text_sha256", F.col("doc_id")
    )
    return unique.unionByName(
        candidates.withColumnsRenamed({"merit": "keep_id", "elected": "kept"})
    )
