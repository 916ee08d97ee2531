"""Preprocess raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns. Run the pipeline with
``spark-submit corpus_pipeline.py <input table directory> <new output directory>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.llm.exact_duplicates import drop_exact_duplicates
from listenlake.llm.language_id import fit_language_model, filter_by_language_score
from listenlake.llm.near_duplicates import drop_near_duplicates
from listenlake.llm.queries import describe_packing, read_table
from listenlake.llm.secret_scan import redact_secrets
from listenlake.session import build_session
from listenlake.storage.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents with null text, no letters, or low language identification confidence."""
    return filter_by_language_score(docs, fit_language_model(docs))


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the row with the highest ID."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one document with the lowest ID per cluster.

    Documents are clustered using a similarity threshold of 0.8 on five-word shingles.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder and recompute ``n_chars`` if present, keeping all rows."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token IDs, sequence and training step."""
    return describe_packing(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", deduplicate_exactly),
    ("near_dedup", deduplicate_nearly),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
