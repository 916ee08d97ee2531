"""Queries that run each operator on a folder's ``documents`` table with production parameters.

Large outputs, such as token ids and texts, are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.llm import (
    byte_bpe,
    language_id,
    packing,
    secret_scan,
    token_files,
    toxicity,
)
from listenlake.llm.documents import filter_training_rows, held_out
from listenlake.llm.exact_duplicates import find_exact_duplicates
from listenlake.llm.near_duplicates import find_near_duplicates
from listenlake.llm.quality import evaluate_quality
from listenlake.llm.repeated_spans import remove_repeated_spans
from listenlake.llm.tokens import vocabulary_file
from listenlake.storage.scratch import scratch_folder

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to Arrow token files, then read them back as one index row each."""
    output_path = scratch_folder(spark, "tokens")
    docs = read_table(spark, folder)
    token_files.write_token_files(
        docs, output_path, vocabulary_file(TOKENIZER), end_id=0
    )
    stored_docs = token_files.read_documents(spark, output_path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of up to 2,048 tokens and return one row per piece."""
    return describe_packing(read_table(spark, folder)).drop("ids")


def describe_packing(docs: DataFrame) -> DataFrame:
    """Return each packed piece's document and sequence offsets, training step and token ids."""
    sequences = packing.pack_sequences(docs, vocabulary_file(TOKENIZER), end_id=1)
    pieces = packing.explode_pieces(packing.balance_steps(sequences))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        *(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
        ),
        *("context_size", "step_id", "rank", "ids"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_table(spark, folder)
    model = language_id.fit_language_model(filter_training_rows(docs))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document with byte-level BPE and decode the token ids back to text."""
    ranks = byte_bpe.read_ranks(vocabulary_file(RANKS))
    return byte_bpe.encode_documents(
        read_table(spark, folder), ranks, with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with its canonical copy and the number of exact copies."""
    return find_exact_duplicates(read_table(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with its near-duplicate cluster, linking at similarity >= 0.85."""
    return find_near_duplicates(read_table(spark, folder), threshold=0.85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated spans of at least 35 words and summarize each document's remaining text."""
    cleaned = remove_repeated_spans(read_table(spark, folder), min_words=35)
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of known-pattern matches."""

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    known_spans = F.filter("secrets", lambda span: span["kind"] != secret_scan.RANDOM)
    return secret_scan.find_secrets(read_table(spark, folder)).select(
        "doc_id",
        *(
            count_secrets(kind).alias(f"n_{kind}")
            for kind in secret_scan.KNOWN_PATTERNS
        ),
        F.sha2(format_spans(known_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, folder)
    labels = read_table(spark, folder, "labels")
    model = toxicity.fit_toxicity_model(docs, filter_training_rows(labels))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out(), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word counts, perplexity and whether it passes the quality filters."""
    return evaluate_quality(read_table(spark, folder))
