"""Tokenize documents using a vocabulary file from the ``tokenizers`` library.

Special token strings in the input are encoded as plain text, so documents cannot inject them.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from listenlake.llm.arrays import Ragged, lengths_to_offsets
from listenlake.llm.chunk_cache import ENCODING_BYTES, TOKEN_ID, ChunkCache
from listenlake.llm.tasks import PerWorker, iter_slices


def vocabulary_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def broadcast_encoder(spark: SparkSession, tokenizer_file: str) -> PerWorker:
    """Broadcast a tokenizer as a per-worker ``TextEncoder``. Only the driver needs the file."""
    return PerWorker(
        spark, TextEncoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )


class TextEncoder:
    """Encodes whole texts, without special tokens, padding or truncation."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core, so avoid oversubscribing the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        lengths = {token_id: len(token) for token, token_id in vocabulary.items()}
        self._cache = (
            ChunkCache(self._encode_whole, lengths)
            if self._splits_at_spaces()
            else None
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        if self._cache:
            return self._cache.encode(texts)
        encoded = pa.array(
            self._encode_whole(texts.to_pylist()), pa.large_list(pa.uint32())
        )
        return Ragged.from_lists(encoded, TOKEN_ID)

    def _splits_at_spaces(self) -> bool:
        """Check for plain byte-level BPE, where chunks can be encoded independently."""
        tokenizer = self._tokenizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(tokenizer.model, models.BPE)
            and not tokenizer.model.end_of_word_suffix
            and not tokenizer.model.continuing_subword_prefix
            and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    def _encode_whole(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def token_pools(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    min_tokens: int,
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Tokenize and buffer whole documents in order, flushing at ``min_tokens`` or end of input.

    Yields the ``doc_id`` column and each document's token ids, terminated by ``end_id``.
    """
    doc_ids, chunks, buffered_tokens = [], [], 0
    for batch in batches:
        for rows in iter_slices(batch["text"], min(ENCODING_BYTES, min_tokens)):
            ids = encoder.encode(batch["text"][rows])
            terminated_ids = np.insert(ids.values, ids.bounds[1:], end_id)
            doc_ids += batch["doc_id"][rows].to_pylist()
            chunks.append(Ragged(terminated_ids, lengths_to_offsets(ids.lengths + 1)))
            buffered_tokens += len(terminated_ids)
            if buffered_tokens >= min_tokens:
                yield _flush_pool(doc_ids, chunks)
                buffered_tokens = 0
    if chunks:
        yield _flush_pool(doc_ids, chunks)


def _flush_pool(
    doc_ids: list[int | None], chunks: list[Ragged]
) -> tuple[pa.Array, Ragged]:
    """Concatenate the buffers into one pool and clear them to avoid keeping two copies."""
    pool = pa.array(doc_ids, pa.int64()), Ragged.concatenate(chunks)
    doc_ids.clear()
    chunks.clear()
    return pool
