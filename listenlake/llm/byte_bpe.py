"""Byte-level BPE tokenisation, using a transducer to encode and a UTF-8 state machine to decode.

Token ids are packed into binary values as little-endian unsigned 32-bit integers. Encoding and
decoding run on the existing partitions without a shuffle, and only the vocabulary is broadcast.
"""

import base64
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from listenlake.llm.arrays import Ragged
from listenlake.llm.chunk_cache import ENCODING_BYTES, TOKEN_ID, ChunkCache
from listenlake.llm.documents import sanitized_text
from listenlake.llm.tasks import Columns, PerWorker, make_text_udf
from listenlake.llm.transducer import PIECE_END, MergeTransducer
from listenlake.llm.utf8 import StreamDecoder, TokenBytes

# The GPT-2 pre-tokenisation pattern: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Read a vocabulary with one Base64 token and rank per line. It must include all 256 bytes."""
    lines = filter(None, map(bytes.split, Path(ranks_file).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{ranks_file} is not a byte-level vocabulary")
    return ranks


def encode_documents(
    docs: DataFrame, ranks: Mapping[bytes, int], with_decoded: bool = False
) -> DataFrame:
    """Encode each row to ``doc_id``, ``n_tokens`` and ``ids``. Empty or null text yields no ids.

    Each match of the split pattern is encoded independently, and there are no special tokens.
    ``with_decoded`` adds the decoded ``text`` without a second worker or data transfer.
    """
    encoder = PerWorker(docs.sparkSession, text_encoder, ranks)
    vocabulary = (
        PerWorker(docs.sparkSession, TokenBytes, ranks) if with_decoded else None
    )

    def encode_texts(texts: pa.Array) -> Columns:
        ids = encoder.get().encode(texts)
        decoded = [_decode(vocabulary.get(), ids)] if vocabulary else []
        return ids.lengths, ids.to_binary(), *decoded

    schema = "n_tokens long, ids binary" + (", text string" if with_decoded else "")
    encoded = make_text_udf(encode_texts, schema, ENCODING_BYTES)(sanitized_text())
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")


def decode_documents(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``. Null ids yield empty text.

    Unknown ids and invalid UTF-8 sequences are replaced with U+FFFD.
    """
    vocabulary = PerWorker(encoded.sparkSession, TokenBytes, ranks)

    def decode_ids(column: pa.Array) -> Columns:
        return [_decode(vocabulary.get(), Ragged.from_binary(column, TOKEN_ID))]

    text = make_text_udf(decode_ids, "text string")("ids")["text"]
    return encoded.select("doc_id", text.alias("text"))


def text_encoder(ranks: Mapping[bytes, int]) -> ChunkCache:
    """Build a batch text encoder that runs the transducer only on uncached chunks."""
    transducer = MergeTransducer(ranks)
    split = regex.compile(SPLIT_PATTERN).findall

    def encode_texts(texts: list[str]) -> list[list[int]]:
        delimited_texts = (
            PIECE_END.join([*map(str.encode, split(text)), b""]) for text in texts
        )
        return list(map(transducer.encode, delimited_texts))

    token_sizes = {rank: len(token) for token, rank in ranks.items()}
    return ChunkCache(encode_texts, token_sizes, capacity=1_000_000)


def _decode(vocabulary: TokenBytes, streams: Ragged) -> list[bytes]:
    decoder = StreamDecoder(vocabulary)
    return [decoder.feed(stream) + decoder.finish() for stream in streams]
