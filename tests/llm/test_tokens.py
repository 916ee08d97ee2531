"""Test token files and sequence packing against full-text encoding by the tokenizers library."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from listenlake.llm import packing, queries, token_files
from listenlake.llm.chunk_cache import ChunkCache
from listenlake.llm.tokens import TextEncoder, vocabulary_file
from tests.builders import collect_rows
from tests.llm.corpus import create_corpus_df, document, generate_text

WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\ufeff"
EDGE_CASE_TEXT = st.text(WHITESPACE_CHARS + "'stdlAé日1².!😀", max_size=30)


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    tokenizer_json = Path(vocabulary_file(name)).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=200, derandomize=True)
    @given(st.lists(EDGE_CASE_TEXT | st.text(), min_size=1, max_size=6))
    def assert_ids_match(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected

    assert_ids_match()


def test_token_files_contain_all_documents_in_order(
    spark, mixed_dir, mixed_records, library_ids
):
    index_rows = sorted(
        collect_rows(queries.token_file_index(spark, mixed_dir)), key=lambda row: row[1]
    )
    doc_ids, starts, sizes, _ = zip(*index_rows, strict=True)
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert list(starts) == [0, *accumulate(sizes)][:-1]
    encoded = [
        (record["doc_id"], library_ids(record["text"]) + [0])
        for record in mixed_records
    ]
    expected = Counter((doc_id, len(ids), crc32(ids)) for doc_id, ids in encoded)
    assert (
        Counter((doc_id, size, crc) for doc_id, _, size, crc in index_rows) == expected
    )


def test_sequences_support_zero_copy_random_access(spark, tmp_path, library_ids):
    records = [document(i, generate_text(i, 30 * i) + "!") for i in range(24)]
    docs_df = create_corpus_df(spark, tmp_path, records)
    output_dir = str(tmp_path / "my tokens")
    tokenizer_path = vocabulary_file(queries.TOKENIZER)
    token_files.write_token_files(
        docs_df, output_dir, tokenizer_path, 70_000, 7, shard_tokens=2000
    )

    sequences = token_files.TokenSequences(output_dir)
    allocated_before = pa.total_allocated_bytes()
    reversed_sequences = [sequences[index] for index in reversed(range(len(sequences)))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert {(len(ids), len(mask)) for ids, mask in reversed_sequences} == {(7, 7)}
    stream = [
        token_id
        for ids, mask in reversed(reversed_sequences)
        for token_id in ids.filter(mask).to_pylist()
    ]
    assert stream == [
        token_id
        for record in records
        for token_id in (*library_ids(record["text"]), 70_000)
    ]
    assert len(list(Path(output_dir).glob("*.arrows"))) > 3
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs_df, output_dir, tokenizer_path, 0)


def test_packing_preserves_all_tokens_with_contiguous_offsets(
    spark, mixed_dir, mixed_records, library_ids
):
    pieces = queries.describe_packing(queries.read_table(spark, mixed_dir)).collect()
    packed_tokens = Counter()
    spans_by_sequence = defaultdict(list)
    for piece in pieces:
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (len(ids), crc32(ids)) == (piece.length, piece.ids_crc32)
        packed_tokens.update(
            (piece.doc_id, piece.doc_tokens, *pair)
            for pair in enumerate(ids, piece.start)
        )
        spans_by_sequence[piece.sequence_id, piece.context_size].append(
            (piece.offset, piece.length)
        )
    encoded = [
        (record["doc_id"], library_ids(record["text"]) + [1])
        for record in mixed_records
    ]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *pair) for doc_id, ids in encoded for pair in enumerate(ids)
    )

    padding_lengths = []
    for (_, size), spans in spans_by_sequence.items():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        padding_lengths.append(size - sum(lengths))
    assert min(padding_lengths) == 0 and np.count_nonzero(padding_lengths) <= 3


@settings(deadline=None)
@given(st.lists(st.integers(1, 150), max_size=60))
def test_all_windows_except_last_are_full(lengths):
    windows = list(packing.plan_windows(lengths, (8, 16, 64)))
    assert all(
        sum(piece.length for piece in window_pieces) == size
        for size, window_pieces in windows[:-1]
    )
    pieces = [piece for _, window_pieces in windows for piece in window_pieces]
    positions = [
        (piece.document, piece.start + i)
        for piece in pieces
        for i in range(piece.length)
    ]
    assert sorted(positions) == [
        (doc_index, i)
        for doc_index, length in enumerate(lengths)
        for i in range(length)
    ]


def test_packing_fills_gaps_with_shorter_documents_before_splitting():
    windows = packing.plan_windows([50, 14, 12, 4, 8], (8, 16, 64))
    lengths = [(size, [piece.length for piece in pieces]) for size, pieces in windows]
    assert lengths == [(64, [50, 14]), (16, [12, 4]), (8, [8])]


def test_steps_balance_tokens_and_attention_cost_across_ranks(spark):
    # Use pools of 44 and 20 sequences so that neither divides evenly into steps.
    sequences_df = spark.range(384).selectExpr(
        "id AS sequence_id",
        "if(id < 128, 2048, 1024) AS context_size",
        "1000000 - 900 * id AS attention_cost",
        "if(id % 64 < 44, id % 64, id % 64 - 44) AS place",
        "if(id % 64 < 44, 44, 20) AS peers",
    )
    token_counts = Counter()
    costs_by_step = defaultdict(Counter)
    for row in packing.balance_steps(
        sequences_df, ranks=4, tokens_per_rank=4096
    ).collect():
        token_counts[row.step_id, row.rank] += row.context_size
        costs_by_step[row.context_size, row.step_id][row.rank] += row.attention_cost
    assert set(token_counts.values()) == {4096} and len(costs_by_step) == 32
    assert all(
        max(costs.values()) < 1.001 * min(costs.values())
        for costs in costs_by_step.values()
    )


def test_cache_overflow_does_not_change_token_ids():
    def encode_bytes(texts: list[str]) -> list[list[int]]:
        return [list(text.encode()) for text in texts]

    cache = ChunkCache(encode_bytes, dict.fromkeys(range(256), 1), capacity=30)
    for seed in range(20):
        texts = [generate_text(seed % 7, 25), "", "x" * 100]
        assert [ids.tolist() for ids in cache.encode(pa.array(texts))] == encode_bytes(
            texts
        )
