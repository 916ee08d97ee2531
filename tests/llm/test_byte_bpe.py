"""Test the BPE transducer against tiktoken and the streaming decoder against Python's codec."""

import codecs
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from listenlake.llm import byte_bpe, queries
from listenlake.llm.tokens import vocabulary_file
from listenlake.llm.transducer import PIECE_END, MergeTransducer
from listenlake.llm.utf8 import StreamDecoder, TokenBytes
from tests.builders import collect_rows
from tests.llm.test_tokens import EDGE_CASE_TEXT


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return byte_bpe.read_ranks(vocabulary_file(queries.RANKS))


@pytest.mark.parametrize("name", [queries.RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken(name):
    ranks = byte_bpe.read_ranks(vocabulary_file(name))
    encoder = byte_bpe.text_encoder(ranks)
    reference = build_tiktoken_encoding(ranks).encode_ordinary
    repeated_text = st.builds(
        str.__mul__, st.text("-=.a0", max_size=2), st.integers(0, 99)
    )

    @settings(deadline=None, max_examples=200, derandomize=True)
    @given(
        st.lists(
            EDGE_CASE_TEXT | repeated_text | st.text() | st.text("etaoins"),
            min_size=1,
            max_size=6,
        )
    )
    def assert_ids_match(texts):
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [
            *map(reference, texts)
        ]

    assert_ids_match()


def test_lookahead_and_memory_are_bounded_for_long_word(ranks):
    word = "".join(random.Random(0).choices("etaoinshr", k=10_000))
    transducer = MergeTransducer(ranks, max_states=700)
    assert transducer.encode(word.encode() + PIECE_END) == build_tiktoken_encoding(
        ranks
    ).encode_ordinary(word)
    assert transducer.lookahead < 20


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.integers(0, 14), max_size=5)))
def test_streaming_decode_matches_one_shot_decode(chunks):
    tokens = [b"a", "é".encode(), b"", b"\xf0\x9f", b"\x98\x80x", b" \xe2"]
    tokens += [bytes([byte]) for byte in b"\x80\xa0\xbf\xc0\xc3\xe0\xed\xf4"]
    decoder = StreamDecoder(
        TokenBytes({token: rank for rank, token in enumerate(tokens)})
    )
    parts = [decoder.feed(np.array(ids, np.uint32)) for ids in chunks] + [
        decoder.finish()
    ]
    all_bytes = b"".join(
        [*tokens, "\ufffd".encode()][token_id] for ids in chunks for token_id in ids
    )
    assert "".join(map(codecs.decode, parts)) == all_bytes.decode(errors="replace")


def test_bpe_round_trip_is_lossless(spark, mixed_dir, mixed_records, ranks):
    encode = build_tiktoken_encoding(ranks).encode_ordinary
    expected = Counter()
    for record in mixed_records:
        text = record["text"] or ""
        ids = np.array(encode(text), "<u4")
        digests = sha256(ids.tobytes()).hexdigest(), sha256(text.encode()).hexdigest()
        expected[record["doc_id"], len(ids), *digests] += 1
    assert Counter(collect_rows(queries.bpe_round_trip(spark, mixed_dir))) == expected


def test_decodes_valid_truncated_unknown_and_null_ids(spark, ranks):
    valid_ids = build_tiktoken_encoding(ranks).encode_ordinary("é 😀")
    streams = [
        np.array(ids, "<u4").tobytes() for ids in (valid_ids, valid_ids[:-1], [99_999])
    ] + [None]
    encoded_df = spark.createDataFrame(enumerate(streams), "doc_id long, ids binary")
    actual = [
        text for _, text in collect_rows(byte_bpe.decode_documents(encoded_df, ranks))
    ]
    assert actual == ["é 😀", "é \ufffd", "\ufffd", ""]
