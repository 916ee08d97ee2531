"""Test substring deduplication against brute-force n-gram counting."""

import random
from collections import Counter
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from listenlake.llm.queries import repeated_passages
from listenlake.llm.repeated_spans import remove_repeated_spans
from listenlake.llm.suffix_automaton import SuffixAutomaton
from tests.builders import collect_rows
from tests.llm.corpus import (
    create_corpus_df,
    document,
    replace_random_words,
    generate_text,
    split_words,
)


def find_repeated_word_indices(
    texts: list[list[bytes]], min_words: int
) -> list[set[int]]:
    ngrams_by_doc = [
        [tuple(w[start : start + min_words]) for start in range(len(w) - min_words + 1)]
        for w in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(min_words)
        }
        for ngrams in ngrams_by_doc
    ]


def brute_force_span_removal(records: list[dict], min_words: int) -> list[tuple]:
    texts = [split_words(record["text"]) for record in records]
    return [
        (
            row["doc_id"],
            len(words),
            len(removed),
            b" ".join(word for i, word in enumerate(words) if i not in removed),
        )
        for row, words, removed in zip(
            records, texts, find_repeated_word_indices(texts, min_words), strict=True
        )
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.sampled_from([b"a", b"b", b"c"])), st.integers(1, 2))
    ),
    st.integers(1, 5),
)
def test_suffix_automaton_spans_match_brute_force(passages, min_words):
    automaton = SuffixAutomaton.compile(passages)
    texts = [words for words, copies in passages for _ in range(copies)]
    for words, expected in zip(
        texts, find_repeated_word_indices(texts, min_words), strict=True
    ):
        spans = automaton.repeated_spans(words, min_words)
        assert [i for start, end in spans for i in range(start, end)] == sorted(
            expected
        )


def test_query_matches_brute_force(spark, mixed_dir, mixed_records):
    expected = [
        (*row[:3], sha256(row[3]).hexdigest())
        for row in brute_force_span_removal(mixed_records, 35)
    ]
    assert Counter(collect_rows(repeated_passages(spark, mixed_dir))) == Counter(
        expected
    )


def test_span_removal_is_exact_with_skewed_anchors_and_low_broadcast_limit(
    spark, tmp_path
):
    rng = random.Random(0)
    shared_passage = generate_text(1, 12)
    base = generate_text(2, 150)
    texts = [
        f"{generate_text(100 + i, i)} {shared_passage} {generate_text(200 + i, 9)}"
        for i in range(30)
    ]
    texts += [replace_random_words(base, i, i % 5) for i in range(30)]
    texts += [" ".join(rng.choices("ab", k=200)) for _ in range(5)]
    texts += ["ha " * 10_000, "one two three " * 4, "solo " * 10, "duo " * 11]
    texts += [f"Before\n{shared_passage}\tafter", " ".join(shared_passage.split()[:9])]
    records = [document(doc_id, text) for doc_id, text in enumerate(texts)]

    docs_df = create_corpus_df(spark, tmp_path, records)
    actual = remove_repeated_spans(
        docs_df, 10, broadcast_words=400, max_occurrences=4
    ).collect()
    summary = [
        (r.doc_id, r.n_words, r.n_removed, b" ".join(split_words(r.text)))
        for r in actual
    ]
    assert sorted(summary) == brute_force_span_removal(records, 10)
    (whitespace_row,) = (row for row in actual if row.doc_id == len(texts) - 2)
    assert (whitespace_row.text, list(map(tuple, whitespace_row.spans))) == (
        "Before\n\tafter",
        [(1, 13)],
    )
