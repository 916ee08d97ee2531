"""Test exact deduplication against a pure-Python group-by."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from listenlake.llm.bloom import MAX_BLOCKS, BloomFilter
from listenlake.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from tests.builders import collect_rows
from tests.llm.corpus import create_corpus_df, document, edge_case_documents

CASES = [
    (1, "Same"),
    (2, "sAME"),
    (None, "same"),
    (3, "Ärger I"),
    (4, "ärger i"),
    (5, "Ärger i"),
]
RECORDS = [
    *edge_case_documents(),
    *(document(*case) for case in CASES),
    *(document(100 + i, "hot") for i in range(300)),
]


def brute_force_exact_duplicates() -> Counter:
    groups = defaultdict(list)
    for record in RECORDS:
        groups[sha256((record["text"] or "").encode().lower()).hexdigest()].append(
            record["doc_id"]
        )
    expected = Counter()
    for digest, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )
    return expected


@pytest.mark.parametrize("max_blocks", [MAX_BLOCKS, 1])
def test_duplicate_groups_are_exact_regardless_of_bloom_filter_size(
    spark, tmp_path, max_blocks
):
    result_df = find_exact_duplicates(
        create_corpus_df(spark, tmp_path, RECORDS), max_blocks
    )
    assert Counter(collect_rows(result_df)) == brute_force_exact_duplicates()


def test_deduplication_keeps_one_row_per_text_with_all_columns(spark, tmp_path):
    docs_df = create_corpus_df(spark, tmp_path, RECORDS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = Counter(
        (row[0], "extra") for row in brute_force_exact_duplicates() if row[3]
    )
    assert Counter(collect_rows(deduplicated_df, "doc_id", "kept")) == expected


def test_bloom_filter_keeps_duplicates_and_prunes_most_unique_keys(spark):
    keys_df = spark.range(20_000).union(spark.range(500))
    candidates = collect_rows(
        BloomFilter.of_repeated_keys(keys_df, "id").possible(keys_df, "id")
    )
    assert candidates[:1000] == [(key // 2,) for key in range(1000)]
    assert len(candidates) < 1050
