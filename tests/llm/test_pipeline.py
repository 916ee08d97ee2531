"""Test the pipeline end to end and run every query on an empty corpus."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from listenlake.llm import queries
from tests.llm.corpus import (
    document,
    replace_random_words,
    edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.prefetch import prefetched

QUERIES = {
    query.__name__: query
    for query in (
        queries.token_file_index,
        queries.near_duplicates,
        queries.packed_pieces,
        queries.secret_spans,
        queries.toxicity_scores,
        queries.repeated_passages,
        queries.document_languages,
        queries.bpe_round_trip,
        queries.exact_duplicates,
        queries.quality_verdicts,
        corpus_pipeline.run,
    )
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    corpus_dirs = {}
    for name, records in {"empty": [], "null": [document(None, None, None)]}.items():
        corpus_dirs[name] = write_corpus(
            tmp_path_factory.mktemp(name), records, files=1
        )
        labels = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}).empty_table()
        pq.write_table(labels, f"{corpus_dirs[name]}/labels.parquet")

    def run_query(session, name: str, folder: str):
        return QUERIES[name](session, corpus_dirs[folder])

    with prefetched(request, spark, run_query) as futures:
        yield futures


@pytest.mark.parametrize("folder", ["empty", "null"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_or_null_corpus(results, name, folder):
    actual = results[name, folder].result()
    assert actual.column_names[0] == "doc_id"
    assert actual.num_rows == (folder == "null" and name != "run")


def test_pipeline_applies_all_stages(spark, tmp_path, library_ids):
    first, second, third = (generate_text(seed, 200) for seed in (1, 2, 3))
    # The password is a dummy test value.
    texts = [
        first,
        first.upper(),
        second,
        replace_random_words(second, 1, 3),
        f"{third} password=hunter22 ka",
    ]
    records = [document(*pair) for pair in enumerate(texts)] + edge_case_documents()
    tokens_by_doc = defaultdict(list)
    pieces = (
        corpus_pipeline.run(spark, write_corpus(tmp_path, records))
        .orderBy("start")
        .collect()
    )
    for piece in pieces:
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()

    assert not tokens_by_doc.keys() & {0, 3, 9000, 9001, 9002, 9003}
    expected = {
        1: texts[1],
        2: second,
        4: f"{third} password=[REDACTED] ka",
        9005: generate_text(9005, 60),
    }
    assert all(
        tokens_by_doc[doc_id] == [*library_ids(text), 1]
        for doc_id, text in expected.items()
    )
