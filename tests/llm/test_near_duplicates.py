"""Test near-duplicate detection against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from listenlake.llm import hyperminhash
from listenlake.llm.arrays import Ragged
from listenlake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from listenlake.llm.queries import near_duplicates
from tests.builders import collect_rows
from tests.llm.corpus import (
    create_corpus_df,
    document,
    replace_random_words,
    edge_case_documents,
    generate_text,
)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def connected_components(records: list[dict], threshold_pct: int) -> list[int]:
    shingle_sets, labels = [shingles(record["text"]) for record in records], list(
        range(len(records))
    )
    for i, j in combinations(range(len(records)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    return labels


def brute_force_near_duplicates(records: list[dict], threshold_pct: int) -> Counter:
    labelled = list(
        zip(records, connected_components(records, threshold_pct), strict=True)
    )
    expected = Counter()
    for record, label in labelled:
        member_ids = {
            other["doc_id"] for other, other_label in labelled if other_label == label
        } - {None}
        doc_id = record["doc_id"]
        canonical_id = min(member_ids, default=None)
        expected[
            doc_id, len(shingles(record["text"])), canonical_id, canonical_id == doc_id
        ] += 1
    return expected


def test_query_matches_brute_force(spark, mixed_dir, mixed_records):
    assert Counter(
        collect_rows(near_duplicates(spark, mixed_dir))
    ) == brute_force_near_duplicates(mixed_records, 85)


def test_splitting_skewed_group_preserves_clusters(spark, tmp_path):
    base = generate_text(1, 140)
    variants = [replace_random_words(base, seed, seed % 6) for seed in range(150)]
    derived_variants = [
        replace_random_words(variant, 1000 + seed, 1)
        for seed, variant in enumerate(variants[:60])
    ]
    chain = [generate_text(2, 100)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 2000 + step, 1))
    # Sets of 20, 17 and 14 shingles: the Jaccard similarity of the first two equals the threshold.
    borderline = [" ".join(f"w{i}" for i in range(size + 4)) for size in (20, 17, 14)]
    texts = [
        *variants,
        *derived_variants,
        *chain,
        *borderline,
        "Two Words",
        "two\twords",
        "two words more",
    ]
    records = [document(len(texts) - i, text) for i, text in enumerate(texts)]

    result_df = find_near_duplicates(
        create_corpus_df(spark, tmp_path, records), 0.85, block_shingles=3000
    )
    assert Counter(collect_rows(result_df)) == brute_force_near_duplicates(records, 85)


def test_deduplication_keeps_one_row_per_cluster(spark, tmp_path):
    base = generate_text(3, 200)
    duplicates = [
        document(7, replace_random_words(base, 1, 1)),
        document(5, base),
        document(None, base),
    ]
    records = [*edge_case_documents(), *duplicates, duplicates[1]]
    docs_df = create_corpus_df(spark, tmp_path, records)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = {
        (record["doc_id"], record["text"])
        for record in [*edge_case_documents(), duplicates[1]]
    }
    assert Counter(collect_rows(deduplicated_df, "doc_id", "text")) == Counter(expected)


@pytest.mark.parametrize("size", [30, 600, 20_000])
@pytest.mark.parametrize("similarity", [0.0, 0.5, 0.875])
def test_jaccard_estimate_is_unbiased_and_retains_true_matches(size, similarity):
    num_exclusive = round(size * (1 - similarity) / (1 + similarity))
    hashes = np.random.default_rng(size).integers(
        2**64, size=(60, size + num_exclusive), dtype=np.uint64
    )
    left, right = (
        hyperminhash.sketch(Ragged.from_matrix(np.sort(subset)))
        for subset in (hashes[:, :size], hashes[:, num_exclusive:])
    )
    pairs = list(zip(left, right[:, None], strict=True))
    estimates = [hyperminhash.estimate_jaccard(*pair)[0] for pair in pairs]
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.012)
    pass_rate = np.mean(
        [hyperminhash.may_reach_threshold(*pair, 0.85) for pair in pairs]
    )
    assert pass_rate == 1 if similarity > 0.85 else pass_rate == 0 or size < 100


def test_densify_fills_all_bands_from_single_shingle():
    shingle_sets = hyperminhash.shingle_sets(
        pa.array(["word", "", generate_text(1, 9)]), 5
    )
    dense_sketches = hyperminhash.densify(hyperminhash.sketch(shingle_sets))
    assert dense_sketches.all(axis=1).tolist() == [True, False, True]


def test_band_width_rejects_low_threshold():
    with pytest.raises(ValueError):
        hyperminhash.band_width(0.3)
