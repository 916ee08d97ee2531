"""Test the quality rules and Kneser-Ney model against pure-Python reference implementations."""

import math
import random
import string
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from listenlake.llm.kneser_ney import FALLBACK_DISCOUNTS, fit_ngram_model
from listenlake.llm.perplexity import score_perplexity
from listenlake.llm.queries import quality_verdicts
from tests.builders import collect_rows
from tests.llm.corpus import (
    create_corpus_df,
    document,
    edge_case_documents,
    generate_text,
    read_sample_documents,
    split_words,
    write_corpus,
)

NGRAM_ORDER = 3


def compute_quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        num_repeated,
        len(words) < 50 or 100 * num_repeated > 50 * len(words),
    )


def extract_ngrams(text: str | None) -> list[bytes]:
    padded = b"\xfe" * (NGRAM_ORDER - 1) + (text or "").encode() + b"\xff"
    return [
        padded[start : start + NGRAM_ORDER]
        for start in range(len(padded) - NGRAM_ORDER + 1)
    ]


class ReferenceNgramModel:
    def __init__(self, texts: list[str | None], left_out: bytes = b""):
        self.following = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text)
        ) - Counter([left_out])
        for order in range(NGRAM_ORDER, 0, -1):
            count_of_counts, lower_order_counts = Counter(counts.values()), Counter()
            self.discounts[order] = [
                0,
                *(self.discount(count_of_counts, freq) for freq in (1, 2, 3)),
            ]
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == b"\xfe" else 1
            counts = lower_order_counts

    @staticmethod
    def discount(count_of_counts: Counter, freq: int) -> float:
        estimate = 0
        if count_of_counts[freq] and count_of_counts[1] + count_of_counts[2]:
            ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            estimate = (
                freq
                - (freq + 1) * ratio * count_of_counts[freq + 1] / count_of_counts[freq]
            )
        return estimate if 0 < estimate < freq else FALLBACK_DISCOUNTS[freq - 1]

    def probability(self, ngram: bytes) -> float:
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 255
        counts = self.following[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not counts:
            return lower_order_prob
        backoff_mass = sum(discounts[min(count, 3)] for count in counts.values())
        discounted_count = counts[ngram[-1]] - discounts[min(counts[ngram[-1]], 3)]
        return (discounted_count + backoff_mass * lower_order_prob) / counts.total()

    def perplexity(self, text: str | None) -> float:
        ngrams = extract_ngrams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


def test_perplexity_matches_reference_regardless_of_broadcast_limit(spark, tmp_path):
    train_records = [
        document(i, generate_text(i, 3 * i, "aa"), "aa") for i in range(12)
    ]
    train_records += [
        document(20 + i, generate_text(i, 9, "cc"), None) for i in range(5)
    ] + [document(30, None)]
    unseen_records = [
        document(40, "kalo zzz é", "aa"),
        document(41, generate_text(1, 5), "other"),
    ]
    reference_models = {
        lang: ReferenceNgramModel(
            [record["text"] for record in train_records if record["lang"] == lang]
        )
        for lang in ("aa", None, "other")
    }
    continuations = (b"ka" + bytes([byte]) for byte in range(256) if byte != 0xFE)
    assert sum(map(reference_models["aa"].probability, continuations)) == pytest.approx(
        1
    )

    model = fit_ngram_model(
        create_corpus_df(spark, tmp_path / "known", train_records), NGRAM_ORDER
    )
    docs_df = create_corpus_df(spark, tmp_path / "all", train_records + unseen_records)
    expected = {
        r["doc_id"]: reference_models[r["lang"]].perplexity(r["text"])
        for r in train_records + unseen_records
    }
    for broadcast_limit in (10_000, 40):
        actual = dict(
            collect_rows(
                score_perplexity(docs_df, model, broadcast_limit),
                "doc_id",
                "perplexity",
            )
        )
        assert actual == pytest.approx(expected, rel=1e-5)


def test_leave_one_out_matches_refitting_without_ngram(spark, tmp_path):
    texts = [generate_text(1, 12), generate_text(2, 20), "ka", "ka", "qx7 é"]

    def held_out_log_prob(ngram: bytes) -> float:
        refitted_model = ReferenceNgramModel(texts, left_out=ngram)
        refitted_model.discounts = ReferenceNgramModel(texts).discounts
        return math.log(refitted_model.probability(ngram))

    expected = [
        math.exp(-fmean(map(held_out_log_prob, extract_ngrams(text)))) for text in texts
    ]
    docs_df = create_corpus_df(
        spark, tmp_path, [document(*pair) for pair in enumerate(texts)]
    )
    scored_df = score_perplexity(
        docs_df, fit_ngram_model(docs_df, NGRAM_ORDER, leave_one_out=True)
    )
    assert [
        row[1] for row in collect_rows(scored_df, "doc_id", "perplexity")
    ] == pytest.approx(expected, 1e-5)


def test_counts_are_exact_and_perplexity_bounds_reject_only_outliers(
    spark, sample_dir, tmp_path
):
    rng = random.Random(0)
    # Deliberately low-quality documents: one of random letters and one of stop words only.
    noise = " ".join(
        "".join(rng.choices(string.ascii_letters, k=7)) for _ in range(300)
    )
    stop_words = " ".join(
        rng.choices("the of and to a in is that for it as was".split(), k=200)
    )
    duplicate_lines = "a b\n\n \n\na b\na b \na b\n \n#<|>"
    records = read_sample_documents(sample_dir) + edge_case_documents()
    records += [
        document(8000 + i, text, "en")
        for i, text in enumerate([noise, stop_words, duplicate_lines])
    ]

    actual = quality_verdicts(spark, write_corpus(tmp_path, records)).collect()
    expected = Counter(
        (record["doc_id"], *compute_quality_counts(record["text"]))
        for record in records
    )
    assert Counter(row[:7] for row in actual) == expected
    assert all(row.kept is False for row in actual if row.base_failed)

    by_id = {row.doc_id: row for row in actual}
    assert by_id[8000].bits_per_word > by_id[8000].upper_bound and not by_id[8000].kept
    assert by_id[8001].bits_per_word < by_id[8001].lower_bound and not by_id[8001].kept
    high_quality_rows = [
        by_id[r["doc_id"]]
        for r in read_sample_documents(sample_dir, "labels")
        if r["quality"]
    ]
    kept_flags = [row.kept for row in high_quality_rows if not row.base_failed]
    assert sum(kept_flags) >= 0.98 * len(kept_flags)
