"""Evaluate the language and toxicity classifiers on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from listenlake.llm import convolution, queries
from listenlake.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from listenlake.llm.toxicity import (
    calibrate_threshold,
    fit_toxicity_model,
    score_toxicity,
)
from tests.builders import collect_rows
from tests.llm.corpus import (
    SYLLABLES,
    create_corpus_df,
    document,
    edge_case_documents,
    generate_text,
    read_sample_documents,
    write_corpus,
)

LANGUAGES = list(SYLLABLES)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_identifies_held_out_languages_without_label_leakage(
    spark, sample_dir, tmp_path
):
    records = read_sample_documents(sample_dir)
    masked = [r | {"lang": "wrong"} if is_held_out(r["doc_id"]) else r for r in records]
    predictions = collect_rows(
        queries.document_languages(spark, write_corpus(tmp_path, masked))
    )
    labels = {record["doc_id"]: record["lang"] for record in records}
    assert [row[:2] for row in predictions] == [
        (doc_id, is_held_out(doc_id)) for doc_id in sorted(labels)
    ]
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        >= 0.99
    )
    assert all(0 <= row[3] <= 1 for row in predictions)


def test_language_filter_rejects_non_alphabetic_and_ambiguous_text(spark, tmp_path):
    train_records = [
        document(i, generate_text(i, 40, LANGUAGES[i % 3]), LANGUAGES[i % 3])
        for i in range(30)
    ]
    model = fit_language_model(
        create_corpus_df(spark, tmp_path / "clear", train_records)
    )
    docs_df = create_corpus_df(
        spark,
        tmp_path / "all",
        [*train_records, *edge_case_documents(), document(50, "ξ")],
    )
    predictions = {
        row[0]: row[1:] for row in collect_rows(identify_languages(docs_df, model))
    }
    assert [predictions[doc_id] for doc_id in range(9000, 9004)] == [("und", 0.0)] * 4
    assert predictions[9004] == ("aa", 1.0) and predictions[50][0] in LANGUAGES

    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    ids = [
        doc_id
        for (doc_id,) in collect_rows(
            filtered_df.where("doc_id BETWEEN 0 AND 9999"), "doc_id"
        )
    ]
    assert ids == [*range(30), 9004, 9005, 9005, 9006, 9006]


def test_held_out_toxicity_recall_and_false_positive_rate(spark, large_sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_sample_documents(large_sample_dir, "labels")
    }
    predictions = collect_rows(queries.toxicity_scores(spark, large_sample_dir))
    assert all(
        0 <= score <= 1 and flag == (score >= 0.5) for _, _, score, flag in predictions
    )
    outcomes = np.array(
        [
            (labels[i], flag)
            for i, held_out, _, flag in predictions
            if held_out and i in labels
        ]
    )
    assert outcomes[outcomes[:, 0] == 1, 1].mean() >= 0.8
    assert outcomes[outcomes[:, 0] == 0, 1].mean() <= 0.02


def test_toxicity_handles_edge_case_documents_and_invalid_labels(spark, tmp_path):
    # "grobnik" is a placeholder for a toxic word.
    texts = {i: generate_text(i, 80) + " grobnik" * (i % 4 == 0) for i in range(200)}
    records = [document(*pair) for pair in texts.items()] + edge_case_documents()
    records += [
        document(500, f"{generate_text(1, 900)} GROBNIK! {generate_text(2, 900)}", None)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(160)]
    labels += [
        (0, 0),
        (None, 1),
        (1, None),
        (2, 7),
        (9000, 0),
        (9005, 0),
        (9006, 0),
        (777, 1),
    ]
    docs_df = create_corpus_df(spark, tmp_path, records)
    model = fit_toxicity_model(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    predictions = collect_rows(score_toxicity(docs_df, model))
    assert len(predictions) == len(records) and all(
        0 <= score <= 1 for _, score, _ in predictions
    )
    assert [doc_id for doc_id, _, flag in predictions if flag] == [
        *range(0, 200, 4),
        500,
    ]


def test_training_uses_all_labelled_documents(spark):
    # Synthetic data: each of the 12,000 toxic words appears in exactly one toxic document.
    labels_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "int(id % 10 < 3) AS toxic"
    )
    docs_df = labels_df.selectExpr(
        "doc_id", "'aa' AS lang", "'you are ' || md5(string(doc_id)) AS text"
    )
    model = fit_toxicity_model(docs_df, labels_df)
    toxic_words = (
        labels_df.where("toxic = 1").selectExpr("md5(string(doc_id)) AS word").toArrow()
    )
    row_indices = convolution.embedding_rows(
        toxic_words["word"].combine_chunks()
    ).values
    assert (model.network.embeddings[row_indices, 0].sum(axis=1) > 0.2).all()


def test_predicts_non_toxic_when_trained_without_labels(spark, tmp_path):
    docs_df = create_corpus_df(spark, tmp_path, edge_case_documents())
    model = fit_toxicity_model(
        docs_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert set(collect_rows(score_toxicity(docs_df, model), "predicted")) == {(0,)}


def test_gradients_match_finite_differences():
    features = convolution.embedding_rows(
        pa.array([generate_text(1, 9), "", generate_text(2, 1), generate_text(3, 20)])
    )
    labels = np.array([1, 0, 0, 1])
    rng = np.random.default_rng(0)
    network = convolution.train(features, labels, steps=0)
    network.embeddings[features.values] = rng.normal(
        0, 0.3, (*features.values.shape, 8)
    )

    def estimate_gradient(weights: np.ndarray, index) -> float:
        losses = []
        for delta in (0.002, -0.004, 0.002):
            weights[index] += delta
            losses.append(
                np.logaddexp(0, network.logits(features) * (1 - 2 * labels)).mean()
            )
        return (losses[0] - losses[1]) / 0.004

    row_indices, embedding_grads, dense_grads = convolution.compute_gradients(
        network, features, labels
    )
    for weights, gradient, index in zip(
        network[1:], dense_grads, [(1, 2, 17), 5, 9, 0], strict=True
    ):
        assert gradient[index] == pytest.approx(
            estimate_gradient(weights, index), abs=2e-3
        )
    row = row_indices[0, 0]
    total_gradient = embedding_grads[(row_indices == row).any(axis=1), 0].sum()
    assert total_gradient == pytest.approx(
        estimate_gradient(network.embeddings, (row, 0)), abs=2e-3
    )


def test_threshold_calibration_fits_data_or_falls_back_to_prior():
    logits = np.repeat([2.0, 6.0], 500)
    labels = np.repeat([0, 1], 500)
    assert calibrate_threshold(logits, labels, np.ones(1000), 0.0) == pytest.approx(
        4, abs=0.1
    )
    assert calibrate_threshold(logits, labels, np.zeros(1000), 1.5) == pytest.approx(
        1.5
    )
