"""Test the quality and toxicity classifiers: scoring, gradients, sampling and held-out accuracy."""

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlab.llm import crf, quality, queries, toxicity
from pitchlab.llm.training import sample_labelled_texts, training_labels
from tests.builders import make_df
from tests.compare import index_by_key, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, count_by_columns, documents, prose

LABELS_SCHEMA = "doc_id bigint, label int"
# Synthetic test data: mild insults and low-quality lines.
INSULTS = ["nincompoop", "blockhead", "dunderhead"]
JUNK = [
    "Home | News | Shop | Login | Help |",
    "BUY NOW $$$ 100% ###",
    "spam spam spam spam spam",
]


def make_labelled_docs(spark, texts_and_labels):
    docs = documents(
        spark, [(100 + n, text) for n, (text, _) in enumerate(texts_and_labels)]
    )
    labels = [(100 + n, label) for n, (_, label) in enumerate(texts_and_labels)]
    return docs, make_df(
        spark, LABELS_SCHEMA, [*labels, labels[0], (None, 1), (100, None)]
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    rng = random.Random(1)
    positives = [
        "\n".join(prose(rng.random(), rng.randint(5, 40)) for _ in range(4))
        for _ in range(60)
    ]
    negatives = [
        "\n".join(rng.choice(JUNK) * rng.randint(1, 5) for _ in range(4))
        for _ in range(40)
    ]
    return quality.fit_quality(
        *make_labelled_docs(
            spark, [(t, 1) for t in positives] + [(t, 0) for t in [*negatives, None]]
        )
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    clean = [(prose(n), 0) for n in range(1000, 1200)] + [(None, 0)]
    toxic = [
        (f"{prose(n, 30)} {INSULTS[n % 3]} {prose(-n, 20)}", 1)
        for n in range(2000, 2060)
    ]
    return toxicity.fit_toxicity(*make_labelled_docs(spark, clean + toxic))


@pytest.fixture
def field():
    rng = np.random.default_rng(0)
    shapes = (2, 3), 1, (2, 2)
    model = crf.ChainCrf(
        np.array([0.5, -1]), np.array([2, 0.5]), *(rng.normal(size=s) for s in shapes)
    )
    return model, rng.normal(size=(8, 2)), np.array([4, 0, 1, 3])


def labelling_probabilities(model, features, lengths):
    """Compute the CRF probability of every joint labelling of the chains by brute force."""
    chain_ids = np.repeat(np.arange(len(lengths)), lengths)
    emissions = (features - model.centre) / model.spread @ model.weights
    edges = [
        (i, j)
        for i, j in pairwise(range(len(chain_ids)))
        if chain_ids[i] == chain_ids[j]
    ]
    scores = {
        y: np.exp(
            np.dot(y, emissions[:, 1] + model.bias)
            + sum(model.transitions[y[i], y[j]] for i, j in edges)
            + sum(y[j] * emissions[i, 0] + y[i] * emissions[j, 2] for i, j in edges)
        )
        for y in product((0, 1), repeat=len(chain_ids))
    }
    return {y: score / sum(scores.values()) for y, score in scores.items()}


def test_crf_marginals_match_brute_force(field):
    model, features, lengths = field
    expected = sum(np.array(y) * p for y, p in labelling_probabilities(*field).items())
    assert model.marginals(features, lengths) == pytest.approx(expected)


def test_crf_gradients_match_finite_differences(field):
    model, features, lengths = field
    labels = (1, 0, 0, 1, 1, 0, 1, 1)
    grads = model.gradients(features, np.array(labels), lengths)
    base_loss = -np.log(labelling_probabilities(*field)[labels])
    for parameter, grad in zip(
        (model.weights, model.bias, model.transitions), grads, strict=True
    ):
        for idx in np.ndindex(parameter.shape):
            parameter[idx] += 1e-6
            numeric_grad = (
                -np.log(labelling_probabilities(*field)[labels]) - base_loss
            ) / 1e-6
            parameter[idx] -= 1e-6
            assert grad[idx] == pytest.approx(
                numeric_grad + crf.PENALTY * parameter[idx], abs=1e-4
            )


def test_quality_score_is_length_weighted_mean_of_line_scores(spark, quality_model):
    lines = [prose(1, 30), prose(2, 30), "", JUNK[0] * 2, JUNK[2], prose(3, 30)]
    docs = documents(spark, [(1, "\n".join(lines)), (2, "\n".join(JUNK))])
    mixed_doc = index_by_key(
        collect_rows(quality.quality_scores(docs, quality_model)), "doc_id"
    )[1]
    assert [score > 0.5 for score in mixed_doc["line_scores"]] == [
        True,
        True,
        False,
        False,
        True,
    ]
    lengths = [len(line) for line in lines if line]
    assert mixed_doc["score"] == pytest.approx(
        np.average(mixed_doc["line_scores"], weights=lengths)
    )
    assert count_by_columns(
        quality.drop_low_quality(docs, quality_model), "doc_id", "score"
    ) == {(1, "extra"): 1}


def test_toxicity_model_detects_unseen_misspellings(spark, toxicity_model):
    words = ["Nincompooop", "BLOCKHEADS!", "dunderhed", "neighbour"]
    docs = documents(
        spark, [(n, f"{prose(n, 15)} {word}") for n, word in enumerate(words)]
    )
    assert count_by_columns(
        toxicity.drop_toxic_documents(docs, toxicity_model), "doc_id", "score"
    ) == {(3, "extra"): 1}


def reference_probability(model, text):
    row_by_bucket = {bucket: row for row, bucket in enumerate(model.buckets)}
    rows = [
        row_by_bucket.get(bucket)
        for bucket in np.concatenate([*toxicity.subword_buckets(text)])
    ]
    vectors = [
        np.zeros(toxicity.DIMENSIONS) if r is None else model.embeddings[r]
        for r in rows
    ]
    salience = [
        toxicity.MIN_SALIENCE if row is None else model.salience[row] for row in rows
    ]
    pooled = np.dot(salience, vectors) / (
        sum(salience) + toxicity.PADDING * model.salience.max()
    )
    exp_logits = np.exp(pooled @ model.weights + model.bias)
    return exp_logits[1] / exp_logits.sum()


def test_toxicity_is_softmax_of_pooled_subword_embeddings(toxicity_model):
    texts = [
        text.encode() for text in (prose(1), f"{prose(2)} blockhed", "nincom 文字")
    ]
    expected = [reference_probability(toxicity_model, text) for text in texts]
    assert toxicity_model.probabilities(texts) == pytest.approx(expected, rel=1e-4)
    assert (
        len(toxicity_model.buckets) > 100_000
        and toxicity_model.embeddings.any(axis=1).all()
    )


def test_toxicity_gradients_match_finite_differences():
    texts = [b"you fool", b"a fine tool", b"fool"]
    labels = [1, 0, 1]
    rng = np.random.default_rng(0)
    buckets = np.unique(np.hstack([*toxicity.subword_buckets(b" ".join(texts))]))
    signed_salience = rng.uniform(-2, 2, len(buckets))
    dim = toxicity.DIMENSIONS
    loss = toxicity.TrainingLoss(texts, np.array(labels), buckets, signed_salience)
    shapes = dim, (len(buckets), dim), (dim, 2), 2
    parameters = [rng.normal(size=shape) for shape in shapes]

    def reference_loss(shared, vectors, weights, bias):
        embeddings = loss.units * (shared + vectors)
        model = toxicity.ToxicityModel(
            buckets, np.abs(signed_salience), embeddings, weights, bias
        )
        likelihoods = [
            abs(1 - label - reference_probability(model, t))
            for t, label in zip(texts, labels)
        ]
        penalty = (
            toxicity.L2_PENALTY
            * sum(np.sum(p**2) for p in (shared, vectors, weights))
            / 2
        )
        return penalty - np.log(likelihoods).sum()

    for idx, grad in enumerate(loss.gradients(*parameters)):
        step = [
            1e-6 * rng.normal(size=p.shape) * (n == idx)
            for n, p in enumerate(parameters)
        ]
        loss_plus, loss_minus = (
            reference_loss(*map(op, parameters, step)) for op in (np.add, np.subtract)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(grad * step[idx]), rel=1e-4
        )


def test_chunking_does_not_change_subword_buckets(monkeypatch):
    def get_sorted_buckets(text):
        return sorted(np.concatenate(list(toxicity.subword_buckets(text.encode()))))

    assert len(get_sorted_buckets("a, Four")) == 1 + (4 + 3 + 2 + 1)
    expected = get_sorted_buckets(prose(1))
    monkeypatch.setattr(toxicity, "CHARACTERS_AT_ONCE", 7)
    assert get_sorted_buckets(prose(1)) == expected


def test_scoring_handles_edge_cases_and_empty_input(
    odd, nothing, quality_model, toxicity_model
):
    quality_counts = count_by_columns(
        quality.quality_scores(odd, quality_model), "doc_id", "score"
    )
    toxicity_counts = count_by_columns(
        toxicity.toxicity_scores(odd, toxicity_model), "doc_id", "score"
    )
    assert quality_counts.total() == toxicity_counts.total() == len(EDGE_CASE_ROWS)
    assert all(0 <= score <= 1 for _, score in quality_counts) and all(
        0 <= score < 0.5 for _, score in toxicity_counts
    )
    assert {doc_id for doc_id, score in quality_counts if score == 0} == {1, 2, 3, None}
    assert [
        n
        for (doc_id, score), n in quality_counts.items()
        if doc_id == 4 and score > 0.5
    ] == [2]
    assert quality.quality_scores(nothing, quality_model).isEmpty()
    assert toxicity.toxicity_scores(nothing, toxicity_model).isEmpty()


def test_models_trained_without_labels_keep_all_documents(spark):
    docs = documents(spark, [(1, prose(1))])
    labels = make_df(spark, LABELS_SCHEMA, [])
    assert (
        quality.quality_scores(docs, quality.fit_quality(docs, labels)).first()["score"]
        == 0.5
    )
    assert (
        toxicity.drop_toxic_documents(docs, toxicity.fit_toxicity(docs, labels)).count()
        == 1
    )


@pytest.mark.parametrize(
    ("max_documents", "max_size", "taken"), [(7, 1000, 7), (50, 35, 11)]
)
def test_sampling_respects_limits_and_excludes_held_out_rows(
    spark, max_documents, max_size, taken
):
    docs, labels = make_labelled_docs(spark, [(str(100 + n), n % 2) for n in range(90)])
    labels = training_labels(labels, "label")
    sample = collect_rows(
        sample_labelled_texts(docs, labels, max_documents, F.length("text"), max_size)
    )
    assert len(sample) == taken
    assert all(zlib.crc32(row["text"].encode()) % 5 for row in sample)


@pytest.mark.parametrize(
    ("query", "label", "least_share"),
    [
        (queries.quality_predictions, "quality", 0.97),
        (queries.toxicity_predictions, "toxic", 0.9),
    ],
)
def test_held_out_recall_exceeds_threshold_for_both_classes(
    spark, data_root, query, label, least_share
):
    sf_dir = f"{data_root}/sf0.1"
    held_out = (
        query(spark, sf_dir)
        .filter("held_out")
        .join(queries.read_table(spark, sf_dir, "labels"), "doc_id")
    )
    confusion = count_by_columns(held_out, label, "predicted")
    for y_true in 0, 1:
        assert confusion[y_true, y_true] > least_share * (
            confusion[y_true, 0] + confusion[y_true, 1]
        )
