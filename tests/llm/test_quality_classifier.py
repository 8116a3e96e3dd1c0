"""Tests for the quality classifier's numerical correctness and held-out accuracy. Low-quality examples are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from careledger.llm import convnet, queries
from careledger.llm.quality import QualityClassifier
from tests.llm.corpus import (
    documents,
    collect_retained_rows,
    make_edge_case_rows,
    generate_text,
)


def example(seed: int) -> str:
    """Generate prose, or one of three kinds of low-quality text when the seed is a multiple of four."""
    words = generate_text(seed, 20 + seed % 90).split()
    low_quality_texts = [
        "$$$ ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:1] * 3 * len(words)),
    ]
    return " ".join(words) if seed % 4 else low_quality_texts[seed % 3]


@pytest.fixture(scope="module")
def classifier(spark) -> QualityClassifier:
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100, 400)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (999, 0),
    ]
    docs_df = documents(
        spark,
        [
            *make_edge_case_rows(),
            *[(doc_id, example(doc_id)) for doc_id in range(100, 400)],
        ],
    )
    return QualityClassifier.fit(
        docs_df,
        spark.createDataFrame(labels * 2, "doc_id bigint, label int"),
        200,
        steps=150,
    )


@pytest.mark.parametrize("length", [0, 1, 128, 129, 240, 241, 256])
def test_chunks_cover_every_convolution_window(length):
    chunks, _ = convnet.chunk_texts(pa.array([bytes(range(length))]))
    width = min(length, convnet.FILTER_WIDTH)
    windows = {
        tuple(chunk[start : start + width])
        for chunk in chunks.tolist()
        for start in range(len(chunk))
    }
    assert all(
        tuple(range(start, start + width)) in windows
        for start in range(length - width + 1)
    )
    assert (chunks == convnet.PADDING_SYMBOL).sum() == max(
        0, convnet.CHUNK_BYTES - length
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = convnet.Network(
        *(rng.normal(0, 0.2, layer.shape) for layer in convnet.Network.untrained(rng))
    )
    texts = pa.array([example(4), example(5), "short"], pa.binary())
    labels = np.array([0, 1, 1])

    def compute_loss(model: convnet.Network) -> float:
        return -np.log(
            np.abs(1 - labels - model.probabilities(texts).to_numpy())
        ).mean()

    for name, gradient in (
        network.gradients(*convnet.chunk_texts(texts), labels)._asdict().items()
    ):
        perturbation = rng.normal(0, 1e-5, gradient.shape)
        network_plus, network_minus = (
            network._replace(**{name: getattr(network, name) + step})
            for step in (perturbation, -perturbation)
        )
        assert (
            compute_loss(network_plus) - compute_loss(network_minus)
        ) / 2 == pytest.approx((gradient * perturbation).sum(), rel=0.02, abs=2e-9)


def test_drops_unseen_low_quality_text_and_retains_prose(spark, classifier):
    rows = [(doc_id, example(doc_id)) for doc_id in range(1000, 1200)]
    low_quality_suffix_row = (1, generate_text(1, 300) + " " + example(1008) * 40)
    retained_rows = collect_retained_rows(
        classifier.keep_good(documents(spark, [*rows, low_quality_suffix_row]))
    )
    assert (
        len(set(retained_rows) ^ {row for row in rows if row[0] % 4}) <= 4
        and low_quality_suffix_row not in retained_rows
    )


def test_reloaded_model_reproduces_edge_case_scores(spark, classifier, tmp_path):
    scores = [
        row[0]
        for row in documents(spark, make_edge_case_rows())
        .select(classifier.score("text"))
        .collect()
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    classifier.save(spark, str(tmp_path))
    rescored_df = documents(spark, make_edge_case_rows(), partitions=1).select(
        QualityClassifier.load(spark, str(tmp_path)).score("text")
    )
    assert [row[0] for row in rescored_df.collect()] == scores


@pytest.mark.parametrize("labels, score", [([], 1), ([(4, 1)], 1), ([(4, 0)], 0)])
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = documents(spark, make_edge_case_rows())
    constant_classifier = QualityClassifier.fit(
        docs_df, spark.createDataFrame(labels, "doc_id bigint, label int")
    )
    assert set(docs_df.select(constant_classifier.score("text")).collect()) == {
        (score,)
    }


def test_held_out_accuracy_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.1")
    scored_df = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    )
    acceptance_rates = dict(scored_df.groupBy("quality").avg("predicted").collect())
    assert acceptance_rates[1] > 0.99 and acceptance_rates[0] < 0.05
