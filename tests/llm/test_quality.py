"""Tests for the quality classifier and its components. Low-quality texts are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import DataType

from farelake.llm import quality
from farelake.llm.calibration import Calibration
from farelake.llm.quality import FourierFeatures, fit_quality_model
from farelake.llm.text_statistics import STATISTICS, compute_text_statistics
from farelake.operators.frames import from_records
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, words


def create_labels_df(spark, rows):
    return from_records(spark, rows, DataType.fromDDL("doc_id long, label int"))


def junk(rng: Random) -> str:
    tokens = words(rng, rng.randrange(20, 200))
    return rng.choice(
        ("!! ".join(tokens).upper(), " | ".join(tokens), " ".join(tokens[:3] * 40))
    )


def test_text_statistics_are_independent_of_batching():
    texts = [
        "a b a b a b",
        "a b",
        "b b A1 !\nx\nx",
        *EDGE_CASE_TEXTS,
        generate_text(Random(1), 50_000),
    ]
    batch_stats = compute_text_statistics(pa.array(texts))
    per_text_stats = np.vstack(
        [compute_text_statistics(pa.array([text], pa.string())) for text in texts]
    )
    assert batch_stats == pytest.approx(per_text_stats)
    assert not batch_stats[3:5].any()
    ratios = dict(zip(STATISTICS, batch_stats[0] ** 2))
    assert ratios["repeated_words"] == pytest.approx(4 / 6)
    assert ratios["repeated_trigrams"] == pytest.approx(2 / 6)


def test_fourier_features_approximate_a_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(30, 4))
    features = FourierFeatures.draw(np.zeros(4), np.full(4, 2.0), 20_000, seed=0).of(
        points
    )[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / 2) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_calibration_matches_isotonic_min_max_formula():
    rng = np.random.default_rng(2)
    labels = (rng.random(40) < np.linspace(0, 1, 40)).astype(float)
    fitted = Calibration.fit(np.arange(40.0), labels, np.ones(40)).apply(
        np.arange(40.0)
    )
    means = [
        [labels[low : high + 1].mean() for high in range(low, 40)] for low in range(40)
    ]
    expected = [max(min(means[j][i - j :]) for j in range(i + 1)) for i in range(40)]
    assert fitted == pytest.approx(expected)


def test_classifies_held_out_texts_despite_label_noise(spark, monkeypatch):
    rng = Random(3)
    true_labels = [int(rng.random() < 0.7) for _ in range(900)]
    texts = [
        generate_text(rng, rng.randrange(30, 300)) if label else junk(rng)
        for label in true_labels
    ]
    docs_df = documents(
        spark, [*enumerate([*texts, *EDGE_CASE_TEXTS]), (None, "no id"), (0, texts[0])]
    )
    noisy_labels = [
        (doc_id, label ^ (rng.random() < 0.05))
        for doc_id, label in enumerate(true_labels[:600])
    ]
    labels_df = create_labels_df(
        spark, [*noisy_labels, noisy_labels[1], (2, None), (3, 7), (None, 1), (5000, 0)]
    )

    model = fit_quality_model(docs_df, labels_df)

    scores = dict(docs_df.select("doc_id", model.score("text")).collect())
    assert all(0 <= score <= 1 for score in scores.values())
    assert (
        np.mean(
            [
                (scores[doc_id] >= 0.3) == true_labels[doc_id]
                for doc_id in range(600, 900)
            ]
        )
        > 0.97
    )
    positive_scores = [
        scores[doc_id] for doc_id in range(600, 900) if true_labels[doc_id]
    ]
    assert np.mean(positive_scores) == pytest.approx(0.95, abs=0.04)
    assert scores[900] == scores[901]
    monkeypatch.setattr(quality, "_LOT_EXAMPLES", 50)
    assert fit_quality_model(docs_df, labels_df).weights == pytest.approx(
        model.weights, abs=1e-6
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 1), (3, 1)], 1), ([(3, 0)], 0)]
)
def test_empty_or_single_class_labels_produce_constant_score(spark, labels, score):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    model = fit_quality_model(docs_df, create_labels_df(spark, labels))
    assert docs_df.select(model.score("text")).distinct().collect() == [(score,)]
