"""A quality classifier: kernel ridge regression on text statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. Tasks compute
partial sums of the normal equations, so the model is fitted on all labels while the solver only
receives fixed-size matrices. The sums are aggregated per cross-validation fold, which gives every
example an out-of-fold score. The isotonic calibration is fitted on those scores.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.arrays import list_array, list_values
from farelake.llm.calibration import Calibration
from farelake.llm.tasks import Columns, map_groups, map_partitions, apply_text_udf
from farelake.llm.text_statistics import STATISTICS, compute_text_statistics
from farelake.operators.materialize import workspace

FOURIER_FEATURES = 256
FOLDS = 5

# Candidate penalties. The one with the lowest cross-validated squared error is selected.
RIDGE_PENALTIES = (0.003, 0.03, 0.3, 3.0)

# Target examples per batch, which limits the size of the feature matrix a task holds in memory.
_LOT_EXAMPLES = 2**14

# Bin width and range of the score histogram used for calibration.
_SCORE_STEP = 0.001
_SCORE_RANGE = (-1.0, 2.0)

# Floor on the standard deviation, so scaling does not over-amplify near-constant statistics.
_MIN_SPREAD = 0.05


class FourierFeatures(NamedTuple):
    """Cosines of random projections, whose inner products approximate a Gaussian kernel."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, centre: np.ndarray, bandwidths: np.ndarray, count: int, seed: int):
        """Sample `count` random features for a kernel with the given per-statistic bandwidths."""
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(centre), count)) / bandwidths[:, None]
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, count))

    def of(self, statistics: np.ndarray) -> np.ndarray:
        """Transform each row into Fourier features and append an intercept column of ones."""
        cosines = np.cos((statistics - self.centre) @ self.frequencies + self.phases)
        return np.column_stack(
            (cosines * np.sqrt(2 / len(self.phases)), np.ones(len(cosines)))
        )


class QualityModel(NamedTuple):
    """A fitted classifier. Its size is a few dozen kilobytes regardless of the training set."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: Calibration

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality. Null text is scored as empty."""
        return apply_text_udf(text, self._probabilities, "double")

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        return self.calibration.apply(
            self.features.of(compute_text_statistics(texts)) @ self.weights
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = FOURIER_FEATURES,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all documents whose doc_id has a `label` of 0 or 1, using only their text.

    Null ids and other labels are ignored. Multiple labels for an id are averaged, and documents
    are not deduplicated. Identical texts share a fold. If all labels are equal, every text gets
    that score. If there are no labels, every text gets 0.5.
    """
    n_statistics = len(STATISTICS)
    valid_labels = labels.where(F.col("label").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.avg("label").alias("label"))
    doc_statistics = docs.select(
        "doc_id",
        apply_text_udf("text", _compute_statistics_array, "array<double>").alias(
            "statistics"
        ),
    )
    with workspace(docs.sparkSession) as materialize:
        examples = materialize(
            doc_statistics.join(valid_labels, "doc_id").select(
                "statistics",
                "label",
                F.pmod(F.xxhash64("statistics"), F.lit(FOLDS)).alias("fold"),
                F.xxhash64("doc_id").alias("draw"),
            )
        )
        columns = [F.col("statistics")[i] for i in range(n_statistics)]
        count, means, stddevs = examples.agg(
            F.count("*"),
            F.array(*(F.zeroifnull(F.avg(column)) for column in columns)),
            F.array(*(F.zeroifnull(F.stddev_pop(column)) for column in columns)),
        ).first()
        bandwidths = np.maximum(stddevs, _MIN_SPREAD) * np.sqrt(n_statistics)
        features = FourierFeatures.draw(np.array(means), bandwidths, n_features, seed)
        weights, fold_weights = _solve_ridge(
            _compute_normal_equations(examples, count, features)
        )
        return QualityModel(
            features, weights, _calibrate(examples, features, fold_weights)
        )


def _compute_normal_equations(
    examples: DataFrame, count: int, features: FourierFeatures
) -> np.ndarray:
    """Compute each fold's Gram matrix of the features, with the label as the last column."""
    n_batches = count // (FOLDS * _LOT_EXAMPLES) + 1
    batched = examples.withColumn("lot", F.pmod("draw", F.lit(n_batches)))
    partial_sums = map_groups(
        batched,
        ["fold", "lot"],
        partial(_products, features),
        "fold long, cell long, total double",
    )
    totals = partial_sums.groupBy("fold", "cell").agg(F.sum("total")).toArrow()
    fold, cell, total = (column.to_numpy() for column in totals.columns)
    dim = len(features.phases) + 2
    equations = np.zeros((FOLDS, dim, dim))
    equations[fold, cell // dim, cell % dim] = equations[
        fold, cell % dim, cell // dim
    ] = total
    return equations


def _products(features: FourierFeatures, lot: pa.Table) -> Columns:
    augmented = np.column_stack(
        (features.of(_to_statistics_matrix(lot["statistics"])), lot["label"].to_numpy())
    )
    gram = augmented.T @ augmented
    cells = np.flatnonzero(np.tri(len(gram)))
    fold = np.full(len(cells), lot["fold"][0].as_py())
    return {"fold": fold, "cell": cells, "total": gram.ravel()[cells]}


def _solve_ridge(equations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ridge weights fitted on all folds, and those fitted with each fold held out."""
    total_gram = equations.sum(axis=0)

    def fit_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
        return np.linalg.solve(
            gram[:-1, :-1] + penalty * np.eye(len(gram) - 1), gram[:-1, -1]
        )

    def compute_cv_error(penalty: float) -> float:
        residual_coefs = (np.append(weights, -1) for weights in fold_weights[penalty])
        return sum(
            coef @ fold_gram @ coef
            for coef, fold_gram in zip(residual_coefs, equations)
        )

    fold_weights = {
        penalty: np.array(
            [fit_ridge(total_gram - fold_gram, penalty) for fold_gram in equations]
        )
        for penalty in RIDGE_PENALTIES
    }
    best_penalty = min(RIDGE_PENALTIES, key=compute_cv_error)
    return fit_ridge(total_gram, best_penalty), fold_weights[best_penalty]


def _calibrate(
    examples: DataFrame, features: FourierFeatures, weights: np.ndarray
) -> Calibration:
    """Fit the calibration on out-of-fold scores. `weights` has one row per held-out fold."""

    def bin_scores(batch: pa.RecordBatch) -> Columns:
        scores = features.of(_to_statistics_matrix(batch["statistics"])) @ weights.T
        oof_scores = scores[np.arange(len(batch)), batch["fold"].to_numpy()]
        return {
            "step": np.rint(oof_scores.clip(*_SCORE_RANGE) / _SCORE_STEP),
            "label": batch["label"],
        }

    scored = map_partitions(
        examples, partial(map, bin_scores), "step double, label double"
    )
    totals = scored.groupBy("step").agg(F.sum("label"), F.count("*")).toArrow()
    bins, positives, counts = (column.to_numpy() for column in totals.columns)
    return Calibration.fit(bins * _SCORE_STEP, positives, counts)


def _compute_statistics_array(texts: pa.Array) -> pa.Array:
    return list_array(
        compute_text_statistics(texts).ravel(),
        np.arange(len(texts) + 1) * len(STATISTICS),
    )


def _to_statistics_matrix(statistics: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return list_values(statistics)[0].reshape(-1, len(STATISTICS))
