"""A multiclass support vector classifier with a Gaussian kernel.

An exact solver needs the kernel between all pairs of rows. Here the kernel is approximated from a fixed number of
landmark rows (Williams and Seeger, 2001), and one squared-hinge SVM per class is fitted to all rows by Newton's
method in the primal (Chapelle, 2007). This takes a few passes for all classes together, whereas MLlib's
``OneVsRest(LinearSVC)`` takes up to a hundred per class.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotlens.functions.values import seeded_hash
from lotlens.models.features import Features, transform
from lotlens.models.tensors import (
    ConvergenceError,
    Tensors,
    sum_over_tasks,
    tensors_from_table,
    tensors_to_table,
)

_MIN_ROWS_PER_TASK = 1024


@dataclass(frozen=True)
class KernelMachine:
    """A fitted SVM. Class scores are a row's ``landmarks`` kernel values and a bias term, times ``coefficients``."""

    gamma: float
    landmarks: np.ndarray
    coefficients: np.ndarray

    def predict(self, df: DataFrame, features: Features) -> DataFrame:
        """Replace the feature columns with ``prediction``, the label with the highest score."""

        def predict_labels(matrix: np.ndarray) -> np.ndarray:
            return (
                _kernel(matrix, self.landmarks, self.gamma) @ self.coefficients
            ).argmax(axis=1, keepdims=True)

        return transform(
            df, features, predict_labels, "prediction array<int>"
        ).withColumn("prediction", col("prediction")[0])

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame."""
        return tensors_to_table(spark, vars(self))

    @classmethod
    def from_table(cls, table: DataFrame) -> "KernelMachine":
        """Deserialize a model from the output of :meth:`to_table`."""
        return cls(**tensors_from_table(table))


def fit_kernel_svm(
    df: DataFrame,
    features: Features,
    n_classes: int,
    key: str,
    c: float = 1.0,
    n_landmarks: int = 256,
    tolerance: float = 0.01,
    max_passes: int = 60,
    seed: int = 42,
) -> KernelMachine:
    """Fit a kernel SVM to ``label``, with gamma = 1 / (number of features * variance of all feature values).

    Training stops once the relative change in the objective is within ``tolerance``, and raises
    :class:`ConvergenceError` if that takes more than ``max_passes``. Empty input gives a model that predicts label 0.
    """
    n_tasks = -(-df.count() // _MIN_ROWS_PER_TASK)
    if not n_tasks:
        return KernelMachine(1.0, np.zeros((0, features.width)), np.zeros((1, 1)))
    sample_df = df.orderBy(seeded_hash(key, seed, "landmarks"), key).limit(n_landmarks)
    landmarks = features.matrix(sample_df.select(*features.columns).toArrow()).astype(
        np.float64
    )
    df = df.select("label", *features.columns)
    gamma = _scaled_gamma(df, features, n_tasks)
    whitening = _whitening_matrix(landmarks, gamma)
    n_dims = whitening.shape[1]
    # The last coordinate is the intercept, which is left almost unregularized.
    ridge = np.diag([1.0] * (n_dims - 1) + [1e-6])

    def compute_loss_terms(weights: np.ndarray) -> Tensors:
        def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[Tensors]:
            for chunk, matrix in features.chunks(batches):
                projected = _kernel(matrix, landmarks, gamma) @ whitening
                signs = np.where(
                    chunk["label"].to_numpy()[:, None] == np.arange(n_classes),
                    1.0,
                    -1.0,
                )
                slack = np.maximum(1 - signs * (projected @ weights), 0)
                support_vectors = (
                    projected[violates_margin] for violates_margin in slack.T > 0
                )
                yield {
                    "loss": np.square(slack).sum(),
                    "pull": projected.T @ (signs * slack),
                    "curvature": np.array(
                        [vectors.T @ vectors for vectors in support_vectors]
                    ),
                }

        return sum_over_tasks(df, summarize, 8 * n_classes * n_dims * n_dims, n_tasks)

    best_weights = weights = np.zeros((n_dims, n_classes))
    best_objective = np.inf
    for _ in range(max_passes):
        sums = compute_loss_terms(weights)
        objective = np.sum(weights * (ridge @ weights)) / 2 + c * sums["loss"]
        converged = abs(best_objective - objective) <= tolerance * objective + 1e-9
        if objective <= best_objective:
            gradient = ridge @ weights - 2 * c * sums["pull"]
            hessians = ridge + 2 * c * sums["curvature"]
            best_weights, best_objective = weights, objective
            weights = (
                best_weights
                - np.linalg.solve(hessians, gradient.T[..., None])[..., 0].T
            )
        else:
            weights = (best_weights + weights) / 2
        if converged:
            return KernelMachine(gamma, landmarks, whitening @ best_weights)
    raise ConvergenceError(
        f"the kernel machine had not settled after {max_passes} passes"
    )


def _scaled_gamma(df: DataFrame, features: Features, n_tasks: int) -> float:
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[Tensors]:
        for _, matrix in features.chunks(batches):
            values = matrix.astype(np.float64)
            yield {
                "moments": np.array(
                    [values.size, values.sum(), np.square(values).sum()]
                )
            }

    count, total, sum_squares = sum_over_tasks(df, summarize, 24, n_tasks)["moments"]
    variance = (sum_squares - total * total / count) / count if count else 0.0
    return 1 / (features.width * variance) if variance > 0 else 1.0


def _kernel(matrix: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Compute the Gaussian kernel between each row and each landmark, and append a bias column of ones."""
    matrix = matrix.astype(np.float64)
    sq_distances = (
        np.square(matrix).sum(axis=1)[:, None]
        - 2 * matrix @ landmarks.T
        + np.square(landmarks).sum(axis=1)
    )
    return np.column_stack(
        [np.exp(-gamma * np.maximum(sq_distances, 0)), np.ones(len(matrix))]
    )


def _whitening_matrix(landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Compute the projection from :func:`_kernel` values to coordinates whose dot products approximate the kernel."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        _kernel(landmarks, landmarks, gamma)[:, :-1]
    )
    above_cutoff = eigenvalues > 1e-6 * eigenvalues[-1]
    whitening = np.pad(
        eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff]), (0, 1)
    )
    whitening[-1, -1] = 1
    return whitening
