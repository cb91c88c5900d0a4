"""Shared classifier training utilities: bounded stratified sampling and logistic regression."""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import select_non_null_texts
from adtally.llm.words import counts_to_offsets

# A text counts as small if this many texts of its size fit within the sample's byte limit.
_SMALL_TEXTS = 32
_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class SampleLimit:
    """The maximum number of rows and bytes of text per class in a training sample."""

    rows: int = 2000
    text_bytes: int = 6 * 2**20


def sample_by_label(
    docs_df: DataFrame, examples_df: DataFrame, sample_limit: SampleLimit
) -> pa.Table:
    """Return a reproducible random sample of full texts from each class, sorted by ``doc_id``.

    ``examples_df`` has one row per ``doc_id``, with a ``label`` of 0 or 1 and the ``size`` of its
    text in bytes. The result has all columns of ``examples_df`` plus ``text``. Texts that would take
    up a large part of the byte limit are sampled last.
    """
    class_samples = []
    size_bucket = F.floor(F.col("size") / sample_limit.text_bytes * _SMALL_TEXTS)
    for label in (0, 1):
        ordered_df = examples_df.filter(F.col("label") == label).orderBy(
            size_bucket, F.xxhash64("doc_id")
        )
        candidates = ordered_df.limit(sample_limit.rows).toArrow()
        class_samples.append(
            candidates.filter(
                np.cumsum(candidates["size"].to_numpy()) <= sample_limit.text_bytes
            )
        )
    selected_df = docs_df.sparkSession.createDataFrame(
        pa.concat_tables(class_samples).combine_chunks()
    )
    texts_df = select_non_null_texts(docs_df).join(F.broadcast(selected_df), "doc_id")
    sample_df = texts_df.groupBy(selected_df.columns).agg(
        F.min(F.make_valid_utf8("text")).alias("text")
    )
    return sample_df.toArrow().sort_by("doc_id")


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse matrix in coordinate (COO) format. Entries with the same coordinates are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, dense: np.ndarray) -> SparseFeatures:
        rows, columns = np.nonzero(dense)
        return cls(rows, columns, dense[rows, columns], dense.shape)

    def summed(self) -> SparseFeatures:
        """Return an equivalent matrix with duplicate coordinates summed into a single entry."""
        flat_indices, inverse = np.unique(
            self.rows * self.shape[1] + self.columns, return_inverse=True
        )
        rows, columns = np.divmod(flat_indices, self.shape[1])
        return SparseFeatures(
            rows, columns, np.bincount(inverse, self.values), self.shape
        )

    def above(self, others: Sequence[SparseFeatures]) -> SparseFeatures:
        """Stack this matrix and ``others`` vertically, in that order."""
        matrices = [self, *others]
        *row_offsets, num_rows = counts_to_offsets(
            [matrix.shape[0] for matrix in matrices]
        )
        return SparseFeatures(
            np.concatenate(
                [matrix.rows + offset for matrix, offset in zip(matrices, row_offsets)]
            ),
            np.concatenate([matrix.columns for matrix in matrices]),
            np.concatenate([matrix.values for matrix in matrices]),
            (num_rows, self.shape[1]),
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -margins))


def fit_logistic(
    features: SparseFeatures, targets: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised logistic regression with L-BFGS and return the weights and final loss.

    Targets are probabilities, and ``counts`` gives the number of examples each row represents.
    """
    sample_weights = counts / max(counts.sum(), 1)

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features.dot(weights)
        loss = sample_weights @ (np.logaddexp(0.0, margins) - targets * margins)
        gradient = features.transposed_dot(
            sample_weights * (sigmoid(margins) - targets)
        )
        return loss + penalty / 2 * (weights @ weights), gradient + penalty * weights

    weights = np.zeros(features.shape[1])
    loss, gradient = compute_loss_and_gradient(weights)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_quasi_newton_direction(gradient, history)
        while (trial := compute_loss_and_gradient(weights + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        if loss - trial[0] <= 1e-6 * loss:
            break
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights, float(loss)


def _quasi_newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    if history:
        step, gradient_delta = history[-1]
        direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
