"""Size-limited sampling of labelled texts and logistic regression for training classifiers."""

from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, octet_length, xxhash64

from touchline.llm.frames import sanitize_text


@dataclass(frozen=True)
class SampleLimits:
    """Limits on a training sample: at most `rows` labelled texts of up to `text_bytes` each.

    Their product bounds the data collected to the driver. The limits do not apply to scoring.
    """

    rows: int = 2_000
    text_bytes: int = 32_768


@dataclass(frozen=True)
class Sample:
    texts: pa.Array
    good: np.ndarray

    def where(self, mask: np.ndarray) -> "Sample":
        return Sample(self.texts.filter(pa.array(mask, pa.bool_())), self.good[mask])

    def folds(self, num_folds: int = 4) -> list[np.ndarray]:
        """Return boolean masks that split the rows into `num_folds` stratified folds."""
        rank_in_class = np.where(self.good, np.cumsum(self.good), np.cumsum(~self.good))
        return [rank_in_class % num_folds == fold for fold in range(num_folds)]


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic mapping from raw scores to the positive class probability."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit on held-out scores. If there are none, every text gets a probability of 0.5."""
        n_pos, rows = labels.sum(), np.arange(len(labels))
        # Label smoothing keeps the coefficients finite when the classes are perfectly separable.
        targets = np.where(
            labels, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2)
        )
        mean, std = (scores.mean(), scores.std() or 1.0) if len(labels) else (0.0, 1.0)
        features = SparseMatrix(rows, np.zeros_like(rows), (scores - mean) / std, 1)
        (slope,), intercept = fit_logistic(features, targets, penalty=1e-6)
        return cls(slope / std, intercept - slope * mean / std)

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format with `width` columns."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int


def labelled_sample(docs: DataFrame, labels: DataFrame, limits: SampleLimits) -> Sample:
    """Sample texts with a `quality` label of 0 or 1, deterministically by a hash of `doc_id`.

    Null ids, other label values and ids with conflicting labels are excluded.
    """
    valid_labels = labels.select("doc_id", "quality").where(col("quality").isin(0, 1))
    consistent_labels = (
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .where(col("quality").isin(0, 1))
    )
    sampled_labels = consistent_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        limits.rows
    )
    rows = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("text", sanitize_text())
        .where(octet_length("text") <= limits.text_bytes)
        .orderBy(xxhash64("doc_id"), "text")
        .limit(limits.rows)
        .collect()
    )
    texts = pa.array([row.text for row in rows], pa.string())
    return Sample(texts, np.array([row.quality == 1 for row in rows], bool))


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * scores)


def fit_logistic(
    features: SparseMatrix, targets: np.ndarray, penalty: float, max_iter: int = 40
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression by L-BFGS and return its weights and intercept."""

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, intercept = params[:-1], params[-1]
        terms = features.values * weights[features.columns]
        logits = np.bincount(features.rows, terms, len(targets)) + intercept
        errors = sigmoid(logits) - targets
        gradient_terms = features.values * errors[features.rows]
        weight_gradient = np.bincount(features.columns, gradient_terms, len(weights))
        loss = (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + penalty / 2 * weights @ weights
        )
        return loss, np.append(weight_gradient + penalty * weights, errors.sum())

    params = np.zeros(features.width + 1)
    loss, gradient = loss_and_gradient(params)
    history = deque(maxlen=8)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-6:
            break
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss_and_gradient(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        if (grad_diff := trial[1] - gradient) @ step > 0:
            history.append((step, grad_diff))
        params, (loss, gradient) = params + step, trial
    return params[:-1], float(params[-1])


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over recent steps and their gradient differences."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
