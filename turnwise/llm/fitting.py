"""Sample a bounded set of training documents and minimise a smooth loss with L-BFGS."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from turnwise.llm import documents

Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sample_rated_documents(
    docs: DataFrame, ratings: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``grade`` and ``text`` for at most ``max_examples`` rated documents.

    Sampling uses a hash of the id, so it is independent of partitioning. Ratings with a null id, a
    null grade or no matching document are ignored. If an id has multiple grades or texts, the
    minimum of each is used.
    """
    grades = ratings.select(
        documents.doc_id().alias("doc_id"), col("grade").cast("int")
    ).dropna()
    sampled_grades = (
        grades.groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .join(
            documents.select_key_and_text(docs).select("doc_id").distinct(),
            "doc_id",
            "semi",
        )
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    rated_docs = documents.select_key_and_text(docs).join(
        broadcast(sampled_grades), "doc_id"
    )
    return rated_docs.groupBy("doc_id", "grade").agg(F.min("text").alias("text"))


def minimize(
    loss: Loss, params: np.ndarray, max_iter: int, tolerance: float = 1e-5
) -> np.ndarray:
    """Run L-BFGS starting from ``params``; ``loss`` must return its value and gradient."""
    value, gradient = loss(params)
    history = deque(maxlen=10)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        new_value, new_gradient = loss(params + step)
        while not new_value <= value + 1e-4 * (gradient @ step):
            step /= 4
            if np.abs(step).max() < 1e-12:
                return params
            new_value, new_gradient = loss(params + step)
        if step @ (new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        improvement = value - new_value
        params = params + step
        value = new_value
        gradient = new_gradient
        if improvement <= tolerance * abs(value):
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply ``gradient`` by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - (grad_diff @ direction) / (step @ grad_diff))
    return direction
