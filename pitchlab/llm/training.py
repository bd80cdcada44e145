"""Shared classifier utilities: the holdout split, bounded training samples and an optimizer."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.llm.documents import TEXT_SQL
from pitchlab.plans.scratch import materialize
from pitchlab.plans.sizes import get_shuffle_partitions

FOLDS = 5


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% test fold. Null ids are always held out."""
    return F.expr(f"coalesce(crc32(binary(string(doc_id))) % {FOLDS}, 0) = 0")


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Select ``doc_id`` and ``label_col``, aliased to ``label``, from the training split."""
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int,
    size_col: Column,
    max_size: int,
) -> DataFrame:
    """Return a deterministic pseudorandom sample of deduplicated, untruncated labelled texts.

    The output columns are ``draw`` (the sampling hash), ``text`` and ``label``. Rows with a null
    id or a label other than 0 or 1 are dropped. Conflicting labels resolve to 1.

    Args:
        labels: ``doc_id`` and ``label``.
        max_documents: Maximum number of texts to sample. Also bounds the broadcast size.
        size_col: Expression for the training cost of each ``text``.
        max_size: Maximum total of ``size_col`` across the sample.
    """
    sampled_labels = (
        labels.selectExpr("doc_id", "int(label) AS label")
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(*alias_columns(label="max(label)"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    texts = materialize(
        docs.select("doc_id", *alias_columns(text=TEXT_SQL))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(*alias_columns(label="max(label)"))
        .select("*", *alias_columns(draw="xxhash64(text)"))
        .filter(size_col <= max_size)
    )
    num_partitions = min(
        get_shuffle_partitions(docs.sparkSession),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    return limit_to_budget(texts, max_documents, size_col, max_size).repartition(
        num_partitions
    )


def limit_to_budget(
    texts: DataFrame, max_documents: int, size_col: Column, budget: int
) -> DataFrame:
    """Take up to ``max_documents`` texts in ``draw`` order while their total size fits ``budget``."""
    texts = texts.filter(size_col <= budget)
    within_budget = (
        texts.select("draw", *alias_columns(size=size_col))
        .orderBy("draw")
        .limit(max_documents)
        .withColumn("spent", F.sum("size").over(Window.orderBy("draw")))
        .filter(F.col("spent") <= budget)
    )
    return texts.filter(
        F.col("draw") <= F.lit(within_budget.agg(F.max("draw")).first()[0])
    )


def minimize_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Update the parameters in place with Adam, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for parameter, grad, first_moment, second_moment in zip(
            parameters, gradient_fn(), first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-12)
