"""PCA whitening of embeddings: centre, project onto principal axes and scale to unit variance.

The covariance matrix is aggregated on the executors, and only that matrix is collected to the
driver, which computes its eigenvectors by mixed-precision refinement. Applying the model needs
no shuffle.

An embedding table has a ``vec_id`` column and a numeric array column ``embedding``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.llm.eigen import EPSILON, eigenpairs
from pitchlab.plans.scratch import materialize_bulk, release

# Caps the covariance matrix at 128 MB, since every task and the driver hold it in memory.
MAX_DIMENSIONS = 4096


def is_valid_embedding() -> Column:
    """Check that ``embedding`` is non-empty and contains only finite, non-null values."""
    is_invalid = "x -> x IS NULL OR abs(double(x)) >= double('infinity')"
    return F.expr(
        f"coalesce(size(embedding) > 0 AND NOT exists(embedding, {is_invalid}), false)"
    )


def _as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), dimensions)


def _count_and_sum_vectors(vectors: DataFrame) -> tuple[int, list]:
    """Count and sum, element-wise, the vectors of the most common length (longest on ties)."""
    element_type = vectors.schema["embedding"].dataType.elementType.simpleString()
    sum_type = "decimal(38)" if element_type.endswith("int") else "double"
    sums = (
        vectors.selectExpr("size(embedding) AS dimensions", "posexplode(embedding)")
        .groupBy("dimensions", "pos")
        .agg(*alias_columns(n="count(*)", total=f"sum(cast(col AS {sum_type}))"))
        .orderBy(F.desc("n"), F.desc("dimensions"), "pos")
        .take(MAX_DIMENSIONS)
    )
    if not sums:
        return 0, []
    if sums[0]["dimensions"] > MAX_DIMENSIONS:
        raise ValueError(f"vectors may have at most {MAX_DIMENSIONS} dimensions")
    return sums[0]["n"], [row["total"] for row in sums[: sums[0]["dimensions"]]]


def _covariance(vectors: DataFrame, mean: np.ndarray, count: int) -> np.ndarray:
    """Compute the covariance matrix. Each task emits a partial scatter matrix, row by row."""
    dimensions = len(mean)

    def compute_scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            centred = _as_matrix(batch[0], dimensions) - mean
            total += centred.T @ centred
        yield pa.record_batch({"axis": np.arange(dimensions), "products": list(total)})

    def sum_rows(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            _as_matrix(batch["products"], dimensions).sum(axis=0) for batch in batches
        )
        yield pa.record_batch({"axis": [key[0].as_py()], "products": [total]})

    schema = "axis bigint, products array<double>"
    rows = (
        vectors.mapInArrow(compute_scatter, schema)
        .groupBy("axis")
        .applyInArrow(sum_rows, schema)
    )
    return (
        _as_matrix(
            rows.toArrow().sort_by("axis")["products"].combine_chunks(), dimensions
        )
        / count
    )


def _project_embedding(mean: np.ndarray, transform: np.ndarray) -> Column:
    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        values = (_as_matrix(vectors, len(mean)) - mean) @ transform
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * transform.shape[1]
        return pa.ListArray.from_arrays(offsets, values.ravel())

    return project("embedding")


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening model.

    Attributes:
        count: Number of distinct training vectors.
        sums: Per-dimension sums of the training vectors, exact for integers.
        axes: Principal components, as unit column vectors in descending order of variance.
        variances: Variance explained by each component.
        total_variance: Variance summed over all dimensions.
        identity_error: Maximum absolute difference between the empirical covariance of the
            whitened vectors and the identity matrix.
    """

    count: int
    sums: list
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0


def fit_whitening(
    embeddings: DataFrame, n_components: int | None = None
) -> WhiteningModel:
    """Fit the top ``n_components`` principal components (default: all) on deduplicated vectors.

    Vectors are excluded if they are null or empty, contain a null or non-finite value, or differ
    from the most common length. Ids and other columns are ignored. Zero-variance axes are
    dropped, so fewer than two vectors yield no components. Axes of equal variance get an
    arbitrary orthonormal basis.
    """
    distinct = materialize_bulk(
        embeddings.select("embedding").filter(is_valid_embedding()).distinct()
    )
    count, sums = _count_and_sum_vectors(distinct)
    mean = np.array([float(total / count) for total in sums])
    if count < 2:
        return WhiteningModel(count, sums, mean, np.zeros((len(sums), 0)), np.zeros(0))
    training = distinct.filter(F.size("embedding") == len(sums))
    covariance = _covariance(training, mean, count)
    eigvals, eigvecs = eigenpairs(covariance)
    top_indices = np.flatnonzero(eigvals > len(eigvals) * EPSILON * eigvals[0])[
        :n_components
    ]
    axes = eigvecs[:, top_indices]
    variances = eigvals[top_indices]
    whitened = training.select(_project_embedding(mean, axes / np.sqrt(variances)))
    whitened_cov = (
        _covariance(whitened, np.zeros(len(top_indices)), count)
        if len(top_indices)
        else 0
    )
    error = np.abs(whitened_cov - np.eye(len(top_indices))).max(initial=0)
    release(distinct)
    return WhiteningModel(
        count, sums, mean, axes, variances, float(covariance.trace()), float(error)
    )


def whiten(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and a ``whitened`` array with one value per component.

    Invalid vectors are dropped as in ``fit_whitening``. Null ids and duplicate rows are kept,
    other columns are ignored, and empty input gives an empty result.
    """
    valid_embeddings = embeddings.select("vec_id", "embedding").filter(
        is_valid_embedding() & (F.size("embedding") == len(model.mean))
    )
    transform = model.axes / np.sqrt(model.variances)
    return valid_embeddings.withColumn(
        "whitened", _project_embedding(model.mean, transform)
    )
