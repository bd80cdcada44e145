"""A toxicity classifier that feeds averaged subword embeddings into a linear softmax layer.

Each text is a bag of its words' character n-grams (Joulin et al., "Bag of tricks for
efficient text classification", 2016), so an unseen misspelling shares most of its embeddings
with the known word. Every n-gram has an embedding. A few insults in a long text would barely
affect an unweighted average, so n-grams are weighted by salience: the strength of their
association with either the toxic or the clean class.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.llm.documents import TEXT_BYTES_SQL
from pitchlab.llm.training import (
    minimize_with_adam,
    sample_labelled_texts,
    limit_to_budget,
)

THRESHOLD = 0.5
# Size limits for the training sample.
MAX_DOCUMENTS = 20_000
MAX_BYTES = 64 << 20
# Limit on the subset used to train embeddings. The driver needs about ten times this much memory.
MAX_OPTIMIZER_BYTES = 8 << 20

SHORTEST_NGRAM, LONGEST_NGRAM = 3, 6
BUCKET_BITS = 22
CHARACTERS_AT_ONCE = 1 << 18
# An n-gram's salience is its absolute log odds ratio minus this many standard errors (floored
# at zero), plus MIN_SALIENCE.
UNCERTAINTY_FACTOR = 2
MIN_SALIENCE = 0.003
# Every average is smoothed with a zero vector weighted at this multiple of the maximum salience.
# Otherwise, three letters of an insult inside an address would outweigh an entire clean text.
PADDING = 6
DIMENSIONS = 4
TRAINING_STEPS = 60
LEARNING_RATE = 0.3
# The inverse variance of the Gaussian prior on every weight.
L2_PENALTY = 0.03
TEXTS_PER_BATCH = 512

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Symbols used as letter substitutes stay inside words. Other ASCII punctuation delimits words.
_WORD_DELIMITERS = (
    (string.whitespace + string.punctuation).encode().translate(None, b"@$*")
)
_DELIMITERS_TO_SPACES = bytes.maketrans(_WORD_DELIMITERS, b" " * len(_WORD_DELIMITERS))


def subword_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of each word's character n-grams, space-padded at both word ends."""
    padded = (
        f" {text.translate(_DELIMITERS_TO_SPACES).decode(errors='replace').lower()} "
    )
    for offset in range(0, len(padded), CHARACTERS_AT_ONCE):
        chunk = padded[offset : offset + CHARACTERS_AT_ONCE + LONGEST_NGRAM - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        in_word = code_points != ord(" ")
        hashes = (
            code_points[:-1] * _HASH_MULTIPLIER + code_points[1:]
        ) * _HASH_MULTIPLIER
        is_valid = np.ones(len(hashes), bool)
        for length in range(SHORTEST_NGRAM, LONGEST_NGRAM + 1):
            hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
            is_valid = is_valid[:-1] & in_word[length - 2 : -1]
            yield hashes[:CHARACTERS_AT_ONCE][is_valid[:CHARACTERS_AT_ONCE]] >> (
                32 - BUCKET_BITS
            )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class ToxicityModel:
    """The ``embeddings`` and ``salience`` of n-gram ``buckets``, and a clean/toxic output layer.

    Buckets unseen during training have a zero embedding and the minimum salience.
    """

    buckets: np.ndarray
    salience: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: Iterable[bytes]) -> np.ndarray:
        """Predict the probability that each text is toxic, using all of its n-grams."""
        # The output layer is linear, so it can be applied to the embeddings before averaging.
        bucket_scores = np.zeros(1 << BUCKET_BITS, np.float32)
        bucket_scores[self.buckets] = self.salience * (
            self.embeddings @ np.diff(self.weights)[:, 0]
        )
        salience = np.full(1 << BUCKET_BITS, MIN_SALIENCE, np.float32)
        salience[self.buckets] = self.salience
        margins = []
        padding = PADDING * self.salience.max(initial=1)
        for text in texts:
            sums = np.zeros(2)
            for buckets in subword_buckets(text):
                sums += bucket_scores.take(buckets).sum(), salience.take(buckets).sum()
            margins.append(sums[0] / (sums[1] + padding))
        return _softmax(np.outer(margins, (0, 1)) + self.bias)[:, 1]

    def score(self) -> Column:
        """Return a column expression that applies ``probabilities`` to the ``text`` column."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(text.as_py() for text in texts))

        return toxicity(F.expr(TEXT_BYTES_SQL))


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each bucket's clean and toxic document frequencies within a partition."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for batch in batches:
        for text, label in zip(batch["bytes"], batch["label"].to_pylist(), strict=True):
            # With fancy indexing, += increments a repeated bucket only once.
            counts[label][np.concatenate(list(subword_buckets(text.as_py())))] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


def _signed_salience(
    clean: np.ndarray, toxic: np.ndarray, total_clean: int, total_toxic: int
) -> np.ndarray:
    """Compute n-gram salience from document frequencies. Negative values indicate clean text."""
    class_ratio = (total_clean + 1) / (total_toxic + 1)
    clean = clean + class_ratio / 2
    toxic = toxic + 1 / 2
    log_odds = np.log(class_ratio * toxic / clean)
    lower_bound = np.maximum(
        np.abs(log_odds) - UNCERTAINTY_FACTOR * np.sqrt(1 / clean + 1 / toxic), 0
    )
    return np.copysign(lower_bound + MIN_SALIENCE, log_odds).astype(np.float32)


def _compute_bucket_salience(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample's sorted buckets (at most ``2**BUCKET_BITS``) and their signed salience."""
    bucket_counts = (
        sample.select("label", *alias_columns(bytes=TEXT_BYTES_SQL))
        .mapInArrow(_count_buckets, "bucket bigint, clean int, toxic int")
        .groupBy(*alias_columns(bucket="int(bucket)"))
        .agg(*alias_columns(clean="int(sum(clean))", toxic="int(sum(toxic))"))
    )
    buckets, clean, toxic = (
        col.to_numpy() for col in bucket_counts.toArrow().sort_by("bucket")
    )
    class_counts = sample.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    return buckets, _signed_salience(clean, toxic, *class_counts)


class TrainingLoss:
    """L2-regularized cross-entropy loss over a set of labelled texts.

    Each embedding is a ``shared`` vector plus a per-n-gram vector, scaled by a factor that grows
    with the n-gram's signed salience. Each part of an insult therefore contributes, even if the
    other parts were enough to classify the training data.
    """

    def __init__(
        self,
        texts: list[bytes],
        labels: np.ndarray,
        buckets: np.ndarray,
        signed_salience: np.ndarray,
    ):
        self.truth = np.eye(2)[labels]
        salience = np.abs(signed_salience)
        self.units = np.copysign(
            np.sqrt(salience / salience.max(initial=1)), signed_salience
        )[:, None]
        self._blocks = []
        padding = PADDING * salience.max(initial=1)
        row_index = np.zeros(1 << BUCKET_BITS, np.int32)
        row_index[buckets] = np.arange(len(buckets))
        for batch in batched(texts, TEXTS_PER_BATCH):
            bags = [
                np.unique_counts(row_index[np.hstack([*subword_buckets(t)])])
                for t in batch
            ]
            weighted = (salience[rows] * counts for rows, counts in bags)
            pool_weights = np.hstack(
                [bag / (bag.sum() + padding) for bag in weighted], dtype=np.float32
            )
            bag_sizes = np.array([len(rows) for rows, _ in bags])
            self._blocks.append(
                (np.hstack([rows for rows, _ in bags]), pool_weights, bag_sizes)
            )

    def gradients(
        self,
        shared: np.ndarray,
        vectors: np.ndarray,
        weights: np.ndarray,
        bias: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the loss gradient for each parameter. Only the margin between logits matters."""
        margin_weights = np.diff(weights)[:, 0]
        class_signs = np.array([-1, 1])
        scores = self.units[:, 0] * (vectors @ margin_weights + shared @ margin_weights)
        bucket_grads, errors = np.zeros(len(vectors)), []
        for rows, pool_weights, bag_sizes in self._blocks:
            prefix_sums = np.append(
                0, np.cumsum(scores.take(rows) * pool_weights, dtype=np.float64)
            )
            margins = np.diff(prefix_sums[np.cumsum(bag_sizes)], prepend=0)
            targets = self.truth[len(errors) : len(errors) + len(bag_sizes)]
            error = (_softmax(np.outer(margins, (0, 1)) + bias) - targets)[:, 1]
            bucket_grads += np.bincount(
                rows, np.repeat(error, bag_sizes) * pool_weights, len(bucket_grads)
            )
            errors.extend(error)
        bucket_grads = (bucket_grads * self.units[:, 0]).astype(vectors.dtype)
        return (
            bucket_grads.sum() * margin_weights + L2_PENALTY * shared,
            np.outer(bucket_grads, margin_weights) + L2_PENALTY * vectors,
            np.outer(bucket_grads @ vectors + bucket_grads.sum() * shared, class_signs)
            + L2_PENALTY * weights,
            sum(errors) * class_signs,
        )


def _train(
    texts: list[bytes],
    labels: np.ndarray,
    buckets: np.ndarray,
    signed_salience: np.ndarray,
) -> ToxicityModel:
    """Jointly fit the embeddings and the softmax layer."""
    loss = TrainingLoss(texts, labels, buckets, signed_salience)
    shared = np.zeros(DIMENSIONS, np.float32)
    vectors = np.zeros((len(buckets), DIMENSIONS), np.float32)
    weights = (
        np.random.default_rng(0).normal(0, 0.3, (DIMENSIONS, 2)).astype(np.float32)
    )
    bias = np.log(loss.truth.sum(axis=0) + (2, 1))
    parameters = shared, vectors, weights, bias
    minimize_with_adam(
        parameters, lambda: loss.gradients(*parameters), TRAINING_STEPS, LEARNING_RATE
    )
    return ToxicityModel(
        buckets, np.abs(signed_salience), loss.units * (shared + vectors), weights, bias
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
    max_optimizer_bytes: int = MAX_OPTIMIZER_BYTES,
) -> ToxicityModel:
    """Train on up to ``max_documents`` untruncated labelled texts totalling at most ``max_bytes``.

    Salience is estimated from the full sample, and embeddings are trained on its first
    ``max_optimizer_bytes``. Rows with a null id or label are dropped, and texts are deduplicated.
    If the sample is empty or has no toxic examples, the model classifies every text as clean.

    Args:
        labels: ``doc_id`` and ``label``, which is 1 for toxic and 0 for clean.
    """
    size_col = F.octet_length("text")
    sample = sample_labelled_texts(docs, labels, max_documents, size_col, max_bytes)
    subset = limit_to_budget(sample, max_documents, size_col, max_optimizer_bytes)
    rows = (
        subset.select("draw", "label", *alias_columns(bytes=TEXT_BYTES_SQL))
        .toArrow()
        .sort_by("draw")
    )
    return _train(
        rows["bytes"].to_pylist(),
        rows["label"].to_numpy(),
        *_compute_bucket_salience(sample),
    )


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the ``doc_id`` and toxicity ``score`` of every row.

    Null or empty text maps to the zero vector and so scores as clean. Long texts are not
    truncated. Null ids and duplicate rows are scored normally, extra columns are ignored,
    and empty input returns no rows.
    """
    return docs.select("doc_id", *alias_columns(score=model.score()))


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns."""
    return docs.filter(model.score() < threshold)
