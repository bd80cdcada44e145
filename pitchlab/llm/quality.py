"""A quality classifier that labels lines with a conditional random field (CRF).

A document's score is the expected fraction of its bytes in good lines: the mean of its lines'
forward-backward marginals, weighted by line length. The features describe a line's
structure rather than its vocabulary, so one model works across many languages.
"""

import math
import string
from array import array
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.llm.crf import ChainCrf, fit_crf
from pitchlab.llm.documents import TEXT_BYTES_SQL
from pitchlab.llm.training import sample_labelled_texts

THRESHOLD = 0.3
# Size limits for the training sample.
MAX_DOCUMENTS = 10_000
MAX_LINES = 100_000
TRAINING_CHAIN_LINES = 32

# Byte classes: lowercase (including non-ASCII), uppercase, digit, whitespace, punctuation or symbol.
_CHAR_CLASSES = {
    "a": string.ascii_lowercase + "".join(map(chr, range(128, 256))),
    "A": string.ascii_uppercase,
    "0": string.digits,
    " ": string.whitespace,
    ".": ".,;:!?'\"()-",
}
_BYTE_TO_CHAR_CLASS = bytes(
    ord(
        next(
            (
                char_class
                for char_class, chars in _CHAR_CLASSES.items()
                if chr(byte) in chars
            ),
            "#",
        )
    )
    for byte in range(256)
)


def line_features(line: bytes, previous_line: bytes) -> tuple[float, ...]:
    """Compute features that separate prose from menus, tables, all caps, markup and repetition."""
    words = line.split()
    char_classes = line.translate(_BYTE_TO_CHAR_CLASS)
    return (
        math.log(len(line)),
        math.log(len(line) / len(words)),
        *(
            math.sqrt(char_classes.count(char_class) / len(line))
            for char_class in b"aA0 .#"
        ),
        char_classes.count(b"##") / len(line),
        char_classes.count(b" A") / len(words),
        len(set(words)) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        char_classes.startswith(b"Aa"),
        line.endswith((b".", b"!", b"?", b'"')),
        line == previous_line,
    )


NUM_FEATURES = len(line_features(b"a", b""))


def _featurize_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and byte lengths of all non-blank lines, and their count per text."""
    features = array("f")
    line_lengths = array("q")
    line_counts = array("q")
    for text in texts:
        lines = [line for line in map(bytes.strip, text.as_py().split(b"\n")) if line]
        for line, previous_line in zip(lines, [b"", *lines], strict=False):
            features.extend(line_features(line, previous_line))
        line_lengths.extend(map(len, lines))
        line_counts.append(len(lines))
    return (
        np.reshape(features, (-1, NUM_FEATURES)),
        np.asarray(line_lengths),
        np.asarray(line_counts),
    )


def _group_by_text(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)), values.astype(np.float32)
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_lines: int = MAX_LINES,
) -> ChainCrf:
    """Train on at most ``max_documents`` complete labelled texts, up to ``max_lines`` in total.

    Each line inherits its document's label. To expose the CRF to label transitions, the
    sampled documents are concatenated and split into sequences, ignoring document boundaries.
    Rows with a null id or label are skipped, and duplicate texts count once. With no training
    examples, every line scores 0.5.

    Args:
        labels: ``doc_id`` and ``label``, which is 1 for good and 0 for bad.
    """

    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        features, _, line_counts = _featurize_lines(texts)
        return _group_by_text(features.ravel(), line_counts * NUM_FEATURES)

    n_lines = F.regexp_count("text", F.lit("\n")) + 1
    sample = (
        sample_labelled_texts(docs, labels, max_documents, n_lines, max_lines)
        .select(
            "draw",
            "label",
            *alias_columns(features=extract_features(F.expr(TEXT_BYTES_SQL))),
        )
        .toArrow()
        .sort_by("draw")
    )
    feature_lists = sample["features"].combine_chunks()
    features = np.asarray(feature_lists.flatten(), np.float64).reshape(-1, NUM_FEATURES)
    line_labels = np.repeat(
        sample["label"].to_numpy(),
        feature_lists.value_lengths().to_numpy() // NUM_FEATURES,
    )
    sequence_lengths = np.bincount(np.arange(len(features)) // TRAINING_CHAIN_LINES)
    return fit_crf(features, line_labels, sequence_lengths)


def _quality_column(crf: ChainCrf) -> Column:
    @F.arrow_udf("struct<score: double, line_scores: array<float>>")
    def score_texts(texts: pa.Array) -> pa.Array:
        features, line_lengths, line_counts = _featurize_lines(texts)
        line_scores = crf.marginals(features, line_counts)
        text_indices = np.repeat(np.arange(len(texts)), line_counts)
        good_bytes, total_bytes = (
            np.bincount(text_indices, weights, len(texts))
            for weights in (line_scores * line_lengths, line_lengths)
        )
        scores = pa.array(good_bytes / np.maximum(total_bytes, 1))
        return pa.StructArray.from_arrays(
            [scores, _group_by_text(line_scores, line_counts)], ["score", "line_scores"]
        )

    return score_texts(F.expr(TEXT_BYTES_SQL))


def quality_scores(docs: DataFrame, crf: ChainCrf) -> DataFrame:
    """Return the ``doc_id``, quality ``score`` and ``line_scores`` of every row.

    Blank lines are skipped, so a null, empty or blank text has no lines and scores 0. Each text
    is scored as one sequence, without truncation. Null ids and duplicate rows are scored as usual,
    other columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", *alias_columns(quality=_quality_column(crf))).select(
        "doc_id", "quality.*"
    )


def drop_low_quality(
    docs: DataFrame, crf: ChainCrf, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, with all their columns."""
    return docs.filter(_quality_column(crf)["score"] >= threshold)
