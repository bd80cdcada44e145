"""Token count statistics from an exact histogram of document lengths.

The corpus is tokenized once and aggregated to one row per length. Suffix sums over those rows
give totals, quantiles and truncation statistics for any context limit without a rescan.
Distinct lengths sum to at most the total, so T tokens produce at most sqrt(2 T) + 1 rows.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.llm.documents import TEXT_BYTES_SQL
from pitchlab.llm.tokenizer import Tokenizer
from pitchlab.plans.scratch import materialize

# Maximum number of per-word token counts cached by each task.
WORD_CACHE_SIZE = 1 << 18
# Suffix sums are computed within bands of this many lengths, then across the band totals.
BAND_LENGTHS = 4096


def token_counts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for every row. Null or empty text has zero tokens."""

    @F.arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split = tokenizer.splitter()
        encode = tokenizer.word_encoder()
        token_count = lru_cache(WORD_CACHE_SIZE)(lambda word: len(encode(word)))
        for texts in batches:
            yield pa.array(
                (sum(map(token_count, split(text.as_py()))) for text in texts),
                pa.int64(),
            )

    return docs.select(
        "doc_id", *alias_columns(n_tokens=count_tokens(F.expr(TEXT_BYTES_SQL)))
    )


def length_histogram(counts: DataFrame) -> DataFrame:
    """Build a histogram with one row per distinct ``n_tokens``, including cumulative statistics.

    Every row of ``counts`` is treated as one document, regardless of its id or duplicates.
    Empty texts produce a row for length 0, lengths are not capped, extra columns are ignored,
    and empty input returns no rows.

    Returns:
        ``n_tokens`` and ``n_docs``; ``docs_at_least`` and ``tokens_at_least``, summed over this
        and all greater lengths; ``total_docs`` and ``total_tokens``; ``share_at_most``, the
        fraction of documents of at most this length; ``truncated_tokens``, the tokens left if
        every document is truncated to this length; and ``limits_from``, the lowest context
        limit that truncates no shorter document. Down to ``limits_from``, each one-token
        decrease in the limit drops ``docs_at_least`` tokens.
    """
    length_counts = materialize(
        counts.groupBy("n_tokens")
        .agg(*alias_columns(n_docs="count(*)"))
        .selectExpr(
            "*", "n_tokens * n_docs AS tokens", f"n_tokens div {BAND_LENGTHS} AS band"
        )
    )
    bands_desc = Window.orderBy(F.desc("band"))
    higher_bands = bands_desc.rowsBetween(Window.unboundedPreceding, -1)
    all_bands = bands_desc.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_totals = (
        length_counts.groupBy("band")
        .agg(
            *alias_columns(
                docs="sum(n_docs)", tokens="sum(tokens)", longest="max(n_tokens)"
            )
        )
        .select(
            "band",
            *alias_columns(
                docs_above=F.sum("docs").over(higher_bands),
                tokens_above=F.sum("tokens").over(higher_bands),
                longest_below=F.lead("longest").over(bands_desc),
                total_docs=F.sum("docs").over(all_bands),
                total_tokens=F.sum("tokens").over(all_bands),
            ),
        )
        .fillna({"docs_above": 0, "tokens_above": 0, "longest_below": -1})
    )
    within_band = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    cumulative_columns = alias_columns(
        docs_at_least=F.sum("n_docs").over(within_band) + F.col("docs_above"),
        tokens_at_least=F.sum("tokens").over(within_band) + F.col("tokens_above"),
        limits_from=F.coalesce(F.lead("n_tokens").over(within_band), "longest_below")
        + 1,
    )
    return (
        length_counts.join(band_totals, "band")
        .select("*", *cumulative_columns)
        .selectExpr(
            "n_tokens",
            "n_docs",
            "docs_at_least",
            "tokens_at_least",
            "total_docs",
            "total_tokens",
            "(total_docs - docs_at_least + n_docs) / total_docs AS share_at_most",
            "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
            "limits_from",
        )
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``kept_tokens``, ``lost_tokens`` and ``truncated_docs`` per ``context_limit``.

    Returns no rows for an empty histogram.
    """
    return (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<bigint>"))
        )
        .filter("context_limit >= limits_from")
        .filter("context_limit <= n_tokens OR docs_at_least = n_docs")
        .selectExpr(
            "context_limit",
            "tokens_at_least - least(context_limit, n_tokens) * docs_at_least AS lost_tokens",
            "total_tokens - lost_tokens AS kept_tokens",
            "docs_at_least - if(context_limit < n_tokens, 0, n_docs) AS truncated_docs",
        )
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Compute exact quantiles of document length.

    For each ``share``, returns the smallest ``n_tokens`` that at least that fraction of
    documents does not exceed. Returns no rows for an empty histogram.
    """
    exact_probabilities = F.lit([str(p) for p in probabilities]).cast(
        "array<decimal(13, 12)>"
    )
    return (
        histogram.withColumn("share", F.explode(exact_probabilities))
        .withColumn("place", F.expr("greatest(ceil(share * total_docs), 1)"))
        .filter("place - (total_docs - docs_at_least) BETWEEN 1 AND n_docs")
        .selectExpr("double(share) AS share", "n_tokens")
    )
