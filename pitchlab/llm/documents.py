"""Shared helpers for reading document tables and applying keep/drop decisions to them.

A document table has an integer ``doc_id`` and a ``text``. A null text is treated as empty.
Ids may be null or duplicated, so a document is identified by its id together with its text;
rows that share both are duplicates of one document. Extra columns are never referenced by
name, so they cannot collide with any column that an operator creates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.plans.groups import first_per_key
from pitchlab.plans.scratch import materialize_bulk
from pitchlab.plans.sizes import fits_broadcast
from pitchlab.plans.skew import lookup_join

TEXT_SQL = "coalesce(text, '')"
TEXT_BYTES_SQL = f"cast({TEXT_SQL} AS binary)"
# The ``exclude_keys`` Bloom filter: its maximum size in 64-bit words, and its useful key capacity.
FILTER_WORDS = 1 << 22
MAX_BLOOM_FILTER_KEYS = 16 * FILTER_WORDS


def doc_key() -> Column:
    """Build the ``doc_key`` that identifies a document. It sorts by id, with null ids last."""
    fields = alias_columns(
        unnumbered="doc_id IS NULL",
        doc_id="bigint(doc_id)",
        text_hash=f"xxhash64({TEXT_SQL})",
    )
    return F.struct(*fields).alias("doc_key")


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_key``, with all its columns packed into the struct ``row``."""
    return docs.select(doc_key(), F.struct("*").alias("row"))


def flag_candidates(df: DataFrame, keys: DataFrame, key: str = "doc_key") -> DataFrame:
    """Flag rows matching ``keys`` as ``suspect`` without a shuffle, allowing false positives."""
    word_index = F.expr(f"pmod(xxhash64({key}), {FILTER_WORDS})").alias("word")
    mask = " | ".join(
        f"shiftleft(1L, shiftright(hash({key}), {shift}))" for shift in (0, 6, 12)
    )
    bloom_filter = keys.groupBy(word_index).agg(*alias_columns(bits=f"bit_or({mask})"))
    return (
        df.select("*", word_index)
        .join(F.broadcast(bloom_filter), "word", "left")
        .select(*df.columns, *alias_columns(suspect=f"(({mask}) & ~bits) <=> 0"))
    )


def exclude_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` to a materialized key table on ``doc_key``, leaving rows unchanged.

    If there are too many keys to broadcast, a Bloom filter avoids shuffling most texts.
    """
    packed = pack_rows(docs)
    keys = keys.select("doc_key")
    if fits_broadcast(keys) or keys.count() > MAX_BLOOM_FILTER_KEYS:
        return lookup_join(packed, keys, ["doc_key"], "left_anti").select("row.*")
    flagged = flag_candidates(packed, keys)
    false_positives = lookup_join(
        flagged.filter("suspect"), keys, ["doc_key"], "left_anti", costly=True
    )
    return flagged.filter("NOT suspect").unionByName(false_positives).select("row.*")


def select_retained_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one unchanged row for each document marked ``kept``.

    Among duplicates, keep the row that sorts first when cast to a string.

    Args:
        decisions: The ``doc_key`` and ``kept`` flag for every row of ``docs``.
    """
    dropped_or_duplicated = materialize_bulk(
        decisions.groupBy("doc_key", "kept").count().filter("NOT kept OR count > 1")
    )
    unique_docs = exclude_keys(docs, dropped_or_duplicated)
    duplicate_keys = dropped_or_duplicated.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicates = lookup_join(pack_rows(docs), duplicate_keys, ["doc_key"], "left_semi")
    deduplicated = first_per_key(duplicates, ["doc_key"], [F.col("row").cast("string")])
    return unique_docs.union(deduplicated.select("row.*"))
