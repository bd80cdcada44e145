"""Exact deduplication with salted aggregation to handle skew.

Duplicates are aggregated in three stages: per input partition, per digest and salt, and
across a digest's salts. A text with billions of copies therefore shuffles one row per input
partition and reaches its final task as one row per salt. Only the largest groups are salted;
the rest are fully aggregated after one shuffle and drop their text before the next.
Rows merge only if their full content is equal, so a hash collision never merges distinct texts.
A text with a unique digest needs no comparison and is normally never shuffled.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.functions import evaluate_once, alias_columns
from pitchlab.llm.documents import (
    TEXT_SQL,
    doc_key,
    select_retained_documents,
    flag_candidates,
)
from pitchlab.plans.scratch import materialize, materialize_bulk
from pitchlab.plans.skew import lookup_join

WHITESPACE = " \t\n\v\f\r"
NUM_SALTS = 64
# Maximum number of salted groups. Bounds the broadcast size and any unsalted group's share of rows.
SALTED_GROUPS = 10_000


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of a text as 32 bytes."""
    return F.unhex(F.sha2(content, 256))


def _build_candidates(
    docs: DataFrame, ignored_chars: str, digest: Callable[[Column], Column]
) -> DataFrame:
    """Return each row's normalized ``content``, ``digest`` and sort key ``claim`` (lowest is kept)."""
    content = reduce(F.replace, map(F.lit, ignored_chars), F.expr(TEXT_SQL))
    sort_key = F.struct(
        *alias_columns(shortness=f"-char_length({TEXT_SQL})"), doc_key()
    )
    normalized = docs.select(
        *alias_columns(claim=sort_key, content=evaluate_once(content))
    )
    return normalized.withColumn("digest", digest(F.col("content")))


def _count_duplicate_digests(members: DataFrame) -> DataFrame:
    """Return the row ``count`` of each digest that occurs more than once."""
    return members.groupBy("digest").count().filter("count > 1")


def _aggregate_salted(
    candidates: DataFrame, repeated: DataFrame, salts: int
) -> DataFrame:
    """Compute the minimum ``claim`` and number of ``copies`` per digest, salt and content."""
    hot_keys = repeated.orderBy(F.desc("count"), "digest").limit(SALTED_GROUPS)
    # Salt by partition id so that the map-side partial aggregate deduplicates each partition.
    salt = F.when(F.isnotnull("count"), F.spark_partition_id() % salts)
    return (
        candidates.join(F.broadcast(hot_keys), "digest", "left")
        .withColumn("salt", salt)
        .groupBy("digest", "salt", "content")
        .agg(*alias_columns(claim="min(claim)", copies="count(*)"))
    )


def _select_canonical_documents(
    partial_aggregates: DataFrame, *content: Column | str
) -> DataFrame:
    """Return the canonical document key (``winner``) and ``group_size`` per distinct content."""
    return partial_aggregates.groupBy("digest", *content).agg(
        *alias_columns(winner="min(claim).doc_key", group_size="sum(copies)")
    )


def find_exact_duplicates(
    docs: DataFrame,
    ignored_chars: str = WHITESPACE,
    salts: int = NUM_SALTS,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Find texts that are identical after removing ``ignored_chars``.

    Each group keeps the text with the most code points, breaking ties by smallest id with
    nulls last. Null, empty and blank texts form one group. Duplicate rows each count towards
    ``group_size`` and get the same result. Texts are compared in full regardless of length,
    other columns are ignored, and empty input produces empty output.

    Returns:
        Per row: ``doc_key``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.
    """
    candidates = _build_candidates(docs, ignored_chars, digest)
    members = materialize(candidates.drop("content"))
    # Unsalted groups are already fully aggregated, so ``claim`` replaces their content as the key.
    grouping_keys = alias_columns(
        content="if(salt IS NULL, NULL, content)", alone="if(salt IS NULL, claim, NULL)"
    )
    duplicate_digests = materialize(_count_duplicate_digests(members))
    possible_duplicates = flag_candidates(
        candidates, duplicate_digests, "digest"
    ).filter("suspect")
    aggregated = _select_canonical_documents(
        _aggregate_salted(possible_duplicates, duplicate_digests, salts), *grouping_keys
    ).drop("content", "alone")
    singletons = flag_candidates(members, duplicate_digests, "digest").filter(
        "NOT suspect"
    )
    groups = materialize_bulk(
        aggregated.union(singletons.selectExpr("digest", "claim.doc_key", "1"))
    )
    collisions = materialize(_count_duplicate_digests(groups).drop("count"))
    # A collision-free digest identifies its content, so results can be joined back without the text.
    if collisions.isEmpty():
        results = lookup_join(members, groups, ["digest"])
    else:
        collision_free_groups = materialize(
            lookup_join(groups, collisions, ["digest"], "left_anti")
        )
        colliding = materialize(
            lookup_join(candidates, collisions, ["digest"], "left_semi")
        )
        colliding_groups = _select_canonical_documents(
            _aggregate_salted(colliding, _count_duplicate_digests(colliding), salts),
            "content",
        )
        by_content = lookup_join(
            colliding, colliding_groups, ["digest", "content"]
        ).drop("content")
        results = lookup_join(
            members, collision_free_groups, ["digest"], "inner"
        ).unionByName(by_content)
    return results.selectExpr(
        "claim.doc_key",
        "claim.doc_key.doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "claim.doc_key = winner AS kept",
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, ignored_chars: str = WHITESPACE
) -> DataFrame:
    """Keep the canonical row of each ``find_exact_duplicates`` group, with all its columns."""
    return select_retained_documents(docs, find_exact_duplicates(docs, ignored_chars))
