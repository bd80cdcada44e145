"""Fuzzy name matching among registered players, and between requested and registered names."""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.operators.registers import with_player_name
from pitchlab.plans.groups import with_group_totals
from pitchlab.plans.scratch import materialize
from pitchlab.plans.sizes import fits_broadcast
from pitchlab.plans.skew import lookup_join

# Maximum number of trailing characters that a truncated name may be missing.
MAX_TRUNCATED_CHARS = 3


def _normalize_name(name_col: str) -> Column:
    """Normalize a name to lower-case Unicode NFC, trimming and collapsing spaces."""

    @F.pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return F.trim(F.regexp_replace(F.lower(normalize_nfc(name_col)), " +", " "))


def _spellings(players: DataFrame) -> DataFrame:
    """Return each distinct registered name with the player it resolves to and its normalized form."""
    return materialize(
        players.where("name IS NOT NULL")
        .groupBy("name")
        .agg(*alias_columns(resolves_to="min(player_id)", namesakes="count(*)"))
        .withColumn("folded", _normalize_name("name"))
    )


def find_ambiguous_names(players: DataFrame) -> DataFrame:
    """Find players whose names are equal after normalizing case, spaces and Unicode form.

    ``resolves_to`` is the player returned by an exact-match request for the name.
    """
    ambiguous_names = with_group_totals(
        _spellings(players),
        ["folded"],
        group_id="min(resolves_to)",
        group_size="sum(namesakes)",
    ).where("group_size > 1")
    named_players = players.where("name IS NOT NULL").select("player_id", "name")
    return lookup_join(
        named_players, materialize(ambiguous_names), ["name"], "inner"
    ).selectExpr(
        "player_id",
        "name",
        "group_id",
        "group_size",
        "resolves_to",
        "resolves_to = player_id AS reachable",
    )


def _build_blocking_keys(names: DataFrame, max_truncated_chars: int) -> DataFrame:
    """Build hashed blocking keys from ``id`` and ``folded``, shared by names ``slips`` edits apart.

    Each name is split at every position, with keys for an exact match, a one-character wildcard,
    an adjacent transposition and a truncation. Prefixes and suffixes are hashed cumulatively,
    so the work is linear in the name's length.
    """
    prefix_window = (
        Window.partitionBy("id")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    suffix_window = Window.partitionBy("id").orderBy(F.desc("place"))
    splits = (
        names.repartition("id")
        .selectExpr(
            "id",
            "length(folded) AS size",
            "array_append(split(folded, ''), '') letters",
        )
        .selectExpr(
            "id", "size", "posexplode(slice(letters, 1, size + 1)) AS (place, letter)"
        )
        .withColumn(
            "head", F.expr("bit_xor(xxhash64(place, letter))").over(prefix_window)
        )
        .withColumn(
            "tail",
            F.expr("bit_xor(xxhash64(size - place, letter))").over(suffix_window),
        )
        .fillna({"head": 0})
    )
    sorted_bigram = F.sort_array(F.array("letter", F.lag("letter").over(suffix_window)))
    key_columns = alias_columns(
        none_open="xxhash64(head, tail)",
        one_open=F.xxhash64("head", F.lag("tail").over(suffix_window)),
        order_open=F.xxhash64(
            "head", sorted_bigram, F.lag("tail", 2).over(suffix_window)
        ),
        end_open=f"if(size - place <= {max_truncated_chars}, head, NULL)",
    )
    unpivot_sql = (
        "stack(4, 1, none_open, 1, one_open, 1, order_open, size - place, end_open)"
    )
    return (
        splits.select("*", *key_columns)
        .selectExpr("id", f"{unpivot_sql} AS (slips, pattern)")
        .dropna()
    )


def suggest_names(requests: DataFrame, players: DataFrame) -> DataFrame:
    """Suggest the closest registered player for each requested name without an exact match.

    Matching normalizes case, spaces and Unicode form, and allows one edit: a deletion,
    substitution, insertion or adjacent transposition. A name may instead be truncated, at one
    edit per missing character. Names are joined on hashed blocking keys, each reduced to one
    player, which avoids pairwise comparisons.

    Args:
        requests: The result of ``read_requests``.
    """
    names_sql = """CASE kind
        WHEN 'win' THEN array_distinct(concat(squad1.value, squad2.value))
        WHEN 'profile' THEN array(name) END"""
    spellings = _spellings(players)
    unmatched = materialize(
        requests.selectExpr(f"explode({names_sql}) AS name")
        .dropna()
        .groupBy("name")
        .agg(*alias_columns(requests="count(*)"))
        .join(spellings, "name", "left_anti")
        .withColumn("folded", _normalize_name("name"))
    )
    hashed_names = unmatched.withColumn("id", F.xxhash64("folded"))
    request_keys = materialize(
        _build_blocking_keys(hashed_names.select("id", "folded").distinct(), 0).drop(
            "slips"
        )
    )
    player_keys = _build_blocking_keys(
        spellings.selectExpr("resolves_to AS id", "folded"), MAX_TRUNCATED_CHARS
    )
    if fits_broadcast(request_keys):
        player_keys = player_keys.join(
            F.broadcast(request_keys), "pattern", "left_semi"
        )
    best_per_key = player_keys.groupBy("pattern").agg(
        *alias_columns(best="min(struct(slips, id AS player_id))")
    )
    closest = (
        request_keys.join(best_per_key.hint("merge"), "pattern")
        .groupBy("id")
        .agg(*alias_columns(best="min(best)"))
    )
    suggestions = lookup_join(
        hashed_names, materialize(closest.select("id", "best.*")), ["id"]
    )
    return with_player_name(suggestions, players, "suggestion").select(
        "name", "requests", "player_id", "suggestion", "slips"
    )
