"""Chemistry: how the ratings of two players move together in the matches they share."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.functions.scores import is_same_direction, chemistry_delta
from pitchlab.plans.groups import explode_member_pairs
from pitchlab.plans.scratch import materialize
from pitchlab.plans.sizes import get_shuffle_partitions
from pitchlab.plans.skew import lookup_join, compute_skew_stats
from pitchlab.rules import CLASSIC, START_CHEMISTRY, Rules

PAIR_KEY = ["player_a", "player_b"]
# Profile columns that describe a player's team sheet entry.
TEAM_SHEET_COLUMNS = (
    "competition_id",
    "match_id",
    "sheet_size",
    "team_id",
    "player_id",
)

# A typical team sheet lists about 36 players, so it fits in a single tile.
PLAYERS_PER_TILE = 64


def build_player_pairs(
    profiles: DataFrame, carry: Sequence[str], distinct: bool, shares: int | None = None
) -> DataFrame:
    """Generate all pairs of rated players in each match, as structs ``a`` and ``b``.

    Pairs are formed within a match, so the output grows linearly with the number of matches.
    Oversized team sheets are split into tiles, and each pair of tiles is processed separately.

    Args:
        carry: Extra columns to include in both structs, alongside the player and team.
        distinct: Whether to exclude self-pairs.
        shares: Number of partitions. If set, also adds ``lot``, a salted partition key that
            co-locates a subset of a competition's matches.
    """
    num_tiles_sql = f"int(ceil(sheet_size / {PLAYERS_PER_TILE}))"
    keys = ["competition_id", "match_id", "low_tile", "high_tile"]
    member = F.struct("player_id", "team_id", "tile", *carry)
    tiled = profiles.selectExpr(
        "*",
        f"pmod(hash(player_id), {num_tiles_sql}) AS tile",
        f"explode(sequence(0, {num_tiles_sql} - 1)) AS other",
    ).select(
        "*",
        *alias_columns(
            low_tile="least(tile, other)", high_tile="greatest(tile, other)"
        ),
    )
    # Both partitioning schemes co-locate a competition's matches, so its pairs are pre-aggregated
    # before the next shuffle. The partition count is fixed because few rows explode into many pairs.
    if shares:
        salt = F.pmod(
            F.hash("match_id"),
            compute_skew_stats(profiles, ["competition_id"]).parts(shares),
        )
        tiled = tiled.withColumn(
            "lot", F.xxhash64("competition_id", "low_tile", "high_tile", salt)
        )
        partitioned = tiled.repartition(shares, "lot")
        salt_cols = ["lot"]
    else:
        partitioned = tiled.repartitionByRange(
            get_shuffle_partitions(profiles.sparkSession), *keys
        )
        salt_cols = []
    groups = partitioned.groupBy(*salt_cols, *keys).agg(
        *alias_columns(members=F.sort_array(F.collect_list(member)))
    )
    return (
        explode_member_pairs(groups, distinct)
        .filter("low_tile = high_tile OR a.tile <> b.tile")
        .selectExpr(
            *salt_cols,
            "match_id",
            "a.player_id AS player_a",
            "b.player_id AS player_b",
            "a.team_id <=> b.team_id AS same_team",
            "a",
            "b",
        )
    )


def _aggregate_pairs(pairs: DataFrame, shares: int | None, **sums: str) -> DataFrame:
    """Sum ``build_player_pairs`` rows per pair in one shuffle, on ``player_a`` if ``shares`` is set."""
    if shares:
        pairs = (
            pairs.groupBy("lot", *PAIR_KEY)
            .agg(*alias_columns(**sums))
            .repartition(shares, "player_a")
        )
        sums = {name: f"sum({name})" for name in sums}
    return pairs.groupBy(*PAIR_KEY).agg(*alias_columns(**sums))


def chemistry_deltas(
    profiles: DataFrame,
    rules: Rules = CLASSIC,
    among: DataFrame | None = None,
    carry: Sequence[str] = (),
    shares: int | None = None,
) -> DataFrame:
    """Return ``build_player_pairs`` rows with the chemistry ``delta`` and an ``agree`` flag.

    ``agree`` indicates whether both ratings changed in the same direction.

    Args:
        among: Rows of ``player_id`` and ``circle`` (a group id), used when only pairs within a
            group are needed. Each player's groups are hashed into a 64-bit mask, which filters
            out most other pairs before any shuffle. A pair keeps either all its rows or none.
        carry: Extra columns to include in the structs ``a`` and ``b``.
        shares: Number of partitions; see ``build_player_pairs``.
    """
    if among is None:
        pairs = build_player_pairs(
            profiles, ["change", *carry], rules.distinct_pairs, shares
        )
    else:
        mask_sql = "bit_or(shiftleft(1L, pmod(hash(circle), 64)))"
        masks = among.groupBy("player_id").agg(*alias_columns(circles=mask_sql))
        candidates = lookup_join(
            profiles.select(*TEAM_SHEET_COLUMNS, "change", *carry),
            masks,
            ["player_id"],
            "inner",
        )
        pairs = build_player_pairs(
            candidates, ["change", "circles", *carry], rules.distinct_pairs, shares
        )
        pairs = pairs.filter("(a.circles & b.circles) <> 0")
    return pairs.withColumns(
        {
            "agree": is_same_direction("a.change", "b.change"),
            "delta": chemistry_delta("same_team", "a.change", "b.change"),
        }
    )


def pair_chemistry(
    profiles: DataFrame,
    rules: Rules = CLASSIC,
    among: DataFrame | None = None,
    shares: int | None = None,
) -> DataFrame:
    """Compute the chemistry of every pair that has shared a match, with ``player_a <= player_b``.

    Args:
        among: Player groups used to prefilter pairs; see ``chemistry_deltas``.
        shares: Number of output partitions, keyed on ``player_a``. Assumes no player is a hot key.
    """
    return _aggregate_pairs(
        chemistry_deltas(profiles, rules, among, shares=shares),
        shares,
        matches_together="count_if(same_team)",
        matches_against="count_if(NOT same_team)",
        chemistry="sum(delta)",
    ).withColumn("chemistry", START_CHEMISTRY + F.col("chemistry"))


def team_pairing_groups(df: DataFrame) -> DataFrame:
    """Build an ``among`` argument that groups players by ``team_id``."""
    return df.selectExpr("player_id", "team_id AS circle")


def team_mate_chemistry(profiles: DataFrame, rules: Rules = CLASSIC) -> DataFrame:
    """Return ``pair_chemistry`` for distinct players who have been team-mates at least once."""
    pairs = pair_chemistry(profiles, rules, team_pairing_groups(profiles))
    return pairs.filter("player_a <> player_b AND matches_together > 0")


def chemistry_corrections(
    before: DataFrame, after: DataFrame, rules: Rules, shares: int | None = None
) -> DataFrame:
    """Compute the change in each pair's match counts and chemistry caused by revised matches.

    Deltas from updated or deleted ratings are retracted, so a match counts once per pair.

    Args:
        before: All profiles for the affected matches before the revision.
        after: All profiles for the affected matches after the revision.
        shares: Number of output partitions; see ``pair_chemistry``.
    """
    changes = (
        before.selectExpr(*TEAM_SHEET_COLUMNS, "change AS old")
        .unionByName(
            after.selectExpr(*TEAM_SHEET_COLUMNS, "change AS new"),
            allowMissingColumns=True,
        )
        .groupBy(*TEAM_SHEET_COLUMNS)
        .agg(*alias_columns(old="max(old)", new="max(new)"))
    )
    if shares:
        # These rows are also counted to size the salt buckets; materialize to avoid recomputation.
        changes = materialize(changes)
    count_delta_sql = "int(new_delta IS NOT NULL) - int(old_delta IS NOT NULL)"
    revised_pairs = (
        build_player_pairs(changes, ["old", "new"], rules.distinct_pairs, shares)
        .filter("a.old IS DISTINCT FROM a.new OR b.old IS DISTINCT FROM b.new")
        .withColumns(
            {
                "old_delta": chemistry_delta("same_team", "a.old", "b.old"),
                "new_delta": chemistry_delta("same_team", "a.new", "b.new"),
            }
        )
        .filter("coalesce(old_delta, new_delta) IS NOT NULL")
    )
    return _aggregate_pairs(
        revised_pairs,
        shares,
        more_together=f"sum(if(same_team, {count_delta_sql}, 0))",
        more_against=f"sum(if(same_team, 0, {count_delta_sql}))",
        correction="sum(coalesce(new_delta, 0D) - coalesce(old_delta, 0D))",
    )


def sum_corrections(corrections: DataFrame) -> DataFrame:
    """Sum ``chemistry_corrections`` per pair across multiple revisions."""
    sums = {
        name: f"sum({name})" for name in ("more_together", "more_against", "correction")
    }
    return corrections.groupBy(*PAIR_KEY).agg(*alias_columns(**sums))


def apply_corrections(corrections: DataFrame, chemistry: DataFrame) -> DataFrame:
    """Return updated ``pair_chemistry`` rows for the pairs in ``chemistry_corrections``."""
    return corrections.join(chemistry, PAIR_KEY, "left").select(
        *PAIR_KEY,
        *alias_columns(
            matches_together="coalesce(matches_together, 0) + more_together",
            matches_against="coalesce(matches_against, 0) + more_against",
            chemistry=f"coalesce(chemistry, {START_CHEMISTRY}D) + correction",
        ),
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions as ``player_id`` and ``partner_id``, dropping self-pairs."""
    return (
        pairs.filter("player_a <> player_b")
        .selectExpr(
            "*",
            """inline(array(
                struct(player_a AS player_id, player_b AS partner_id),
                struct(player_b AS player_id, player_a AS partner_id)))""",
        )
        .drop(*PAIR_KEY)
    )


def summarize_partners(chemistry: DataFrame) -> DataFrame:
    """Return each player's partner count and mean chemistry."""
    return (
        symmetrize_pairs(chemistry)
        .groupBy("player_id")
        .agg(*alias_columns(partners="count(*)", mean_chemistry="avg(chemistry)"))
    )
