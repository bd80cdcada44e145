"""Club Elo ratings, a results-only baseline for the win predictor.

Each match depends on both clubs' previous matches, so window functions cannot express the ratings.
Matches are partitioned into bounded blocks by competition and time, and each block is rated
sequentially in one task. A club whose previous match is in another block starts from the rating
computed there in the previous iteration. Blocks are recomputed until their incoming ratings reach
a fixed point, which is the exact result. This takes one iteration if clubs stay in their
competitions, and at most one more per block boundary along a dependency chain.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.operators.matches import MATCH_ORDER, decided_matches, home_and_away
from pitchlab.plans.scratch import materialize, release
from pitchlab.plans.skew import compute_skew_stats
from pitchlab.plans.timelines import apply_over_timelines, running_last

START_ELO = 1500.0
HOME_ADVANTAGE = 50
# Rating difference that corresponds to 10:1 odds.
SCALE = 400
K_FACTOR = 20
MATCHES_PER_BLOCK = 100_000

_SIDE_KEY = ["team_id", "match_id"]
_RATED_SCHEMA = """
    team_id bigint, match_id bigint, seq bigint, opponent_id bigint, result double,
    rating_before double, expected double, rating double"""


def _build_match_sides(matches: DataFrame, block_matches: int) -> DataFrame:
    """Build one row per team and decided match, assigned to a block.

    ``source`` is the team's previous match if it belongs to another block, and null otherwise.
    """
    results = materialize(
        home_and_away(decided_matches(matches)).selectExpr(
            *MATCH_ORDER,
            "competition_id",
            "home.team_id AS home_id",
            "away.team_id AS away_id",
            "(signum(bigint(home.score) - away.score) + 1) / 2 AS result",
        )
    )
    num_buckets = 2 * results.count() // block_matches + 1
    results = results.withColumn("lane", F.pmod(F.hash("competition_id"), num_buckets))
    sides_sql = """inline(array(
        struct(home_id AS team_id, away_id AS opponent_id, result, false AS is_away),
        struct(away_id AS team_id, home_id AS opponent_id, 1 - result AS result, true AS is_away)
    ))"""
    block_sql = f"(seq - 1) div {block_matches} * {num_buckets} + lane AS block"
    sides = apply_over_timelines(
        results,
        compute_skew_stats(results, ["lane"]),
        lambda df, timeline: timeline.numbered(df, MATCH_ORDER),
    ).selectExpr(*MATCH_ORDER, block_sql, sides_sql)
    with_previous = apply_over_timelines(
        sides,
        compute_skew_stats(results.selectExpr(sides_sql), ["team_id"]),
        lambda df, timeline: timeline.numbered(
            df, MATCH_ORDER, last=running_last("struct(match_id, block)")
        ),
    )
    source_match_id = F.expr("if(last.block <> block, last.match_id, NULL)")
    return materialize(with_previous.withColumn("source", source_match_id).drop("last"))


def _rate_blocks(sides: DataFrame, incoming_ratings: DataFrame) -> DataFrame:
    """Compute Elo ratings sequentially within each block, using its incoming (``brought``) ratings."""

    def rate_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sort_keys = [
            (name, "ascending")
            for name in ("is_timed", "kickoff", "match_id", "is_away")
        ]
        block = pa.concat_batches(list(batches)).sort_by(sort_keys)
        rows = zip(
            *(block[name].to_pylist() for name in ("team_id", "brought", "result"))
        )
        ratings, history = {}, []
        for match in zip(rows, rows):
            pre_match = [
                ratings.get(team, START_ELO) if r is None else r for team, r, _ in match
            ]
            home_expected = 1 / (
                1 + 10 ** (-(pre_match[0] + HOME_ADVANTAGE - pre_match[1]) / SCALE)
            )
            expected_scores = home_expected, 1 - home_expected
            for (team, _, result), rating_before, expected in zip(
                match, pre_match, expected_scores
            ):
                ratings[team] = rating_before + K_FACTOR * (result - expected)
                history.append((rating_before, expected, ratings[team]))
        rated = block.select([*_SIDE_KEY, "seq", "opponent_id", "result"])
        for name, values in zip(("rating_before", "expected", "rating"), zip(*history)):
            rated = rated.append_column(name, pa.array(values))
        yield rated

    with_incoming = sides.join(
        incoming_ratings.select(*_SIDE_KEY, "brought"), _SIDE_KEY, "left"
    )
    blocks = with_incoming.withColumn("is_timed", F.isnotnull("kickoff")).groupBy(
        "block"
    )
    return blocks.applyInArrow(rate_block, _RATED_SCHEMA)


def elo_history(
    matches: DataFrame, block_matches: int = MATCHES_PER_BLOCK
) -> DataFrame:
    """Return each club's Elo ``rating`` after every decided match with a home and an away side.

    A club has one rating across all seasons and competitions. Matches are ordered by kickoff,
    nulls first. ``expected`` is the expected score given both pre-match ratings.
    """
    sides = _build_match_sides(matches, block_matches)
    incoming_ratings = sides.filter("source IS NOT NULL").selectExpr(
        *_SIDE_KEY, "block", "source", "double(NULL) AS brought"
    )
    stale = None if incoming_ratings.isEmpty() else sides
    while stale is not None:
        updates = _rate_blocks(stale, incoming_ratings).selectExpr(
            "team_id", "match_id AS source", "rating"
        )
        previous_incoming = incoming_ratings
        incoming_ratings = materialize(
            previous_incoming.join(updates, ["team_id", "source"], "left")
            .withColumn(
                "moved",
                F.expr("rating IS NOT NULL AND rating IS DISTINCT FROM brought"),
            )
            .withColumn("brought", F.coalesce("rating", "brought"))
            .drop("rating")
        )
        release(previous_incoming)
        changed = incoming_ratings.filter("moved").select("block")
        stale = (
            None
            if changed.isEmpty()
            else sides.join(changed.distinct(), "block", "left_semi")
        )
    return _rate_blocks(sides, incoming_ratings).select(
        *_SIDE_KEY,
        "seq",
        "opponent_id",
        "rating_before",
        "expected",
        "result",
        "rating",
    )
