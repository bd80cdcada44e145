"""League tables and leaderboards per competition and season."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.functions.events import COUNTERS
from pitchlab.functions.scores import pass_accuracy
from pitchlab.operators.matches import decided_matches
from pitchlab.operators.metrics import PLAYER_MATCH_KEY
from pitchlab.operators.registers import with_player_name, with_team_name
from pitchlab.plans.groups import first_per_key, top_per_key
from pitchlab.plans.scratch import materialize
from pitchlab.plans.skew import lookup_join, compute_skew_stats
from pitchlab.plans.timelines import apply_over_timelines
from pitchlab.rules import ESTABLISHED_MATCHES, LINEUP_SIZE, ROLE_MINIMUMS, ROLES

SEASON_KEY = ["competition_id", "season"]
POINTS_FOR_WIN = 3
POINTS_FOR_DRAW = 1


def team_totals(matches: DataFrame) -> DataFrame:
    """Aggregate each team's results, goals and points per season.

    Results are derived from the scores, not from the ``winner`` column.
    """
    results = decided_matches(matches).selectExpr(
        *SEASON_KEY,
        """inline(transform(teams_data, (team, index) -> struct(
            team.team_id, team.score AS scored, teams_data[1 - index].score AS conceded)))""",
    )
    return (
        results.groupBy(*SEASON_KEY, "team_id")
        .agg(
            *alias_columns(
                played="count(*)",
                won="count_if(scored > conceded)",
                drawn="count_if(scored = conceded)",
                lost="count_if(scored < conceded)",
                goals_for="sum(scored)",
                goals_against="sum(conceded)",
            )
        )
        .withColumn(
            "points", F.expr(f"{POINTS_FOR_WIN} * won + {POINTS_FOR_DRAW} * drawn")
        )
    )


def league_table(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Rank the ``team_totals`` by points, goal difference and goals scored."""
    totals = materialize(team_totals(matches))
    sort_key = F.expr("array(-points, goals_against - goals_for, -goals_for, team_id)")
    ranked = apply_over_timelines(
        with_team_name(totals, teams).withColumn("standing", sort_key),
        compute_skew_stats(totals, SEASON_KEY),
        lambda df, timeline: timeline.numbered(df, ["standing"], "place"),
    )
    return ranked.withColumn("place", F.expr("int(place)")).drop("standing")


def top_scorers(squads: DataFrame, players: DataFrame, places: int = 10) -> DataFrame:
    """Rank each season's top scorers from ``explode_squads``, with ties, excluding own goals."""
    per_match = (
        squads.filter("goals > 0")
        .groupBy(*SEASON_KEY, *PLAYER_MATCH_KEY)
        .agg(*alias_columns(goals="max(goals)"))
    )
    per_season = per_match.groupBy(*SEASON_KEY, "player_id").agg(
        *alias_columns(goals="sum(goals)", scoring_matches="count(*)")
    )
    ranked = top_per_key(per_season, SEASON_KEY, [F.desc("goals")], places, ties=True)
    return with_player_name(ranked, players)


def _with_role(rows: DataFrame, players: DataFrame) -> DataFrame:
    player_roles = players.filter(f"role IN {ROLES}").select(
        "player_id", "name", "role"
    )
    return lookup_join(rows, player_roles, ["player_id"], "inner", costly=True)


def rating_leaderboard(
    profiles: DataFrame, players: DataFrame, places: int = 10
) -> DataFrame:
    """Return the top regular players per season and role, ranked by end-of-season rating."""
    regular_players = (
        profiles.groupBy("player_id", *SEASON_KEY)
        .agg(
            *alias_columns(
                matches_played="count_if(played)",
                rating="max_by(rating, seq)",
                team_id="max_by(team_id, seq)",
            )
        )
        .filter(f"matches_played >= {ESTABLISHED_MATCHES}")
    )
    order_by = [F.round("rating", 9).desc(), "player_id"]
    return top_per_key(
        _with_role(regular_players, players), [*SEASON_KEY, "role"], order_by, places
    )


def team_of_the_week(performances: DataFrame, players: DataFrame) -> DataFrame:
    """Select the valid line-up with the highest total contribution for each gameweek.

    The top players in each role fill that role's minimum, and the best remaining players
    fill the open slots.
    """
    week_key = [*SEASON_KEY, "gameweek"]
    order_by = [F.desc("merit"), "player_id", "match_id"]
    open_slots = LINEUP_SIZE - sum(ROLE_MINIMUMS.values())
    appearances = performances.filter("played AND gameweek IS NOT NULL").select(
        *week_key,
        *PLAYER_MATCH_KEY,
        "team_id",
        "contribution",
        *alias_columns(merit="round(contribution, 9)"),
    )
    candidates = _with_role(
        first_per_key(appearances, ["player_id", *week_key], order_by), players
    )
    # After this step, each gameweek has at most seven rows per role.
    top_per_role = top_per_key(
        candidates,
        [*week_key, "role"],
        order_by,
        max(ROLE_MINIMUMS.values()) + open_slots,
    )
    role_minimum_cases = " ".join(
        f"WHEN '{role}' THEN {n}" for role, n in ROLE_MINIMUMS.items()
    )
    selection_rank = F.row_number().over(
        Window.partitionBy(*week_key, "required").orderBy(*order_by)
    )
    return (
        top_per_role.withColumn(
            "required", F.expr(f"place <= CASE role {role_minimum_cases} END")
        )
        .repartition(*week_key)
        .withColumn("turn", selection_rank)
        .filter(f"required OR turn <= {open_slots}")
        .withColumn("chosen", F.count("*").over(Window.partitionBy(*week_key)))
        .filter(f"chosen = {LINEUP_SIZE}")
        .select(*week_key, "player_id", "role", "match_id", "team_id", "contribution")
    )


def player_season_totals(appearances: DataFrame, counters: DataFrame) -> DataFrame:
    """Aggregate each player's season statistics over the matches where they were in the squad."""
    return (
        appearances.join(counters, PLAYER_MATCH_KEY, "left")
        .groupBy(*SEASON_KEY, "player_id")
        .agg(
            *alias_columns(
                listed="count(*)",
                starts="count_if(starter)",
                appearances="count_if(minutes > 0)",
                minutes="sum(greatest(minutes, 0))",
                **{name: f"coalesce(sum({name}), 0)" for name in COUNTERS},
            )
        )
        .select(
            "*",
            *alias_columns(
                pass_accuracy=pass_accuracy(),
                goals_per_90="try_divide(90D * goals, minutes)",
            ),
        )
    )


def discipline_rollup(
    appearances: DataFrame, squads: DataFrame, counters: DataFrame
) -> DataFrame:
    """Roll up cards and fouls per team, with season and competition subtotals and a grand total."""
    team_key = [*SEASON_KEY, "team_id"]
    cards = (
        squads.filter("yellow_card OR red_card")
        .groupBy(*PLAYER_MATCH_KEY)
        .agg(*alias_columns(yellow="bool_or(yellow_card)", red="bool_or(red_card)"))
    )
    per_match = (
        appearances.join(cards.hint("merge"), PLAYER_MATCH_KEY, "left")
        .join(counters, PLAYER_MATCH_KEY, "left")
        .groupBy(*team_key, "match_id")
        .agg(
            *alias_columns(
                yellow="count_if(yellow)", red="count_if(red)", fouls="sum(fouls)"
            )
        )
    )
    aggregates = alias_columns(
        level="""CASE grouping(competition_id) + grouping(season) + grouping(team_id)
            WHEN 0 THEN 'team' WHEN 1 THEN 'season' WHEN 2 THEN 'competition' ELSE 'all' END""",
        matches="count(DISTINCT match_id)",
        yellow_cards="sum(yellow)",
        red_cards="sum(red)",
        fouls="coalesce(sum(fouls), 0)",
    )
    return (
        per_match.rollup(*team_key)
        .agg(*aggregates)
        .select("level", *team_key, "matches", "yellow_cards", "red_cards", "fouls")
    )
