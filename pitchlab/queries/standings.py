"""Queries per competition and season."""

from pyspark.sql import DataFrame, SparkSession

from pitchlab.history import History
from pitchlab.operators import elo, estimates, feed, play, projection, standings
from pitchlab.operators.matches import explode_squads
from pitchlab.operators.ratings import STATE_INPUTS
from pitchlab.operators.standings import SEASON_KEY
from pitchlab.plans.actions import run_concurrently
from pitchlab.plans.scratch import materialize
from pitchlab.rules import CORRECTED


def league_table(spark: SparkSession, data: str) -> DataFrame:
    """Compute the league table for each competition and season.

    Awards three points for a win and one for a draw, based on the scores of played matches.
    """
    history = History(spark, data)
    return standings.league_table(history.scores, history.tables.teams).select(
        *SEASON_KEY,
        "team_id",
        "team_name",
        "played",
        "won",
        "drawn",
        "lost",
        "goals_for",
        "goals_against",
        "points",
        "place",
    )


def project_season(spark: SparkSession, data: str) -> DataFrame:
    """Project each team's expected final points and its probabilities of finishing first or last.

    The remaining fixtures are the feed's matches that are not in the history. The corrected
    predictor scores each from its starting line-ups, and every season is simulated 10,000 times.
    """
    history = History(spark, data, CORRECTED)
    tables = history.tables
    feed_matches = feed.parse_matches(
        feed.route_feed(feed.prefilter_match_lines(tables.feed_lines))
    )
    remaining_matches, team_totals, profiles = run_concurrently(
        spark,
        lambda: materialize(feed_matches.join(tables.records, "match_id", "left_anti")),
        lambda: materialize(standings.team_totals(history.scores)),
        lambda: history.saved_profiles("match_date", *STATE_INPUTS),
    )
    fixtures = projection.predict_fixtures(
        remaining_matches, team_totals, tables.players, profiles
    )
    return projection.project_season(team_totals, fixtures)


def top_scorers(spark: SparkSession, data: str) -> DataFrame:
    """Return the top ten scorers per competition and season, including ties.

    Goals come from the team sheets; own goals are excluded.
    """
    history = History(spark, data)
    scorers = standings.top_scorers(
        explode_squads(history.matches), history.tables.players
    )
    return scorers.select(
        *SEASON_KEY, "player_id", "name", "goals", "scoring_matches", "place"
    )


def rating_leaderboard(spark: SparkSession, data: str) -> DataFrame:
    """Return the ten highest-rated regular players per competition, season and role.

    Players qualify after playing five matches in that competition and season, and are ranked by
    their rating after the last match they were listed for.
    """
    history = History(spark, data)
    return standings.rating_leaderboard(
        history.profiles, history.tables.players
    ).select(
        *SEASON_KEY,
        "role",
        "place",
        "player_id",
        "name",
        "team_id",
        "matches_played",
        "rating",
    )


def team_of_the_week(spark: SparkSession, data: str) -> DataFrame:
    """Select the best valid line-up of each gameweek.

    Players are ranked by contribution. Gameweeks that cannot fill every role are omitted.
    """
    history = History(spark, data)
    return standings.team_of_the_week(history.performances, history.tables.players)


def player_season_totals(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate each player's appearances, minutes, actions and scoring rate per season.

    Only matches whose team sheet lists the player are included.
    """
    history = History(spark, data)
    return standings.player_season_totals(history.appearances, history.counters).select(
        *SEASON_KEY,
        "player_id",
        "listed",
        "starts",
        "appearances",
        "minutes",
        "passes",
        "shots",
        "goals",
        "fouls",
        "pass_accuracy",
        "goals_per_90",
    )


def goals_on_pitch(spark: SparkSession, data: str) -> DataFrame:
    """Count the goals for and against each player's team while they were on the pitch, per season.

    This is a cross-check on ratings that is independent of the player's own actions. It accounts
    for substitutions and red cards. Each goal whose event has a team, a half and a time is
    counted once.
    """
    history = History(spark, data)
    return play.goals_on_pitch(history.matches, history.tables.events)


def discipline_rollup(spark: SparkSession, data: str) -> DataFrame:
    """Roll up cards and fouls by team, season and competition, with subtotals.

    ``level`` distinguishes a subtotal from a team with a null id. Cards come from team sheets and
    fouls from events.
    """
    history = History(spark, data)
    squads = explode_squads(history.matches)
    return standings.discipline_rollup(history.appearances, squads, history.counters)


def approx_active_players(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the number of distinct players with events, per competition and month and in total.

    Used to track data coverage. Event counts are exact; player counts are accurate to about 2
    percent.
    """
    history = History(spark, data)
    return estimates.approx_active_players(history.tables.events, history.matches)


def club_elo_history(spark: SparkSession, data: str) -> DataFrame:
    """Compute each club's Elo rating before and after every match.

    Ratings start at 1500 and change by up to 20 points per match, more for less expected results.
    """
    return elo.elo_history(History(spark, data).rosters)
