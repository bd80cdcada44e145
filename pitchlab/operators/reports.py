"""Responses to player-profile and match-report requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.functions.text import to_number
from pitchlab.operators.matches import explode_squads
from pitchlab.operators.metrics import METRICS
from pitchlab.operators.ratings import player_state
from pitchlab.operators.registers import (
    players_by_name,
    with_player_name,
    with_team_name,
)
from pitchlab.plans.groups import first_per_key
from pitchlab.plans.scratch import materialize
from pitchlab.plans.skew import lookup_join
from pitchlab.rules import CLASSIC, Rules

_MATCH_KEY = ["date", "label"]

GOAL_KINDS = ("goals", "own_goals")
CARD_KINDS = ("yellow_cards", "red_cards")
REPORT_FIELDS = (
    "date",
    "duration",
    "winner",
    "venue",
    "gameweek",
    *GOAL_KINDS,
    *CARD_KINDS,
)
PROFILE_FIGURES = (
    "fouls",
    "goals",
    "own_goals",
    "percent_pass_accuracy",
    "percent_shots_on_target",
)


def profile_figures_sql(rules: Rules) -> dict[str, str]:
    """Return SQL expressions over ``player_state`` for a profile's five last-match metrics."""
    if rules.aligned_profile:
        expressions = (
            "fouls",
            "goals",
            "own_goals",
            "100D * pass_accuracy",
            "100D * shot_effectiveness",
        )
    else:
        expressions = (
            "own_goals",
            "contribution",
            "goals",
            "100D * pass_accuracy",
            "100D * fouls",
        )
    return dict(zip(PROFILE_FIGURES, expressions, strict=True))


def _lookup_profiles_by_name(
    requests: DataFrame, player_stats: DataFrame, rules: Rules
) -> DataFrame:
    metric_columns = {
        name: F.expr(expr) for name, expr in profile_figures_sql(rules).items()
    }
    profile_requests = requests.filter("kind = 'profile'").select("request_id", "name")
    return lookup_join(
        profile_requests,
        player_stats.withColumns(metric_columns),
        ["name"],
        costly=True,
    ).withColumns(
        {
            "status": F.expr("if(player_id IS NULL, 'unknown_player', 'ok')"),
            "name": F.expr("if(player_id IS NULL, NULL, name)"),
        }
    )


def player_profile(
    requests: DataFrame, players: DataFrame, profiles: DataFrame, rules: Rules = CLASSIC
) -> DataFrame:
    """Return the player's register entry, state and last-match metrics for each profile request.

    Args:
        requests: The result of ``read_requests``.
    """
    return _lookup_profiles_by_name(
        requests, player_state(players_by_name(players), profiles), rules
    )


def career_profile(
    requests: DataFrame, players: DataFrame, player_form: DataFrame
) -> DataFrame:
    """Answer each profile request with metrics from ``current_form`` instead of the last match."""
    player_stats = players_by_name(players).join(player_form, "player_id", "left")
    aligned_rules = Rules(aligned_profile=True)
    return _lookup_profiles_by_name(
        requests, player_stats.fillna(0, ["matches", *METRICS]), aligned_rules
    )


def match_incidents(
    matches: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Unpivot team-sheet goals, own goals and cards into incident rows with player and team names."""
    incidents = (
        explode_squads(matches)
        .selectExpr(
            "match_id",
            "position",
            "player_id",
            "team_id",
            """stack(4,
                'goals', goals > 0, goals,
                'own_goals', own_goals > 0, own_goals,
                'yellow_cards', yellow_card, NULL,
                'red_cards', red_card, NULL) AS (kind, happened, number_of_goals)""",
        )
        .filter("happened")
    )
    return with_team_name(with_player_name(incidents, players), teams, "team").select(
        "match_id", "kind", "position", "player_id", "name", "team", "number_of_goals"
    )


def find_matches(
    matches: DataFrame, match_requests: DataFrame | None = None
) -> DataFrame:
    """Return the first ingested match per ``date`` and ``label``, limited to ``match_requests`` if given."""
    candidates = matches.withColumnRenamed("date_text", "date").dropna(
        subset=_MATCH_KEY
    )
    if match_requests is not None:
        candidates = candidates.join(
            match_requests.select(_MATCH_KEY).distinct(), _MATCH_KEY, "left_semi"
        )
    return first_per_key(candidates, _MATCH_KEY, ["record_no", "match_id"])


def build_reports(
    matches: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Build a report per ``find_matches`` row: result, venue and incidents in team-sheet order."""
    matches = materialize(matches)
    incident_sql = "struct(position, kind, struct(name, team, number_of_goals) AS who)"
    incidents = (
        match_incidents(matches, players, teams)
        .groupBy("match_id")
        .agg(*alias_columns(incidents=f"sort_array(collect_list({incident_sql}))"))
    )

    def filter_incidents_sql(kind: str) -> str:
        return f"filter(coalesce(incidents, array()), incident -> incident.kind = '{kind}').who"

    return (
        with_team_name(
            matches.withColumn("team_id", to_number("winner")).drop("teams_data"), teams
        )
        .join(incidents, "match_id", "left")
        .select(
            *_MATCH_KEY,
            "match_id",
            "duration",
            "venue",
            "gameweek",
            *alias_columns(winner="team_name"),
            *alias_columns(**{kind: filter_incidents_sql(kind) for kind in GOAL_KINDS}),
            *alias_columns(
                **{kind: f"{filter_incidents_sql(kind)}.name" for kind in CARD_KINDS}
            ),
        )
    )


def filter_match_requests(requests: DataFrame) -> DataFrame:
    """Filter the output of ``read_requests`` to match requests and materialize the result."""
    return materialize(
        requests.filter("kind = 'match'").select("request_id", *_MATCH_KEY)
    )


def serve_reports(match_requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Join ``filter_match_requests`` to ``build_reports``; unmatched requests get status ``not_found``."""
    responses = lookup_join(match_requests, reports, _MATCH_KEY).withColumns(
        {
            "status": F.expr("if(match_id IS NULL, 'not_found', 'ok')"),
            "date": F.expr("if(match_id IS NULL, NULL, date)"),
        }
    )
    return responses.select("request_id", "status", "match_id", *REPORT_FIELDS)


def match_report(
    requests: DataFrame, matches: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Answer the match requests from ``read_requests``, building each requested report only once."""
    match_requests = filter_match_requests(requests)
    return serve_reports(
        match_requests,
        build_reports(find_matches(matches, match_requests), players, teams),
    )
