"""Explicit schemas for the input tables and the JSON documents they contain."""


def _teams_schema(player_fields: str) -> str:
    return f"""array<struct<
        team_id: bigint, side: string, score: int,
        formation: struct<
            lineup: array<struct<{player_fields}>>,
            bench: array<struct<{player_fields}>>,
            substitutions: array<struct<player_in: bigint, player_out: bigint, minute: int>>>>>"""


def _records_schema(teams_type: str) -> str:
    return f"""
        record_no bigint, match_id bigint, competition_id bigint, season int, gameweek int,
        status string, date_utc string, label string, duration string, winner string, venue string,
        teams_data {teams_type}"""


TEAMS_DATA = _teams_schema(
    "player_id: bigint, goals: string, own_goals: string, yellow_cards: string, red_cards: string"
)
MATCH_EVENTS = """
    event_no bigint, feed_id bigint, match_id bigint, team_id bigint, player_id bigint,
    event_type int, sub_type int, tags array<struct<id: int>>, match_period string,
    event_sec double"""
MATCH_RECORDS = _records_schema(TEAMS_DATA)
FEED_LINES = "line_id bigint, feed_id bigint, sent_at timestamp_ntz, line string"
PLAYERS = """
    player_id bigint, name string, role string, birth_date string, birth_area string,
    foot string, height int, weight int"""
# Extra CSV columns preserved in an updated player register.
OTHER_FIELDS = "array<struct<name: string, value: string>>"
TEAMS = "team_id bigint, name string"
REGISTER_LINES = "file_id bigint, line_no bigint, kind string, line string"
REQUESTS = "request_id bigint, body string"
INPUT_TABLES = {
    "match_events": MATCH_EVENTS,
    "match_records": MATCH_RECORDS,
    "feed_lines": FEED_LINES,
    "players": PLAYERS,
    "teams": TEAMS,
    "register_lines": REGISTER_LINES,
    "requests": REQUESTS,
}

# Spark does not prune fields inside nested arrays, so record readers use narrower read schemas.
MATCH_ROSTERS = _records_schema(_teams_schema("player_id: bigint"))
MATCH_SCORES = _records_schema("array<struct<team_id: bigint, score: int>>")

# Column groups shared by several stored tables.
EVENT_FIELDS = """
    event_no bigint, match_id bigint, team_id bigint, player_id bigint, event_type int,
    sub_type int, tags array<int>"""
METRICS = """
    pass_accuracy double, duel_effectiveness double, free_kick_effectiveness double,
    shot_effectiveness double, contribution double, fouls bigint, own_goals bigint, goals bigint"""

# These schemas use the feed's field names. A feed team has the same fields in the same
# order as a TEAMS_DATA entry, so a cast converts between the two.
FEED_PLAYER = (
    "struct<playerId: bigint, goals: string, ownGoals: string,"
    " yellowCards: string, redCards: string>"
)
FEED_SUBSTITUTION = "struct<playerIn: bigint, playerOut: bigint, minute: int>"


def feed_team_schema(player_type: str, substitution_type: str) -> str:
    """Build the DDL type of a feed team from the element types of its arrays."""
    return f"""struct<
        teamId: bigint, side: string, score: int,
        formation: struct<
            lineup: array<{player_type}>,
            bench: array<{player_type}>,
            substitutions: array<{substitution_type}>>>"""


FEED_TEAM = feed_team_schema(FEED_PLAYER, FEED_SUBSTITUTION)
MATCH_LINE = f"""
    wyId bigint, competitionId bigint, season int, gameweek int, status string, dateutc string,
    label string, duration string, winner string, venue string,
    teamsData map<string, {FEED_TEAM}>"""

# Keys that are checked for presence are parsed as variants, so a JSON null is still a
# value and only a missing key becomes a SQL null.
ANY_LINE = """
    status variant, wyId bigint, eventId variant, id bigint, matchId bigint, teamId bigint,
    playerId bigint, subEventId int, tags array<struct<id: int>>"""
REQUEST_BODY = """
    req_type bigint, date string, label string, name string,
    team1 map<string, string>, team2 map<string, string>"""
