"""Table definitions for the league store."""

from dataclasses import replace

from pitchlab import schemas
from pitchlab.functions.events import COUNTERS as COUNTER_NAMES
from pitchlab.sources.store import Table

_APPEARANCE_SCHEMA = """
    match_id bigint, competition_id bigint, season int, gameweek int, kickoff timestamp_ntz,
    match_date date, sheet_size int, player_id bigint, team_id bigint, starter boolean,
    on_minute int, off_minute int, minutes bigint"""
# Each player's rows are sorted chronologically, so a date filter can skip the older ones.
# A rescheduled match is retracted under its previous kickoff time.
_CAREER_ORDER = ("player_id", "match_date", "kickoff", "match_id")

# Metadata of each line's source file, captured at read time.
LINE_SOURCE_TYPES = {
    "file": "string",
    "file_bytes": "bigint",
    "file_modified": "timestamp",
}
_LINE_SOURCE_SCHEMA = ", ".join(map(" ".join, LINE_SOURCE_TYPES.items()))

# All feed lines merged so far. Event lines are stored as typed fields, all others as raw text.
LINES = Table(
    "lines",
    f"{schemas.FEED_LINES}, {_LINE_SOURCE_SCHEMA}, kind string, reason string, {schemas.EVENT_FIELDS}",
    sought_by="line_id",
    bucketed=False,
)
MATCHES = Table(
    "matches",
    f"""{schemas.MATCH_RECORDS}, kickoff timestamp_ntz, date_text string, match_date date,
    from_feed boolean""",
    key=("match_id",),
    sought_by="match_id",
)
ROSTERS = replace(
    MATCHES, schema=f"{schemas.MATCH_ROSTERS}, kickoff timestamp_ntz, match_date date"
)
# Maps each current or former ``fixture_key`` to its matches, for request lookups.
FIXTURES = Table(
    "fixtures", "fixture_key bigint, match_id bigint", sought_by="fixture_key"
)
APPEARANCES = Table(
    "appearances", _APPEARANCE_SCHEMA, _CAREER_ORDER, sought_by="player_id"
)
# Each update appends partial counts; sum them to get a player's totals for a match.
COUNTERS = Table(
    "counters",
    ", ".join(f"{name} bigint" for name in ("match_id", "player_id", *COUNTER_NAMES)),
    sought_by="match_id",
)
PROFILES = Table(
    "profiles",
    f"""{_APPEARANCE_SCHEMA}, played boolean, {schemas.METRICS}, performance double, seq bigint,
    previous_rating double, rating double, change double""",
    key=_CAREER_ORDER,
    sought_by="player_id",
)
# Each player's current rating and debut (their first listed match with an event).
CAREERS = Table(
    "careers",
    """player_id bigint, debut struct<kickoff: timestamp_ntz, match_id: bigint>, seq bigint,
    rating double""",
    key=("player_id",),
    sought_by="player_id",
)
CHEMISTRY = Table(
    "chemistry",
    """player_a bigint, player_b bigint, matches_together bigint, matches_against bigint,
    chemistry double""",
    key=("player_a", "player_b"),
    sought_by="player_a",
)
# Signed deltas per version and player pair. A store has either this table or ``CHEMISTRY``.
PAIR_CHANGES = Table(
    "pair_changes",
    """version bigint, player_a bigint, player_b bigint, more_together bigint,
    more_against bigint, correction double""",
    sought_by="version",
    bucketed=False,
)
TABLES = (
    LINES,
    MATCHES,
    FIXTURES,
    APPEARANCES,
    COUNTERS,
    PROFILES,
    CAREERS,
    CHEMISTRY,
    PAIR_CHANGES,
)
