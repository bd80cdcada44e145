"""Parse the provider's JSON Lines feed, and generate it from recorded history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab import schemas
from pitchlab.functions import evaluate_once, alias_columns
from pitchlab.functions.text import (
    CORRUPT_RECORD_FIELD,
    KEEP_NULLS_OPTIONS,
    json_integer,
    json_keys,
    parse_json_object,
    parse_strict_json,
)
from pitchlab.operators.matches import match_store
from pitchlab.plans.scratch import materialize
from pitchlab.plans.sizes import repartition_for_parsing
from pitchlab.plans.skew import salted_join, compute_skew_stats
from pitchlab.plans.timelines import apply_over_timelines, running_last

ARRIVAL_COLUMNS = ("line_id", "feed_id", "sent_at")
EVENT_FIELDS = (
    "event_no",
    "match_id",
    "team_id",
    "player_id",
    "event_type",
    "sub_type",
    "tags",
)
REJECT_REASONS = ("empty", "not_object", "unknown_record")

# Consecutive lines usually belong to the same match, so they are repartitioned in blocks.
LINES_PER_BLOCK = 256


def _parse_tag_ids_leniently() -> Column:
    """Parse tag ids individually, tolerating array entries that are not objects."""
    entries = parse_strict_json("line", "tags array<variant>")["tags"]
    return F.transform(
        entries, lambda tag: json_integer(F.try_variant_get(tag, "$.id", "variant"))
    )


def route_feed(lines: DataFrame) -> DataFrame:
    """Classify each line by ``kind`` and add its reject ``reason``, match id and event fields.

    A JSON object with a top-level ``status`` key is a match, and one with ``eventId`` is
    an event. Valid lines are parsed once; only malformed lines are reparsed, to distinguish
    type mismatches from invalid JSON. Supports batch and streaming DataFrames.
    """
    is_malformed = F.expr(f"json.{CORRUPT_RECORD_FIELD} IS NOT NULL")
    is_not_object = json_keys("line").isNull()
    kind = (
        F.when(is_malformed & is_not_object, "reject")
        .when(F.expr("json.status IS NOT NULL"), "match")
        .when(F.expr("json.eventId IS NOT NULL"), "event")
        .otherwise("reject")
    )
    empty_reason, not_object_reason, unknown_reason = REJECT_REASONS
    reason = (
        F.when(F.expr("kind <> 'reject'"), None)
        .when(F.expr("line IS NULL OR trim(line) = ''"), empty_reason)
        .when(is_not_object, not_object_reason)
        .otherwise(unknown_reason)
    )
    return (
        repartition_for_parsing(lines, F.expr(f"line_id div {LINES_PER_BLOCK}"))
        .withColumn("json", evaluate_once(parse_strict_json("line", schemas.ANY_LINE)))
        .withColumn("kind", kind)
        .select(
            *lines.columns,
            "kind",
            *alias_columns(
                reason=reason,
                event_no="json.id",
                match_id="if(kind = 'match', json.wyId, json.matchId)",
                team_id="json.teamId",
                player_id="json.playerId",
                event_type=json_integer("json.eventId"),
                sub_type="json.subEventId",
                tags=F.coalesce(
                    "json.tags.id",
                    F.when(is_malformed, _parse_tag_ids_leniently()),
                    F.array(),
                ),
            ),
        )
    )


def parse_events(routed: DataFrame) -> DataFrame:
    """Return ``route_feed`` event lines as typed rows; an invalid field does not affect the others."""
    return routed.filter("kind = 'event'").select(*ARRIVAL_COLUMNS, *EVENT_FIELDS)


def prefilter_match_lines(lines: DataFrame) -> DataFrame:
    """Filter out lines that cannot contain a literal or escaped ``status`` key, without parsing."""
    return lines.filter(
        F.col("line").contains('"status"') | F.col("line").contains(r"\u")
    )


def _parse_teams_leniently() -> Column:
    """Parse a match line's teams entry by entry, so a type mismatch affects only that entry."""
    entry_schemas = {
        "lineup": schemas.FEED_PLAYER,
        "bench": schemas.FEED_PLAYER,
        "substitutions": schemas.FEED_SUBSTITUTION,
    }

    def parse_entries(entries: Column, schema: str) -> Column:
        return F.transform(entries, lambda entry: parse_json_object(entry, schema))

    def parse_formation(team: Column) -> Column:
        formation = team["formation"]
        fields = {
            name: parse_entries(formation[name], schema)
            for name, schema in entry_schemas.items()
        }
        return team.withField(
            "formation",
            F.when(formation.isNotNull(), F.struct(*alias_columns(**fields))),
        )

    raw_teams = F.map_values(
        parse_strict_json("line", "teamsData map<string, string>")["teamsData"]
    )
    return F.transform(
        parse_entries(raw_teams, schemas.feed_team_schema("string", "string")),
        parse_formation,
    )


def parse_matches(routed: DataFrame) -> DataFrame:
    """Parse ``route_feed`` match lines into ``match_store`` rows, numbered by ``line_id``.

    Lines without a match id, such as notices that happen to have a status, are dropped.
    Only malformed lines are reparsed, to recover their valid team sheet entries.
    """
    parsed = evaluate_once(parse_strict_json("line", schemas.MATCH_LINE))
    teams = F.when(
        F.isnull(f"json.{CORRUPT_RECORD_FIELD}"), F.map_values("json.teamsData")
    )
    records = (
        routed.filter("kind = 'match'")
        .select("line_id", "line", *alias_columns(json=parsed))
        .withColumn("teams", teams.otherwise(_parse_teams_leniently()))
        .selectExpr(
            "line_id AS record_no",
            "json.wyId AS match_id",
            "json.competitionId AS competition_id",
            "json.season",
            "json.gameweek",
            "json.status",
            "json.dateutc AS date_utc",
            "json.label",
            "json.duration",
            "json.winner",
            "json.venue",
            f"cast(teams AS {schemas.TEAMS_DATA}) AS teams_data",
        )
    )
    return match_store(records.filter("match_id IS NOT NULL"))


def _serialize_event() -> Column:
    fields = alias_columns(
        id="event_no",
        eventId="event_type",
        subEventId="sub_type",
        tags="tags",
        playerId="player_id",
        matchId="match_id",
        teamId="team_id",
        matchPeriod="match_period",
        eventSec="event_sec",
    )
    return F.to_json(F.struct(*fields), KEEP_NULLS_OPTIONS)


def _serialize_match() -> Column:
    # A team with a null or duplicate id is keyed by its position, so no team is dropped.
    team_keys = """transform(teams_data, (team, index) -> if(
        array_position(teams_data.team_id, team.team_id) = index + 1,
        string(team.team_id),
        concat('team', index + 1)))"""
    fields = alias_columns(
        wyId="match_id",
        status="status",
        competitionId="competition_id",
        season="season",
        gameweek="gameweek",
        dateutc="date_utc",
        label="label",
        duration="duration",
        winner="winner",
        venue="venue",
        teamsData=f"map_from_arrays({team_keys}, cast(teams_data AS array<{schemas.FEED_TEAM}>))",
    )
    return F.to_json(F.struct(*fields), KEEP_NULLS_OPTIONS)


def sequence_feed(recorded_events: DataFrame, matches: DataFrame) -> DataFrame:
    """Convert recorded history into sequentially numbered feed lines.

    Each run of consecutive events from one match is preceded by that match's record, if
    there is one. Runs are detected using three narrow columns, and events are serialized
    only after the last shuffle.
    """
    skew_stats = compute_skew_stats(recorded_events, ["feed_id"])
    run_starts = materialize(
        apply_over_timelines(
            recorded_events.select("feed_id", "event_no", "match_id"),
            skew_stats,
            lambda df, timeline: timeline.earlier(
                df, ["event_no"], previous=running_last("struct(match_id)")
            ),
        )
        .filter("match_id IS NOT NULL AND match_id IS DISTINCT FROM previous.match_id")
        .drop("previous")
    )
    # Do not broadcast: the serialized records are far larger than the planner estimates.
    records = matches.select(
        "match_id", "record_no", *alias_columns(line=_serialize_match())
    )
    match_lines = salted_join(
        run_starts, records, compute_skew_stats(run_starts, ["match_id"]), "inner"
    )
    lines = recorded_events.unionByName(match_lines, allowMissingColumns=True)
    numbered = apply_over_timelines(
        lines.withColumn("is_event", F.isnull("record_no")),
        skew_stats,
        lambda df, timeline: timeline.numbered(
            df, ["event_no", "is_event"], "position"
        ),
    )
    return numbered.select(
        "feed_id",
        "position",
        *alias_columns(
            kind="if(is_event, 'event', 'match')",
            match_id="match_id",
            source_no="coalesce(record_no, event_no)",
            line=F.coalesce("line", _serialize_event()),
        ),
    )
