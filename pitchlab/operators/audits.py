"""Data-quality reports on events, match records and the live feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.functions.text import KEEP_NULLS_OPTIONS
from pitchlab.operators.matches import listed_ids_sql, sheet_ids_sql
from pitchlab.operators.metrics import PLAYER_MATCH_KEY
from pitchlab.plans.groups import with_group_totals
from pitchlab.plans.scratch import materialize
from pitchlab.plans.skew import lookup_join, compute_skew_stats
from pitchlab.plans.timelines import apply_over_timelines, running_max
from pitchlab.rules import CLASSIC, LINEUP_SIZE, UNIDENTIFIED_PLAYER, Rules

LATENESS_SECONDS = {
    "late_lines": 0,
    "over_minute": 60,
    "over_hour": 3_600,
    "over_day": 86_400,
}


def reconcile_goals(squads: DataFrame, counters: DataFrame) -> DataFrame:
    """Find players whose goals differ between team sheet and events, in matches that have both."""
    sheet_goals = squads.groupBy(*PLAYER_MATCH_KEY).agg(
        *alias_columns(
            sheet_goals="bigint(max(goals))", sheet_own_goals="bigint(max(own_goals))"
        )
    )
    event_goals = counters.selectExpr(
        *PLAYER_MATCH_KEY, "goals AS event_goals", "own_goals AS event_own_goals"
    )
    joined = materialize(sheet_goals.join(event_goals, PLAYER_MATCH_KEY, "full"))
    matches_in_both = (
        joined.groupBy("match_id")
        .agg(
            *alias_columns(has_both="count(sheet_goals) > 0 AND count(event_goals) > 0")
        )
        .filter("has_both")
    )
    discrepancies = joined.filter(
        """coalesce(sheet_goals, 0) <> coalesce(event_goals, 0)
        OR coalesce(sheet_own_goals, 0) <> coalesce(event_own_goals, 0)"""
    )
    problem = """CASE
        WHEN sheet_goals IS NULL THEN 'not_on_sheet'
        WHEN event_goals IS NULL THEN 'no_events'
        ELSE 'counts_differ' END"""
    comparable = lookup_join(discrepancies, matches_in_both, ["match_id"], "left_semi")
    return comparable.withColumn("problem", F.expr(problem))


def audit_events(
    events: DataFrame,
    matches: DataFrame,
    appearances: DataFrame,
    players: DataFrame,
    rules: Rules = CLASSIC,
) -> DataFrame:
    """Count duplicate events per feed, and classify the rest by reason for exclusion from ratings."""
    categories = {
        "missing_id": "match_id IS NULL OR player_id IS NULL",
        "unidentified": f"player_id = {UNIDENTIFIED_PLAYER}",
        "no_match_record": "recorded IS NULL",
        "not_in_squad": "listed IS NULL",
        "not_in_register": "registered IS NULL",
        "uncounted_type": "counted IS NOT TRUE",
        "clean": "true",
    }
    group_cols = ["feed_id", *PLAYER_MATCH_KEY, "counted"]
    # Deduplicate with a bitmap of event numbers, so up to 64 consecutive events shuffle as one row.
    event_counts = materialize(
        events.withColumn(
            "counted", F.expr(f"event_type IN {rules.codes.counted_types}")
        )
        .groupBy(F.shiftright("event_no", 6), *group_cols)
        .agg(
            *alias_columns(
                seen="bit_or(shiftleft(1L, int(event_no & 63)))", copies="count(*)"
            )
        )
        .groupBy(*group_cols)
        .agg(*alias_columns(events="sum(bit_count(seen))", copies="sum(copies)"))
    )
    match_keys = matches.selectExpr("match_id", "true AS recorded")
    player_keys = players.selectExpr("player_id", "true AS registered")
    appearance_keys = appearances.selectExpr(*PLAYER_MATCH_KEY, "true AS listed")
    enriched = lookup_join(
        lookup_join(event_counts, match_keys, ["match_id"]),
        player_keys,
        ["player_id"],
        count_on=event_counts,
    ).join(appearance_keys.hint("merge"), PLAYER_MATCH_KEY, "left")
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in categories.items()
    )
    return (
        enriched.withColumn("class", F.expr(f"CASE {when_clauses} END"))
        .groupBy("feed_id")
        .agg(
            *alias_columns(row_count="sum(copies)", repeats="sum(copies - events)"),
            *alias_columns(
                **{name: f"sum(if(class = '{name}', events, 0))" for name in categories}
            ),
        )
    )


def audit_team_sheets(records: DataFrame) -> DataFrame:
    """Flag matches whose record was amended or whose first team sheet is inconsistent.

    Records are validated and hashed map-side, so only a few values per record are shuffled.
    """
    content = F.to_json(
        F.struct(*records.drop("record_no").columns), KEEP_NULLS_OPTIONS
    )
    starter_count = (
        f"size(array_distinct(array_compact({listed_ids_sql('t', 'lineup')})))"
    )
    is_invalid_sub = f"""s.minute IS NULL
        OR array_contains({listed_ids_sql("t", "bench")}, s.player_in) IS NOT TRUE
        OR array_contains({listed_ids_sql("t", "lineup", "bench")}, s.player_out) IS NOT TRUE"""
    checks = {
        "team_count": "size(teams)",
        "odd_lineups": f"size(filter(teams, t -> {starter_count} <> {LINEUP_SIZE}))",
        "repeated_players": """size(array_distinct(
            filter(ids, (id, index) -> id = get(ids, index + 1))))""",
        "stray_substitutions": f"""size(flatten(transform(teams, t ->
            filter(coalesce(t.formation.substitutions, array()), s -> {is_invalid_sub}))))""",
    }
    check_results = (
        records.withColumns(
            {
                "digest": F.sha2(content, 256),
                "teams": F.expr("coalesce(teams_data, array())"),
            }
        )
        .withColumn("ids", F.sort_array(F.expr(sheet_ids_sql("teams"))))
        .select("match_id", "record_no", "digest", *alias_columns(**checks))
    )
    return (
        check_results.groupBy("match_id")
        .agg(
            *alias_columns(records="count(*)", versions="count(DISTINCT digest)"),
            *alias_columns(**{name: f"min_by({name}, record_no)" for name in checks}),
        )
        .withColumn(
            "sound",
            F.expr("""versions = 1 AND team_count = 2
                AND odd_lineups + repeated_players + stray_substitutions = 0"""),
        )
    )


def find_duplicate_fixtures(matches: DataFrame) -> DataFrame:
    """Find likely duplicate matches: those with the same date and the same two teams.

    ``original_id`` identifies the first one received; the others are flagged ``is_duplicate``.
    """
    fixtures = materialize(
        matches.select(
            "match_id",
            "record_no",
            "match_date",
            *alias_columns(
                team_ids="sort_array(array_distinct(array_compact(teams_data.team_id)))"
            ),
        ).filter("match_date IS NOT NULL AND size(team_ids) = 2")
    )
    duplicates = with_group_totals(
        fixtures,
        ["match_date", "team_ids"],
        original_id="min_by(match_id, record_no)",
        copies="count(*)",
    ).filter("copies > 1")
    return duplicates.drop("record_no").selectExpr(
        "*", "match_id <> original_id AS is_duplicate"
    )


def audit_duplicate_matches(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Return the output of ``find_duplicate_fixtures`` with the event count for each match id."""
    event_counts = events.groupBy("match_id").agg(
        *alias_columns(event_count="count(*)")
    )
    return (
        find_duplicate_fixtures(matches)
        .join(event_counts, "match_id", "left")
        .fillna({"event_count": 0})
    )


def audit_feed_matches(routed_lines: DataFrame, records: DataFrame) -> DataFrame:
    """Summarize the ``route_feed`` lines per match and classify the effect of merging them."""
    feed_summary = (
        routed_lines.filter("kind <> 'reject' AND match_id IS NOT NULL")
        .groupBy("match_id")
        .agg(
            *alias_columns(
                match_lines="count_if(kind = 'match')",
                event_lines="count_if(kind = 'event')",
                events_came_first="min_by(kind = 'event', line_id)",
                first_sent="min(sent_at)",
                last_sent="max(sent_at)",
            )
        )
    )
    effect = """CASE
        WHEN recorded THEN if(event_lines > 0, 'revises_history', 'ignored')
        WHEN match_lines = 0 THEN 'stranded_events'
        WHEN event_lines = 0 THEN 'no_events'
        ELSE 'new_match' END"""
    existing_matches = records.selectExpr("match_id", "true AS recorded").distinct()
    return feed_summary.join(existing_matches, "match_id", "left").select(
        *feed_summary.columns, *alias_columns(effect=effect)
    )


def feed_lateness(lines: DataFrame) -> DataFrame:
    """Summarize late-arriving lines per feed, relative to the running maximum of ``sent_at``."""
    arrivals = lines.select("feed_id", "line_id", "sent_at")
    with_running_max = apply_over_timelines(
        arrivals,
        compute_skew_stats(arrivals, ["feed_id"]),
        lambda df, timeline: timeline.earlier(
            df, ["line_id"], newest=running_max("sent_at")
        ),
    )
    return (
        with_running_max.withColumn(
            "lateness", F.expr("greatest(newest, sent_at) - sent_at")
        )
        .groupBy("feed_id")
        .agg(
            *alias_columns(
                line_count="count(*)",
                **{
                    name: f"count_if(lateness > INTERVAL {seconds} SECONDS)"
                    for name, seconds in LATENESS_SECONDS.items()
                },
                max_late_seconds="double(cast(max(lateness) AS decimal(20, 6)))",
            )
        )
    )
