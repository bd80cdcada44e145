"""Helpers and a small synthetic league for measuring shuffle volume."""

import random
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from pitchlab.plans.sizes import BUCKET_BYTES_SETTING
from tests.builders import make_event, make_match_record, make_team


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter whose ``rows`` entry holds the block's shuffle write record count on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            totals["rows"] += status_store.lastStageAttempt(
                stage_id
            ).shuffleWriteRecords()


def bucketing_session(spark: SparkSession, bucket_bytes: int) -> SparkSession:
    """Create a session that disables auto-broadcast and buckets even small tables."""
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES_SETTING, str(bucket_bytes))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def make_repeated_matches(num_matches: int, team_size: int) -> dict[str, list[dict]]:
    """Build records and events for monthly matches between the same two teams."""
    rng = random.Random(1)
    match_ids = [31 * n for n in range(1, num_matches + 1)]
    teams = make_team(1, range(team_size)), make_team(
        2, range(team_size, 2 * team_size), side="away"
    )
    events = [
        make_event(
            match_id,
            player_id,
            tags=[1801] * rng.randint(0, 1),
            event_no=1000 * match_id + player_id,
        )
        for match_id in match_ids
        for player_id in range(2 * team_size)
    ]
    return {
        "match_records": [
            make_match_record(match_id, *teams) for match_id in match_ids
        ],
        "match_events": events,
    }
