"""Builders for synthetic input rows and a stress-test Spark session."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchlab.plans.sizes import BUCKET_BYTES_SETTING
from pitchlab.plans.skew import HOT_KEY_ROWS_SETTING
from pitchlab.schemas import INPUT_TABLES
from pitchlab.streaming.replay import PARTS_SETTING

FEED_START = datetime(2024, 3, 10, 1, 30)
DUEL, FOUL, FREE_KICK, PASS, SHOT = 1, 2, 3, 8, 10


def stress_session(spark: SparkSession) -> SparkSession:
    """Create a session that exercises large-scale code paths on tiny tables.

    It also replays every stream in three batches and uses a time zone with daylight saving time.
    """
    session = spark.newSession()
    for setting, value in {
        HOT_KEY_ROWS_SETTING: "40",
        PARTS_SETTING: "3",
        BUCKET_BYTES_SETTING: "20000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/New_York",
    }.items():
        session.conf.set(setting, value)
    return session


def _to_arrow(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples, given a DDL schema or an input table name."""
    schema = INPUT_TABLES.get(schema, schema)
    struct_type = StructType.fromDDL(schema)
    records = [
        r if isinstance(r, dict) else dict(zip(struct_type.names, r, strict=True))
        for r in rows
    ]
    return spark.createDataFrame(_to_arrow(records, schema), struct_type)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to a directory; omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            _to_arrow(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_event(match_id, player_id, event_type=PASS, tags=(1801,), **overrides) -> dict:
    return {
        "event_no": 1,
        "feed_id": 1,
        "match_id": match_id,
        "player_id": player_id,
        "event_type": event_type,
        "tags": None if tags is None else [{"id": tag} for tag in tags],
        **overrides,
    }


def listed(player_id, **stats) -> dict:
    defaults = dict.fromkeys(("goals", "own_goals", "yellow_cards", "red_cards"), "0")
    return {"player_id": player_id, **defaults, **stats}


def make_team(
    team_id, lineup, bench=(), substitutions=(), side="home", score=0
) -> dict:
    """Build a team sheet. Players are IDs or ``listed`` entries; substitutions are (in, out, minute)."""

    def to_entries(players):
        return [
            player if isinstance(player, dict) else listed(player) for player in players
        ]

    formation = {
        "lineup": to_entries(lineup),
        "bench": to_entries(bench),
        "substitutions": [
            {"player_in": player_in, "player_out": player_out, "minute": minute}
            for player_in, player_out, minute in substitutions
        ],
    }
    return {"team_id": team_id, "side": side, "score": score, "formation": formation}


def make_match_record(match_id, *teams, **overrides) -> dict:
    """Build the record of a played match. By default, higher IDs kick off later."""
    return {
        "record_no": match_id,
        "match_id": match_id,
        "competition_id": 1,
        "season": 2023,
        "gameweek": 1,
        "status": "Played",
        "date_utc": str(datetime(2023, 8, 1, 15) + timedelta(days=match_id % 5000)),
        "label": f"Match {match_id}",
        "teams_data": list(teams),
        **overrides,
    }


def make_player(player_id, role="MD", **overrides) -> dict:
    name = f"Player {player_id}"
    return {
        "player_id": player_id,
        "name": name,
        "role": role,
        "birth_date": "2000-01-01",
        **overrides,
    }


def _camel_case(value):
    if isinstance(value, list):
        return [_camel_case(item) for item in value]
    if isinstance(value, dict):
        return {
            k[0] + k.title().replace("_", "")[1:]: _camel_case(v)
            for k, v in value.items()
        }
    return value


def to_feed_document(row: dict) -> dict:
    """Convert an event or match record to the feed's document format."""
    key_mapping = {"eventNo": "id", "eventType": "eventId", "subType": "subEventId"}
    if "record_no" in row:
        key_mapping = {"matchId": "wyId", "dateUtc": "dateutc"}
    document = {
        key_mapping.get(key, key): value for key, value in _camel_case(row).items()
    }
    document.pop("recordNo", None)
    if document.get("teamsData") is not None:
        document["teamsData"] = {
            f"t{n}": entry for n, entry in enumerate(document["teamsData"])
        }
    return document


def feed(items: list, first_id: int = 1) -> list[dict]:
    """Build feed lines, one second apart, from events, match records or raw text."""
    return [
        {
            "line_id": line_id,
            "feed_id": 1,
            "sent_at": FEED_START + timedelta(seconds=line_id),
            "line": (
                json.dumps(to_feed_document(item)) if isinstance(item, dict) else item
            ),
        }
        for line_id, item in enumerate(items, first_id)
    ]


def requests(bodies: list) -> list[dict]:
    """Build request rows from dicts or raw text, with IDs starting at 1."""
    return [
        {
            "request_id": request_id,
            "body": json.dumps(body) if isinstance(body, dict) else body,
        }
        for request_id, body in enumerate(bodies, 1)
    ]


def make_win_request(team1_players, team2_players, date="2024-03-09") -> dict:
    def make_lineup(name, player_ids):
        return {"name": name} | {
            f"p{slot}": f"Player {id_}" for slot, id_ in enumerate(player_ids)
        }

    return {
        "req_type": 1,
        "date": date,
        "team1": make_lineup("A", team1_players),
        "team2": make_lineup("B", team2_players),
    }
