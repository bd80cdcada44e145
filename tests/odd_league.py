"""Generate a small synthetic league with as much skew and dirty data as the schemas allow.

One player appears on nearly every team sheet, one match and one duplicated event account
for a large share of all events, one team sheet and one squad are oversized, and IDs reach
the limits of their data type. All malformed text is intentional.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import (
    make_event,
    feed,
    listed,
    make_player,
    make_match_record,
    requests,
    make_team,
    make_win_request,
    write_tables,
)

SKEWED_PLAYER_ID = 0
ROLES = [
    "GK",
    "DF",
    "DF",
    "DF",
    "MD",
    "MD",
    "FW",
    "DF",
    "MD",
    "MD",
    "FW",
    "GK",
    "DF",
    "MD",
    "FW",
]
SQUADS_BY_TEAM = {
    1: list(range(100, 115)),
    2: list(range(200, 215)),
    -3: list(range(-315, -300)),
    2**62: list(range(2**63 - 15, 2**63)),
}
OVERSIZED_SQUAD_IDS = list(range(1000, 1090))
NEW_PLAYER_IDS = list(range(500, 515))


def _make_team_sheet(rng: random.Random, team_id: int, side: str) -> dict:
    def make_entry(player_id):
        stat_values = ["0"] * 12 + [
            "1",
            "2",
            "67",
            "null",
            "",
            None,
            "-1",
            "1234567890",
            " 1",
        ]
        stat_names = "goals", "own_goals", "yellow_cards", "red_cards"
        return listed(
            player_id, **{name: rng.choice(stat_values) for name in stat_names}
        )

    starters = SQUADS_BY_TEAM[team_id][:11]
    bench = [*SQUADS_BY_TEAM[team_id][11:], SKEWED_PLAYER_ID]
    if rng.random() < 0.2:
        starters[rng.randrange(11)] = rng.choice([None, 101, 203, 999, *NEW_PLAYER_IDS])
    substitutions = [
        (rng.choice([*bench, None]), rng.choice(starters + bench), minute)
        for minute in rng.sample(
            [0, 30, 46, 60, 75, 88, 90, 93, None], rng.randrange(5)
        )
    ]
    score = rng.choice([0, 0, 1, 1, 2, 3] * 3 + [None])
    sheet = make_team(
        team_id,
        map(make_entry, starters),
        map(make_entry, bench),
        substitutions,
        side,
        score,
    )
    corruption_case = rng.randrange(45)
    if corruption_case < 3:
        sheet[("team_id", "side", "formation")[corruption_case]] = None
    elif corruption_case < 6:
        sheet["formation"][
            ("lineup", "bench", "substitutions")[corruption_case - 3]
        ] = None
    elif corruption_case < 9:
        sheet["formation"][
            ("lineup", "bench", "substitutions")[corruption_case - 6]
        ].append(None)
    return None if corruption_case == 9 else sheet


def _make_match_record(
    rng: random.Random, match_id: int, season: int, week: int
) -> dict:
    home, away = rng.sample(list(SQUADS_BY_TEAM), 2)
    kickoff = str(datetime(season, 8, 6, 15) + timedelta(weeks=3 * week))
    edge_case_dates = [
        None,
        "TBD",
        kickoff[:10],
        "2023-02-30 15:00:00",
        "2023-03-12 02:30:00",
    ]
    return make_match_record(
        match_id,
        *rng.sample(
            [_make_team_sheet(rng, home, "home"), _make_team_sheet(rng, away, "away")],
            2,
        ),
        competition_id=rng.choice([1, 1, 1, 2]),
        season=season,
        gameweek=rng.choice([week] * 9 + [None]),
        status=rng.choice(["Played"] * 12 + ["Postponed", None]),
        date_utc=rng.choice([kickoff] * 20 + edge_case_dates),
        label=rng.choice([f"{home} - {away}"] * 9 + [None]),
        winner=rng.choice([str(home), str(away), "0", "draw", None, "9" * 30]),
        duration="Regular",
        venue=rng.choice(["Ground", "", None]),
    )


def _make_events(
    rng: random.Random, match_id: int | None, player_ids: list, num_events: int
) -> list[dict]:
    def make_tags():
        tag_ids = rng.choices(
            [101, 102, 302, 702, 5, None] + [701, 1801] * 5, k=rng.randrange(5)
        )
        return rng.choice([tag_ids] * 15 + [None])

    return [
        make_event(
            match_id,
            rng.choice([*player_ids, SKEWED_PLAYER_ID, SKEWED_PLAYER_ID, None, 777]),
            rng.choice([1, 1, 2, 3, 8, 8, 8, 10, 9, 77, None]),
            make_tags(),
            team_id=rng.choice([*SQUADS_BY_TEAM, None]),
            sub_type=rng.choice([35, 30, None]),
            feed_id=rng.choice([1, 1, 1, 2]),
            match_period=rng.choice(["1H", None]),
            event_sec=rng.choice([12.5, None]),
        )
        for _ in range(num_events)
    ]


def _get_listed_player_ids(match: dict) -> list:
    formations = (sheet["formation"] for sheet in match["teams_data"] or [] if sheet)
    player_lists = (
        f[field] or [] for f in formations if f for field in ("lineup", "bench")
    )
    return [
        entry["player_id"] for entries in player_lists for entry in entries if entry
    ]


def _make_match_history(rng: random.Random) -> tuple[list[dict], list[dict]]:
    match_ids = rng.sample(range(-20, 400), 60) + [2**63 - 1]
    matches = [
        _make_match_record(rng, id_, 2021 + n % 3, n % 11)
        for n, id_ in enumerate(match_ids)
    ]
    matches += [
        make_match_record(1000, make_team(9, OVERSIZED_SQUAD_IDS)),
        make_match_record(
            1001,
            make_team(5, NEW_PLAYER_IDS[:11]),
            make_team(5, NEW_PLAYER_IDS[11:], side="away"),
        ),
        make_match_record(1002, make_team(7, [700])),
        make_match_record(1003, teams_data=None),
        make_match_record(1004),
    ]
    events = []
    for match in matches[3:]:
        player_ids = _get_listed_player_ids(match)
        events += _make_events(rng, match["match_id"], player_ids, 12 * len(player_ids))
    events += _make_events(rng, None, [100], 5) + _make_events(
        rng, 5555, [100, 101], 20
    )
    events += _make_events(
        rng, match_ids[10], _get_listed_player_ids(matches[10]), 10_000
    )
    events = [row | {"event_no": 7 * index - 100} for index, row in enumerate(events)]
    events += [events[0]] * 15_000 + rng.sample(events, 50)
    rng.shuffle(events)
    updated_matches = [_make_match_record(rng, id_, 2023, 1) for id_ in match_ids[:5]]
    raw_records = matches + [matches[7]] * 45 + updated_matches
    records = [match | {"record_no": index} for index, match in enumerate(raw_records)]
    rng.shuffle(records)
    return events, records


def _make_feed_lines(rng: random.Random, records: list[dict]) -> list[dict]:
    messages = []
    for match in [
        _make_match_record(rng, 2000 + n, 2024, n % 7) for n in range(12)
    ] + records[:3]:
        player_ids = _get_listed_player_ids(match)
        lines = _make_events(rng, match["match_id"], player_ids, 2 * len(player_ids))
        lines.insert(rng.choice([0, 0, len(lines)]), match)
        messages += lines
    messages += _make_events(rng, 6666, [100], 9) + _make_events(rng, None, [100], 3)
    messages = [
        (
            message | {"event_no": rng.choice([index] * 20 + [None])}
            if "event_no" in message
            else message
        )
        for index, message in enumerate(messages)
    ]
    late_messages = [messages.pop(rng.randrange(len(messages))) for _ in range(60)] + [
        messages.pop(0)
    ]
    messages += [
        *late_messages,
        *rng.sample(messages, 30),
        _make_match_record(rng, 2003, 2024, 0),
    ]
    messages += [
        None,
        "",
        "  ",
        "[]",
        "7",
        "{}",
        '{"status": "ok"}',
        '{"eventId": 8, "tags": [',
    ]
    messages += [
        '{"eventId": "8", "subEventId": "", "tags": [4, {"id": 101}], "matchId": 2001}'
    ]
    lines = feed(messages)
    for line in lines:
        line["feed_id"] = rng.choice([1, 1, 2])
        line["sent_at"] += timedelta(
            minutes=rng.choice([0] * 8 + [10, 25, 45, 61, -3000])
        )
    return lines + [lines[5] | {"line_id": 10**12 + index} for index in range(300)]


def _make_players(rng: random.Random) -> list[dict]:
    def make_birth_date():
        date = f"{rng.randrange(1985, 2005)}-0{rng.randrange(1, 10)}-11"
        return rng.choice([date] * 5 + ["1996-02-29"])

    squads = [*SQUADS_BY_TEAM.values(), NEW_PLAYER_IDS]
    players = [
        make_player(id_, ROLES[n], birth_date=make_birth_date())
        for ids in squads
        for n, id_ in enumerate(ids)
    ]
    edge_case_dates = [None, "", "1999-02-30", "11/01/1999", "1999-1-1", "2031-01-01"]
    players += [
        make_player(
            id_,
            rng.choice([*ROLES, "md", None]),
            birth_date=rng.choice([make_birth_date(), *edge_case_dates]),
        )
        for id_ in OVERSIZED_SQUAD_IDS
    ]
    name_variants = ["René Roe", "Rene\u0301 Roe", " rené  ROE ", "Rene Roe", None, ""]
    players += [
        make_player(3000 + n, name=name)
        for n, name in enumerate(name_variants + ["Same"] * 50)
    ]
    return [
        *players,
        make_player(SKEWED_PLAYER_ID),
        make_player(4000, "GK", name="Player 101"),
    ]


def _make_requests(rng: random.Random, records: list[dict]) -> list[dict]:
    def make_lineup():
        squads = [rng.choice([*SQUADS_BY_TEAM.values(), NEW_PLAYER_IDS])] * rng.choice(
            [1, 9]
        ) + [NEW_PLAYER_IDS]
        return [
            rng.choice(squads)[slot]
            for slot in [*range(7), *rng.sample(range(7, 15), 4)]
        ]

    dates = ["2024-03-09"] * 9 + [
        "2023-02-28",
        "2400-01-01",
        "1700-01-01",
        "2024-02-30",
        None,
    ]
    bodies = [
        make_win_request(make_lineup(), make_lineup(), rng.choice(dates))
        for _ in range(60)
    ]
    squad = SQUADS_BY_TEAM[1]
    bodies += [make_win_request(squad[:11], SQUADS_BY_TEAM[2][:11])] * 45
    edge_case_lineups = [
        [],
        squad[:10],
        squad[:12],
        *(squad[:10] + [last_id] for last_id in (100, 424242, 1001)),
    ]
    bodies += [make_win_request(squad[:11], lineup) for lineup in edge_case_lineups]
    bodies += [
        {"req_type": 1},
        {"req_type": 1, "team1": 4, "team2": {"x": None, "y": 5}},
    ]
    names = (
        [f"Player {id_}" for id_ in [*squad, *OVERSIZED_SQUAD_IDS[:9], 4242]]
        + ["Same"] * 45
        + [None]
    )
    names += ["RENE\u0301 ROE", "Reén Roe", "ené Roe"]
    names += ["Sme", "aSme", "Sames", "Smae ", "Sa", "x", " "]
    bodies += [{"req_type": 2, "name": name} for name in names]
    bodies += [
        {"date": (r["date_utc"] or "")[:10], "label": r["label"]} for r in records
    ]
    bodies += [
        {"req_type": req_type, "date": "2023-01-01"}
        for req_type in (None, "2", 3, 1.0, True)
    ]
    bodies += [
        None,
        "",
        "[1]",
        '{"date": ',
        {},
        {"date": None},
        '{\n\t"req_type": 2,\n}',
    ]
    return requests(bodies)


def _make_register_lines(rng: random.Random) -> list[dict]:
    updates = [
        f"{rng.choice([100, 101, 9000, 9001])},{rng.choice(['Ann', 'Bo', ''])},,1990-01-0{n % 3},7"
        for n in range(60)
    ]
    header = "Id,name,role,birthDate,shirt"
    ragged_rows = ['"Doe, ""J""",1.8,102,2001-02-03,x', " A ,9999999999"]
    files = [
        ("players", [header, *updates, "", None, header]),
        ("players", ["name,height,Id,birthDate", *ragged_rows]),
        ("players", [None, "1,No Header"]),
        (
            "players",
            ["Id,name,birthDate", "103,Player 103,2001-2-3", f"{2**63},Big,2001-02-03"],
        ),
        ("teams", ["name,Id", "New,77", '"A, B & C",1', ",2", "Twice,77", "Bad,x"]),
        ("teams", ["Id,name", "77,Newer", "77,Ignored", "9,Club 9", "5"]),
    ]
    return [
        {"file_id": file_id, "line_no": line_no, "kind": kind, "line": line}
        for file_id, (kind, lines) in enumerate(files)
        for line_no, line in enumerate(lines, 1 + file_id % 2)
    ]


def write_edge_case_league(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    events, records = _make_match_history(rng)
    teams = [{"team_id": id_, "name": f"Club {id_}"} for id_ in (1, 9, 2**62)]
    return write_tables(
        output_dir,
        match_events=events,
        match_records=records,
        feed_lines=_make_feed_lines(rng, records),
        players=_make_players(rng),
        teams=[*teams, {"team_id": 2, "name": None}],
        register_lines=_make_register_lines(rng),
        requests=_make_requests(rng, records),
    )
