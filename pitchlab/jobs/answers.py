"""Answer a DataFrame of requests from the league store and write the answers as JSON."""

from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.functions.text import KEEP_NULLS_OPTIONS
from pitchlab.jobs.league import fixture_key, open_existing_store, resolve_rules
from pitchlab.jobs.revisions import read_pairs_among
from pitchlab.operators.age_model import (
    NO_MODEL,
    AgeModel,
    AgeSufficientStats,
    rating_by_age,
)
from pitchlab.operators.prediction import predict_win
from pitchlab.operators.reports import (
    PROFILE_FIGURES,
    REPORT_FIELDS,
    match_report,
    player_profile,
)
from pitchlab.operators.requests import (
    read_requests,
    explode_request_squads,
    resolve_players,
    valid_members,
    validate_squads,
)
from pitchlab.plans.actions import run_concurrently
from pitchlab.plans.narrowing import KeyFilter
from pitchlab.plans.scratch import materialize
from pitchlab.plans.skew import compute_skew_stats
from pitchlab.session import COPARTITIONED_JOIN_SETTINGS, settings_for_now
from pitchlab.sources.exports import ResumableExport, fingerprint
from pitchlab.sources.files import read_request_files
from pitchlab.sources.folders import Folder
from pitchlab.sources.league import CHEMISTRY, FIXTURES, MATCHES, PAIR_CHANGES, PROFILES
from pitchlab.sources.store import Version

ANSWERED_KINDS = ("win", "profile", "match")
UNANSWERED = "unanswered"
# Export subdirectory that stages each kind's rejected requests until all kinds have finished.
_REJECTION_COLUMN = "_refused"


def _nest_results(results: DataFrame, kind: str, *fields: Column | str) -> DataFrame:
    columns = alias_columns(kind=F.lit(kind), answer=F.struct(*fields))
    return materialize(results.select("request_id", "status", *columns))


def _parse_requests(requests: DataFrame) -> DataFrame:
    """Parse and materialize the requests, preserving the ``file`` column if present."""
    passthrough_columns = ["file"] if "file" in requests.columns else []
    return materialize(read_requests(requests, *passthrough_columns))


def _get_unanswered_requests(
    parsed: DataFrame, rejected_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Return the status of each unsupported or rejected request."""
    columns = [
        name for name in ("request_id", "kind", "file") if name in parsed.columns
    ]
    unsupported = parsed.filter(f"kind NOT IN {ANSWERED_KINDS}").selectExpr(
        *columns, "'unsupported' AS status"
    )
    return reduce(DataFrame.unionByName, rejected_dfs, unsupported)


def _require_chemistry(version: Version) -> None:
    if PAIR_CHANGES.name in version.folders:
        raise ValueError(
            f"{version.location} keeps no chemistry; name the store that does"
        )


class AnswerStores:
    """The league store and an optional separate chemistry store maintained by a second stream.

    A separate chemistry store lags behind the ratings. It is always read with the last league
    version it has aggregated, so answers match those of a single store at that version.

    Attributes:
        pairs: The store that holds the chemistry. Its versions determine what can be queried.
    """

    def __init__(
        self, spark: SparkSession, location: str, chemistry: str | None = None
    ):
        self._league = open_existing_store(spark, location)
        self.pairs = (
            open_existing_store(spark, chemistry) if chemistry else self._league
        )
        _require_chemistry(self.pairs.current)
        upstream_path = self.pairs.current.notes.get("league")
        if chemistry and upstream_path != Folder(spark, location).full_path:
            raise ValueError(f"{chemistry} does not hold the chemistry of {location}")

    def league_for(self, pairs_version: Version) -> Version:
        """Return the league store version that corresponds to ``pairs_version``."""
        is_separate_store = self.pairs is not self._league
        return (
            self._league.version(pairs_version.notes["league_version"])
            if is_separate_store
            else pairs_version
        )


@dataclass
class RequestHandler:
    """Answers requests from a league store version, reading only the requested players.

    Attributes:
        league: The version to query. May be set to a later version between calls.
        pairs: The corresponding chemistry version, if chemistry is stored separately.
    """

    league: Version
    players: DataFrame
    teams: DataFrame
    pairs: Version | None = None
    _fitted: tuple[Version, AgeSufficientStats] | None = field(default=None, init=False)

    def __post_init__(self) -> None:
        _require_chemistry(self.pairs or self.league)

    def answer(self, requests: DataFrame) -> dict[str, DataFrame]:
        """The nested answers of each kind, and as ``UNANSWERED`` the status of all other requests.

        Args:
            requests: Rows of ``request_id`` and JSON ``body``. Their ``file``, if any, is kept.
        """
        parsed = _parse_requests(requests)
        actions = (partial(self.answer_kind, parsed, kind) for kind in ANSWERED_KINDS)
        answered_dfs, rejected_dfs = zip(
            *run_concurrently(self.league.spark, *actions), strict=True
        )
        return {
            **dict(zip(ANSWERED_KINDS, answered_dfs)),
            UNANSWERED: _get_unanswered_requests(parsed, rejected_dfs),
        }

    def answer_kind(self, parsed: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
        """Return the answered and rejected requests of one kind, given ``read_requests`` output."""
        handlers = {
            "win": self._wins,
            "profile": self._profiles,
            "match": self._matches,
        }
        results = handlers[kind](parsed.drop("file"))
        if "file" in parsed.columns:
            results = results.join(parsed.select("request_id", "file"), "request_id")
        return results.filter("status = 'ok'"), results.filter("status <> 'ok'").drop(
            "answer"
        )

    def age_line(self) -> AgeModel:
        """Fit the age model on all profiles in the league.

        Later calls are incremental and read only the players whose profiles have changed.
        """

        def compute_stats(
            version: Version, player_filter: KeyFilter | None = None
        ) -> AgeSufficientStats:
            players = player_filter(self.players) if player_filter else self.players
            return AgeSufficientStats.of(
                rating_by_age(version.read(PROFILES, player_filter), players)
            )

        cached_version, stats = self._fitted or (None, None)
        changes = cached_version and self.league.changes_since(cached_version, PROFILES)
        if changes is None:
            stats = compute_stats(self.league)
        elif cached_version != self.league:
            changed_filter = KeyFilter(changes, "player_id")
            stats = stats.replacing(
                compute_stats(cached_version, changed_filter),
                compute_stats(self.league, changed_filter),
            )
        self._fitted = self.league, stats
        return stats.line()

    def _wins(self, requests: DataFrame) -> DataFrame:
        squads = materialize(
            validate_squads(explode_request_squads(requests, self.players))
        )
        player_filter = KeyFilter(valid_members(squads), "player_id")
        pairs_version = self.pairs or self.league
        # Unless player_id is skewed, use a co-partitioned join to avoid shuffling the stored pairs.
        copartitioned = bool(
            pairs_version.shares_of(CHEMISTRY, player_filter)
            and not compute_skew_stats(valid_members(squads), ["player_id"]).hot_hashes
        )
        predictions = predict_win(
            squads,
            self.players,
            self.league.read(PROFILES, player_filter),
            resolve_rules(self.league),
            read_pairs_among(pairs_version, player_filter, copartitioned),
            NO_MODEL if player_filter.listed == [] else self.age_line(),
        )
        probability_columns = alias_columns(
            team1="struct(team1 AS name, chance1 AS `winning chance`)",
            team2="struct(team2 AS name, chance2 AS `winning chance`)",
        )
        with settings_for_now(
            predictions.sparkSession,
            COPARTITIONED_JOIN_SETTINGS if copartitioned else {},
        ):
            return _nest_results(predictions, "win", *probability_columns)

    def _profiles(self, requests: DataFrame) -> DataFrame:
        requested_players = resolve_players(
            requests.filter("kind = 'profile'").select("name"), self.players
        )
        profiles = self.league.read(PROFILES, KeyFilter(requested_players, "player_id"))
        reports = player_profile(
            requests, self.players, profiles, resolve_rules(self.league)
        )
        player_columns = (f"`{name}`" for name in self.players.columns)
        return _nest_results(reports, "profile", *player_columns, *PROFILE_FIGURES)

    def _matches(self, requests: DataFrame) -> DataFrame:
        requested_keys = requests.filter("kind = 'match'").select(fixture_key("date"))
        fixtures = self.league.read(FIXTURES, KeyFilter(requested_keys, "fixture_key"))
        matches = self.league.read(MATCHES, KeyFilter(fixtures, "match_id"))
        reports = match_report(requests, matches, self.players, self.teams)
        return _nest_results(reports, "match", *REPORT_FIELDS)


def answer_requests(
    requests: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    location: str,
    output_dir: str,
    chemistry: str | None = None,
) -> None:
    """Write ``win``, ``profile``, ``match`` and ``unanswered`` directories under ``output_dir``.

    Each request is written to exactly one of them, and an invalid request never affects another.
    Rerunning an interrupted call writes only the missing directories, using the store version
    pinned by the first run.

    Args:
        requests: Rows of ``request_id`` and JSON ``body``.
        location: Path to the league store.
        chemistry: Path to the ``stream_chemistry`` store, if chemistry is stored separately.
    """
    spark = requests.sparkSession
    stores = AnswerStores(spark, location, chemistry)
    tables = {"requests": requests, "players": players, "teams": teams}
    digests = run_concurrently(
        spark, *(partial(fingerprint, df) for df in tables.values())
    )
    store_path = Folder(spark, stores.pairs.location).full_path
    inputs = dict(zip(tables, digests, strict=True), store=store_path)
    export = ResumableExport(
        spark, output_dir, inputs, store_version=stores.pairs.current.number
    )
    if export.has(UNANSWERED):
        return
    pairs_version = stores.pairs.version(export.choices["store_version"])
    handler = RequestHandler(
        stores.league_for(pairs_version), players, teams, pairs_version
    )
    parsed = _parse_requests(requests)

    def write_kind(kind: str) -> DataFrame:
        if not export.has(kind):
            answered, rejected = handler.answer_kind(parsed, kind)
            export.write(
                f"{_REJECTION_COLUMN}/{kind}", rejected.write.format("parquet")
            )
            export.write(
                kind, answered.write.format("json").options(**KEEP_NULLS_OPTIONS)
            )
        return spark.read.parquet(f"{output_dir}/{_REJECTION_COLUMN}/{kind}")

    rejected_dfs = run_concurrently(
        spark, *(partial(write_kind, kind) for kind in ANSWERED_KINDS)
    )
    export.write(
        UNANSWERED, _get_unanswered_requests(parsed, rejected_dfs).write.format("json")
    )


def answer_request_files(
    input_path: str,
    players: DataFrame,
    teams: DataFrame,
    location: str,
    output_dir: str,
    chemistry: str | None = None,
) -> None:
    """Run ``answer_requests`` on a directory or glob; each result includes its source ``file``."""
    requests = read_request_files(players.sparkSession, input_path)
    answer_requests(requests, players, teams, location, output_dir, chemistry)


def answer_profiles(
    requests: DataFrame, players: DataFrame, profiles: DataFrame, output_dir: str
) -> DataFrame:
    """Write profile answers as JSON, including all ``players`` columns, and read them back.

    Args:
        profiles: Output of ``rating_history`` under the classic rules; no store is needed.
    """
    answers = player_profile(read_requests(requests), players, profiles).select(
        "request_id",
        "status",
        *(f"`{name}`" for name in players.columns),
        *PROFILE_FIGURES,
    )
    answers.write.options(**KEEP_NULLS_OPTIONS).json(output_dir)
    return requests.sparkSession.read.json(output_dir, answers.schema)


def read_answers(
    spark: SparkSession, output_dir: str, with_file: bool = False
) -> DataFrame:
    """Read all output of ``answer_requests``, with each ``answer`` as a JSON string."""
    paths = [f"{output_dir}/{name}" for name in (*ANSWERED_KINDS, UNANSWERED)]
    key_field = "file string" if with_file else "request_id bigint"
    return spark.read.json(
        paths, f"{key_field}, kind string, status string, answer string"
    )
