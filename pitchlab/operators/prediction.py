"""Winning chances of two line-ups, from their chemistry and their age-predicted ratings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.functions.dates import age_on
from pitchlab.functions.scores import win_chance
from pitchlab.operators.age_model import (
    NO_MODEL,
    AgeModel,
    rating_by_age,
    train_age_model,
)
from pitchlab.operators.chemistry import PAIR_KEY, pair_chemistry
from pitchlab.operators.clustering import build_member_features, cluster_request_players
from pitchlab.operators.requests import SIDE_KEY, valid_members
from pitchlab.plans.groups import explode_member_pairs
from pitchlab.plans.scratch import materialize
from pitchlab.plans.skew import SkewStats, salted_join, compute_skew_stats
from pitchlab.rules import (
    CLASSIC,
    CLUSTERS,
    LINEUP_SIZE,
    RETIREMENT_RATING,
    START_CHEMISTRY,
    Rules,
)

# A request gets the first of these that applies to either side.
STATUSES = ("unknown_player", "invalid_team", "no_model", "retired_player", "ok")


def requested_chemistry(
    sides: DataFrame, profiles: DataFrame, rules: Rules = CLASSIC
) -> DataFrame:
    """Enough of ``pair_chemistry`` to cover the pairs inside the valid line-ups."""
    among = sides.filter("valid").selectExpr(
        "explode(members.player_id) AS player_id", "team AS circle"
    )
    return pair_chemistry(profiles, rules, among)


def _lineup_pairs(lineups: DataFrame, rules: Rules) -> DataFrame:
    return explode_member_pairs(
        lineups.select(*SIDE_KEY, "members"), rules.distinct_pairs
    ).selectExpr("*", "a.player_id AS player_a", "b.player_id AS player_b")


def squad_pairs(
    sides: DataFrame,
    chemistry: DataFrame,
    rules: Rules = CLASSIC,
    clusters: DataFrame | None = None,
) -> DataFrame:
    """The pairs among the eleven players of each valid side, with their ``chemistry``.

    A pair that is not ``known`` has the starting value.

    Args:
        clusters: The result of ``request_clusters``, if the structs ``a`` and ``b``
            should also hold each player's ``cluster`` and ``cold_start``.
    """
    pairs = _lineup_pairs(sides.filter("valid"), rules)
    # Only hot players can form a hot pair, and there are six times fewer of them to count.
    has_hot_players = compute_skew_stats(valid_members(sides), ["player_id"]).hot_hashes
    census = (
        compute_skew_stats(pairs, PAIR_KEY)
        if has_hot_players
        else SkewStats(tuple(PAIR_KEY))
    )
    if clusters is not None:
        members = "sort_array(collect_list(struct(player_id, cluster, cold_start)))"
        pairs = _lineup_pairs(
            clusters.groupBy(*SIDE_KEY).agg(*alias_columns(members=members)), rules
        )
    return (
        salted_join(pairs, chemistry.select(*PAIR_KEY, "chemistry"), census)
        .withColumn("known", F.expr("chemistry IS NOT NULL"))
        .fillna({"chemistry": START_CHEMISTRY})
    )


def squad_chemistry(pairs: DataFrame) -> DataFrame:
    """The mean of each side's ``squad_pairs``."""
    return pairs.groupBy(*SIDE_KEY).agg(
        *alias_columns(known_pairs="count_if(known)", squad_chemistry="avg(chemistry)")
    )


def chemistry_terms(
    sides: DataFrame, profiles: DataFrame, chemistry: DataFrame, rules: Rules = CLASSIC
) -> DataFrame:
    """Each valid side's chemistry ``coefficient`` and the two terms that it averages.

    ``core`` is the mean over the side's pairs. ``cluster_chemistry`` combines the means
    inside each of the ``clusters`` that its cold-start ``members`` fall in.
    """
    clusters = cluster_request_players(
        build_member_features(valid_members(sides), profiles, rules)
    )
    in_core = "NOT (a.cold_start OR b.cold_start)" if rules.established_core else "true"
    # Pairs of one request are scattered after the join, so one shuffle gathers them
    # for all the sums that follow.
    pairs = (
        squad_pairs(sides, chemistry, rules, clusters)
        .select(
            *SIDE_KEY,
            "chemistry",
            *alias_columns(
                in_core=in_core,
                cluster="if(a.cluster = b.cluster, a.cluster, NULL)",
                alone="player_a = player_b",
            ),
        )
        .repartition("request_id")
    )
    per_cluster = pairs.groupBy(*SIDE_KEY, "cluster").agg(
        *alias_columns(
            core_sum="sum(chemistry) FILTER (WHERE in_core)",
            core_pairs="count_if(in_core)",
            members="count_if(alone AND cluster IS NOT NULL)",
            mean="if(cluster IS NULL, NULL, avg(chemistry))",
        )
    )
    both_terms = "(core + cluster_chemistry) / 2"
    if rules.skip_empty_terms:
        core = "try_divide(sum(core_sum), sum(core_pairs))"
        cluster_term = "avg(mean)"
        coefficient = (
            f"coalesce({both_terms}, core, cluster_chemistry, {START_CHEMISTRY}D)"
        )
    else:
        core = "coalesce(try_divide(sum(core_sum), sum(core_pairs)), 0D)"
        cluster_term = f"coalesce(sum(mean), 0D) / {CLUSTERS}"
        coefficient = both_terms
    terms = alias_columns(
        core=core,
        members="sum(members)",
        clusters="count(mean)",
        cluster_chemistry=cluster_term,
    )
    return (
        per_cluster.groupBy(*SIDE_KEY)
        .agg(*terms)
        .withColumn("coefficient", F.expr(coefficient))
    )


def rate_sides(sides: DataFrame, line: AgeModel) -> DataFrame:
    """Give each of ``validate_squads`` its mean predicted ``rating`` and its request's status."""
    predicted = F.transform(
        "members", lambda member: line.predict(age_on("day", member["born"]))
    )
    own_status = f"""CASE
        WHEN status <> 'ok' THEN status
        WHEN exists(predicted, rating -> rating IS NULL) THEN 'no_model'
        WHEN array_min(predicted) < {RETIREMENT_RATING}D THEN 'retired_player'
        ELSE 'ok' END"""
    first_status = F.expr(f"min_by(status, array_position(array{STATUSES}, status))")
    return (
        sides.withColumn("predicted", predicted)
        .withColumn("status", F.expr(own_status))
        .select(
            *SIDE_KEY,
            "day",
            "team",
            "members",
            *alias_columns(
                status=first_status.over(Window.partitionBy("request_id")),
                rating=f"aggregate(predicted, 0D, (sum, rating) -> sum + rating) / {LINEUP_SIZE}",
            ),
        )
        .withColumn("valid", F.expr("status = 'ok'"))
    )


def _pivot_sides(**values: str) -> dict[str, str]:
    return {
        f"{name}{side}": f"max({value}) FILTER (WHERE side = {side})"
        for name, value in values.items()
        for side in (1, 2)
    }


def team_strength(
    rated: DataFrame, terms: DataFrame, rules: Rules = CLASSIC
) -> DataFrame:
    """One row per request, with both sides' strengths and chances; numbers are null unless ok.

    Args:
        rated: The result of ``rate_sides``.
        terms: The result of ``chemistry_terms``.
    """
    requests = rated.groupBy("request_id").agg(
        *alias_columns(
            status="max(status)",
            **_pivot_sides(team="team", rating="if(valid, rating, NULL)"),
        )
    )
    coefficients = terms.groupBy("request_id").agg(
        *alias_columns(**_pivot_sides(core="core", coefficient="coefficient"))
    )
    second = "coefficient2" if rules.own_coefficient else "coefficient1"
    return (
        requests.join(coefficients, "request_id", "left")
        .select(
            "*",
            *alias_columns(
                strength1="coefficient1 * rating1", strength2=f"{second} * rating2"
            ),
        )
        .withColumn("chance1", win_chance("strength1", "strength2", rules))
        .withColumn("chance2", F.expr("100 - chance1"))
    )


def predict_win(
    sides: DataFrame,
    players: DataFrame,
    profiles: DataFrame,
    rules: Rules = CLASSIC,
    chemistry: DataFrame | None = None,
    line: AgeModel | None = None,
) -> DataFrame:
    """Answer all win requests with one age model and a fixed number of jobs.

    Args:
        sides: The result of ``validate_squads``.
        profiles: A stored or materialized ``rating_history``; it is read several times.
        chemistry: The stored ``pair_chemistry``. Without it, the pairs needed are computed.
        line: A fitted age model. With it, only the requested players' profiles are needed.
    """
    line = line or train_age_model(rating_by_age(profiles, players))
    rated = materialize(rate_sides(sides, line))
    answerable = rated.limit(0) if line == NO_MODEL else rated
    if chemistry is None:
        chemistry = requested_chemistry(answerable, profiles, rules)
    return team_strength(
        rated, chemistry_terms(answerable, profiles, chemistry, rules), rules
    )
