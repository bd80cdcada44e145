"""Queries on player pairs, the chemistry graph and line-ups."""

from pyspark.sql import DataFrame, SparkSession

from pitchlab.history import History
from pitchlab.operators import careers, chemistry, lineups, network, play, units
from pitchlab.operators.ratings import STATE_INPUTS
from pitchlab.plans.actions import run_concurrently
from pitchlab.plans.scratch import materialize
from pitchlab.rules import CORRECTED
from pitchlab.sources.tables import Tables


def chemistry_deltas(spark: SparkSession, data: str) -> DataFrame:
    """Compute the chemistry change for each pair of rated players in each match.

    Breaks down a pair's chemistry by match. Includes pairs of opponents and self-pairs.
    """
    return chemistry.chemistry_deltas(History(spark, data).saved_profiles()).drop(
        "a", "b"
    )


def pair_chemistry(spark: SparkSession, data: str) -> DataFrame:
    """Compute chemistry for every pair of players who have shared a match.

    Chemistry is 0.5 plus the sum of the pair's deltas, unbounded. Missing pairs default to 0.5.
    """
    return chemistry.pair_chemistry(History(spark, data).saved_profiles())


def pair_chemistry_corrected(spark: SparkSession, data: str) -> DataFrame:
    """Compute chemistry for every pair who played in the same match, under the corrected rules.

    Excludes unused substitutes and self-pairs.
    """
    return chemistry.pair_chemistry(
        History(spark, data, CORRECTED).saved_profiles(), CORRECTED
    )


def best_partners(spark: SparkSession, data: str) -> DataFrame:
    """Return each player's top three team-mates by chemistry.

    A partner must have been a team-mate at least once; chemistry covers all shared matches.
    """
    history = History(spark, data)
    team_mates = chemistry.team_mate_chemistry(history.saved_profiles())
    return careers.best_partners(team_mates, history.tables.players)


def passing_links(spark: SparkSession, data: str) -> DataFrame:
    """Count completed passes from each player to each team-mate.

    Chemistry is inferred from ratings alone; this shows which pairs actually interact in play.
    """
    return play.passing_links(Tables(spark, data).events)


def _build_chemistry_graph(
    spark: SparkSession, data: str
) -> tuple[DataFrame, DataFrame]:
    profiles = History(spark, data).saved_profiles()
    edges = network.build_team_mate_edges(chemistry.team_mate_chemistry(profiles))
    return profiles.select("player_id").distinct(), edges


def chemistry_groups(spark: SparkSession, data: str) -> DataFrame:
    """Find connected components of regular team-mates with good chemistry.

    An edge requires five matches together and chemistry above the initial value. Transfers link
    clubs into one component, which is identified by its lowest player id.
    """
    return network.chemistry_groups(*_build_chemistry_graph(spark, data))


def chemistry_influence(spark: SparkSession, data: str) -> DataFrame:
    """Compute each player's centrality in the graph of pairs with good chemistry.

    Uses weighted PageRank: scores average 1 within a component, and isolated players score 0.15.
    """
    return network.chemistry_influence(*_build_chemistry_graph(spark, data))


def chemistry_communities(spark: SparkSession, data: str) -> DataFrame:
    """Detect communities within the connected components of the chemistry graph.

    Poor chemistry counts against grouping two players, so a league-wide component splits into
    communities of roughly squad size or smaller.
    """
    return network.chemistry_communities(*_build_chemistry_graph(spark, data))


def lineup_strength_before_match(spark: SparkSession, data: str) -> DataFrame:
    """Return the pre-match rating and chemistry of every starting line-up.

    No data leaks from the match itself or later ones, so the rows can train or test a model.
    """
    return History(spark, data).lineup_strengths


def best_lineup(spark: SparkSession, data: str) -> DataFrame:
    """Select a strong valid line-up from each club's current players, under the corrected rules.

    Strength is mean rating times mean chemistry. The result is a local optimum: no single swap
    improves it, and it is at least as strong as the highest-rated line-up.
    """
    history = History(spark, data, CORRECTED)
    return lineups.best_lineup(
        history.saved_profiles(*STATE_INPUTS), history.tables.players
    )


def starting_units(spark: SparkSession, data: str) -> DataFrame:
    """Find groups of players who often start together, with their results and mean chemistry.

    A unit has three or more players and five or more matches. Units may overlap or contain each
    other. Chemistry uses the corrected rules.
    """
    history = History(spark, data, CORRECTED)
    frequent_units, profiles = run_concurrently(
        spark,
        lambda: materialize(units.starting_units(history.rosters)),
        history.saved_profiles,
    )
    pairs = chemistry.pair_chemistry(
        profiles, CORRECTED, units.unit_pairing_groups(frequent_units)
    )
    return units.with_mean_chemistry(frequent_units, materialize(pairs))
