"""Queries on models built from the full history: age, cold-start clusters, outcomes and impact."""

from pyspark.sql import Column, DataFrame, SparkSession

from pitchlab.functions import alias_columns
from pitchlab.history import History
from pitchlab.jobs.outcomes import run_outcome_training
from pitchlab.operators import age_model, backtest, clustering, estimates, impact
from pitchlab.operators.ratings import player_state
from pitchlab.plans.scratch import materialize, new_scratch_path
from pitchlab.rules import CORRECTED

# Names of the six clustering features under the classic rules.
_FEATURES = (
    "own_goals",
    "contribution",
    "goals",
    "pass_percent",
    "fouls_x100",
    "rating",
)


def feature_columns() -> list[Column]:
    """Return one named column per element of the ``features`` array."""
    return alias_columns(
        **{name: f"features[{index}]" for index, name in enumerate(_FEATURES)}
    )


def rating_by_age(spark: SparkSession, data: str) -> DataFrame:
    """Return every rating with the player's age on the match date.

    This is the age model's input. Ratings with an unparseable match or birth date are dropped.
    """
    return History(spark, data).age_points.select(
        "player_id", "match_id", "role", "age", "rating"
    )


def split_ratings(spark: SparkSession, data: str) -> DataFrame:
    """Split ratings into training and test sets for the age model.

    The 70/30 split depends only on ids, so it is deterministic across runs.
    """
    return age_model.split_ratings(rating_by_age(spark, data))


def fit_age_model(spark: SparkSession, data: str) -> DataFrame:
    """Fit a linear regression of rating on age.

    Returns one row. Win predictions use this model instead of each player's own rating.
    """
    return age_model.fit_age_model(History(spark, data).age_points)


def evaluate_age_model(spark: SparkSession, data: str) -> DataFrame:
    """Evaluate the age model on its training and test sets.

    Shows how reliable the ratings behind win probabilities are. Always returns one row per split.
    """
    samples = materialize(rating_by_age(spark, data))
    return age_model.evaluate_age_model(samples, age_model.train_age_model(samples))


def age_lines_by_role(spark: SparkSession, data: str) -> DataFrame:
    """Fit a linear regression of rating on age for each competition and role.

    Shows where ratings decline fastest with age. Uses all rows, with no train/test split.
    """
    return age_model.fit_age_models_by_role(History(spark, data).age_points)


def approx_rating_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Compute approximate rating quantiles for each role and age.

    Shows variation the age model does not capture. The minimum and maximum are exact, and deciles
    have a rank error of at most 0.05 percent.
    """
    return estimates.approx_rating_quantiles(History(spark, data).age_points)


def _clustered_players(spark: SparkSession, data: str) -> DataFrame:
    history = History(spark, data)
    return clustering.cluster_players(
        player_state(history.tables.players, history.profiles)
    )


def cluster_players(spark: SparkSession, data: str) -> DataFrame:
    """Group all registered cold-start players into five clusters.

    A single k-means model gives an overview of players with fewer than five matches.
    """
    return _clustered_players(spark, data).select(
        "player_id", *feature_columns(), "cluster"
    )


def cluster_quality(spark: SparkSession, data: str) -> DataFrame:
    """Compute the centroids, sizes and silhouette scores of the cold-start clusters.

    Measures cluster separation. The silhouette score is undefined for a single cluster.
    """
    return clustering.evaluate_clusters(_clustered_players(spark, data))


def backtest_win_chances(spark: SparkSession, data: str) -> DataFrame:
    """Backtest the corrected predictor's win probabilities, training on earlier seasons only.

    Each match is predicted from its actual starters, so the mean squared error is a fair
    out-of-sample score. The first season has no model.
    """
    history = History(spark, data, CORRECTED)
    return backtest.backtest_win_chances(
        history.rosters, history.scored, history.tables.players
    )


def win_chance_calibration(spark: SparkSession, data: str) -> DataFrame:
    """Compute the observed home win rate per five-point bin of backtested win probability.

    Shows how well the probabilities are calibrated. A draw counts as half a win, and the row
    with a null ``band`` holds the overall score.
    """
    return backtest.evaluate_calibration(backtest_win_chances(spark, data))


def learn_match_outcomes(spark: SparkSession, data: str) -> DataFrame:
    """Predict home win, draw and away win probabilities for each match.

    Fits a logistic regression on pre-match differences in rating, chemistry and cold-start
    starters. The latest season is held out for testing, and the rest are used for training.
    """
    return run_outcome_training(spark, data, new_scratch_path(spark, "outcomes"))


def player_impact(spark: SparkSession, data: str) -> DataFrame:
    """Estimate each player's effect on goal margin, adjusted for team-mates, opponents and venue.

    Fits one ridge regression over all decided matches. It uses no events, so it is an independent
    check on the ratings. Estimates for players with few minutes shrink towards 0.
    """
    return impact.player_impact(History(spark, data).rosters)
