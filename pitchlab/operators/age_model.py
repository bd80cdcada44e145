"""The age model: an ordinary least squares regression of rating on age."""

from dataclasses import astuple, dataclass
from fractions import Fraction
from operator import add, sub
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.functions import Expr, to_column, alias_columns
from pitchlab.functions.dates import age_on
from pitchlab.functions.text import to_day
from pitchlab.plans.skew import SkewStats, lookup_join
from pitchlab.rules import RETIREMENT_RATING, TRAINING_TENTHS

SPLITS = {"train": "training", "test": "NOT training"}


@dataclass(frozen=True)
class AgeModel:
    """A fitted linear model. Both coefficients are ``None`` if there was no training data."""

    slope: float | None
    intercept: float | None

    def predict(self, age: Expr) -> Column:
        """Predict the rating at an age; null if the age is null or the model is unfitted."""
        return to_column(age).cast("double") * self.slope + self.intercept


NO_MODEL = AgeModel(None, None)


def rating_by_age(
    profiles: DataFrame, players: DataFrame, skew_stats: SkewStats | None = None
) -> DataFrame:
    """Join each rating with the player's ``role`` and ``age`` on match day.

    Rows without a match date or a birth date are dropped.

    Args:
        skew_stats: Precomputed appearance counts per player, if available.
    """
    birth_dates = players.select(
        "player_id", "role", *alias_columns(born=to_day("birth_date"))
    )
    ratings = profiles.filter("match_date IS NOT NULL").select(
        "player_id", "match_id", "competition_id", "match_date", "rating"
    )
    return (
        lookup_join(
            ratings,
            birth_dates.filter("born IS NOT NULL"),
            ["player_id"],
            "inner",
            count_on=skew_stats,
        )
        .withColumn("age", age_on("match_date", "born"))
        .drop("born")
    )


def split_ratings(ratings: DataFrame) -> DataFrame:
    """Flag 70 percent of rows as ``training``, using their ids so the split is deterministic."""
    bucket = "(31 * pmod(player_id, 10) + pmod(match_id, 10)) % 10"
    return ratings.withColumn("training", F.expr(f"{bucket} < {TRAINING_TENTHS}"))


def _regression_aggregates(condition: str = "true") -> list[Column]:
    """Build slope and intercept aggregates over matching rows; the slope is 0 if age is constant.

    Constant age is detected with min and max, since a variance merged from partial aggregates
    is not always exactly 0.
    """
    filter_sql = f"FILTER (WHERE {condition})"
    is_constant = f"min(age) {filter_sql} = max(age) {filter_sql}"
    return alias_columns(
        slope=f"if({is_constant}, 0D, regr_slope(rating, age) {filter_sql})",
        intercept=f"if({is_constant}, avg(rating) {filter_sql}, regr_intercept(rating, age) {filter_sql})",
    )


def fit_age_model(ratings: DataFrame) -> DataFrame:
    """Fit the training split of ``rating_by_age``; return one row of split sizes and coefficients."""
    return split_ratings(ratings).agg(
        *alias_columns(
            **{
                f"{name}_rows": f"count_if({condition})"
                for name, condition in SPLITS.items()
            }
        ),
        *_regression_aggregates("training"),
    )


def train_age_model(ratings: DataFrame) -> AgeModel:
    """Eagerly fit the model in a single pass and return its coefficients as an ``AgeModel``."""
    fitted = fit_age_model(ratings).first()
    return AgeModel(fitted["slope"], fitted["intercept"])


@dataclass(frozen=True)
class AgeSufficientStats:
    """Sufficient statistics for updating the regression incrementally, without a refit.

    The five sums are exact decimals, so the model does not depend on the sequence of updates.
    """

    rows: Fraction
    ages: Fraction
    squared_ages: Fraction
    ratings: Fraction
    products: Fraction

    @classmethod
    def of(cls, ratings: DataFrame) -> Self:
        """Eagerly compute the statistics over the training split of ``rating_by_age``."""
        terms = "1", "age", "age * age", "rating", "age * rating"
        sums = (f"coalesce(sum(cast({term} AS decimal(38, 14))), 0)" for term in terms)
        training = split_ratings(ratings).filter("training")
        return cls(*map(Fraction, training.selectExpr(*sums).first()))

    def replacing(self, old: Self, new: Self) -> Self:
        """Return updated statistics with ``old`` subtracted and ``new`` added."""
        return type(self)(
            *map(add, astuple(self), map(sub, astuple(new), astuple(old)))
        )

    def line(self) -> AgeModel:
        """Return the least-squares fit; the slope is 0 if age is constant."""
        if not self.rows:
            return NO_MODEL
        denominator = self.rows * self.squared_ages - self.ages**2
        slope = (
            (self.rows * self.products - self.ages * self.ratings) / denominator
            if denominator
            else 0
        )
        return AgeModel(
            float(slope), float((self.ratings - slope * self.ages) / self.rows)
        )


def evaluate_age_model(ratings: DataFrame, model: AgeModel) -> DataFrame:
    """Compute the model's RMSE, MAE and R-squared on each split. Always returns two rows."""

    def build_metrics_sql(name: str, condition: str) -> str:
        filter_sql = f"FILTER (WHERE {condition})"
        return f"""struct(
            '{name}' AS split,
            count(*) {filter_sql} AS row_count,
            sqrt(avg(error * error) {filter_sql}) AS rmse,
            avg(abs(error)) {filter_sql} AS mae,
            CASE WHEN min(rating) {filter_sql} < max(rating) {filter_sql}
                THEN 1 - try_divide(avg(error * error) {filter_sql}, var_pop(rating) {filter_sql}) END AS r2)"""

    metrics_sql = ", ".join(
        build_metrics_sql(name, condition) for name, condition in SPLITS.items()
    )
    return (
        split_ratings(ratings)
        .withColumn("error", F.col("rating") - model.predict("age"))
        .agg(*alias_columns(splits=f"array({metrics_sql})"))
        .selectExpr("inline(splits)")
    )


def fit_age_models_by_role(ratings: DataFrame) -> DataFrame:
    """Fit a separate regression per competition and role, with no train/test split."""
    return ratings.groupBy("competition_id", "role").agg(
        *alias_columns(row_count="count(*)", player_count="count(DISTINCT player_id)"),
        *_regression_aggregates(),
        *alias_columns(youngest="min(age)", oldest="max(age)"),
    )


def predict_ratings(members: DataFrame, model: AgeModel) -> DataFrame:
    """Add ``age`` as of ``day`` and ``predicted_rating`` to the output of ``valid_members``."""
    with_age = members.withColumn("age", age_on("day", "born"))
    return with_age.withColumn("predicted_rating", model.predict("age"))


def retired_players(predictions: DataFrame, players: DataFrame) -> DataFrame:
    """Return players predicted to rate below ``RETIREMENT_RATING``, with cancelled request counts."""
    retired_filter = f"FILTER (WHERE predicted_rating < {RETIREMENT_RATING}D)"
    per_player = (
        predictions.select("request_id", "player_id", "age", "predicted_rating")
        .distinct()
        .groupBy("player_id")
        .agg(
            *alias_columns(
                requests_named="count(*)",
                requests_retired=f"count(*) {retired_filter}",
                youngest_age=f"min(age) {retired_filter}",
                lowest_rating=f"min(predicted_rating) {retired_filter}",
            )
        )
    )
    return players.select("player_id", "name").join(
        per_player.filter("requests_retired > 0"), "player_id"
    )
