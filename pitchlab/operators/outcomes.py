"""An ML alternative to the win formula: predict home win, draw or away win from line-up strength."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.operators.matches import goal_margins
from pitchlab.plans.scratch import materialize

OUTCOMES = ("home", "draw", "away")
PROBABILITY_COLUMNS = tuple(f"p_{outcome}" for outcome in OUTCOMES)
# Each feature is the home-minus-away difference in one column of ``lineup_strength_before_match``.
GAP_FEATURES = {
    "rating_gap": "mean_rating",
    "chemistry_gap": "mean_chemistry",
    "cold_gap": "cold_starters",
}
# L2 regularization strength: loss = mean log loss + REG_PARAM / 2 * sum of squared weights.
REG_PARAM = 0.01
MAX_ITERATIONS = 500

_LABEL_SQL = f"int(array_position(array{OUTCOMES}, outcome)) - 1"


def build_outcome_examples(matches: DataFrame, strengths: DataFrame) -> DataFrame:
    """Build the features and outcome of each decided match where both line-ups have a chemistry value.

    The latest season among these matches is the ``test`` split; all others are ``train``.

    Args:
        strengths: The result of ``lineup_strength_before_match``.
    """
    feature_aggs = {
        name: f"sum(if(team_id = home_id, {column}, -{column}))"
        for name, column in GAP_FEATURES.items()
    }
    examples = materialize(
        goal_margins(matches)
        .join(strengths.filter("mean_chemistry IS NOT NULL"), "match_id")
        .groupBy("match_id", "season", "margin")
        .agg(*alias_columns(sides="count(*)", **feature_aggs))
        .filter("sides = 2")
    )
    is_latest_season = F.col("season") == examples.agg(F.max("season")).scalar()
    return examples.select(
        "match_id",
        *alias_columns(split=F.when(is_latest_season, "test").otherwise("train")),
        *GAP_FEATURES,
        *alias_columns(outcome=f"array{OUTCOMES}[1 - int(signum(margin))]"),
    )


def fit_outcome_model(examples: DataFrame) -> PipelineModel | None:
    """Fit a scaler and multinomial logistic regression on the training split.

    Returns ``None`` if any outcome class is missing from that split.
    """
    training = materialize(
        examples.filter("split = 'train'").selectExpr(
            *GAP_FEATURES, f"double({_LABEL_SQL}) AS label"
        )
    )
    if training.select("label").distinct().count() < len(OUTCOMES):
        return None
    stages = [
        VectorAssembler(inputCols=list(GAP_FEATURES), outputCol="gaps"),
        StandardScaler(inputCol="gaps", outputCol="features", withMean=True),
        LogisticRegression(
            family="multinomial", regParam=REG_PARAM, tol=1e-9, maxIter=MAX_ITERATIONS
        ),
    ]
    model = Pipeline(stages=stages).fit(training)
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the outcome model did not converge in {MAX_ITERATIONS} iterations"
        )
    return model


def predict_outcomes(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the predicted probability of each outcome, or nulls if ``model`` is ``None``."""
    if model is None:
        return examples.withColumns(
            dict.fromkeys(PROBABILITY_COLUMNS, F.lit(None).cast("double"))
        )
    probabilities = vector_to_array("probability")
    return model.transform(examples).select(
        *examples.columns,
        *(
            probabilities[index].alias(name)
            for index, name in enumerate(PROBABILITY_COLUMNS)
        ),
    )


def evaluate_outcomes(predictions: DataFrame) -> DataFrame:
    """Compute the log loss and accuracy of each split."""
    probabilities = f"array({', '.join(PROBABILITY_COLUMNS)})"
    predicted_label = f"array_position({probabilities}, array_max({probabilities})) - 1"
    return predictions.groupBy("split").agg(
        *alias_columns(
            matches="count(*)",
            log_loss=f"avg(-ln({probabilities}[{_LABEL_SQL}] + 1e-300))",
            accuracy=f"avg(int({predicted_label} = {_LABEL_SQL}))",
        )
    )
