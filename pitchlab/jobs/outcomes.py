"""Train the outcome model on historical data, save it and evaluate its predictions."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from pitchlab.functions.text import KEEP_NULLS_OPTIONS
from pitchlab.history import History
from pitchlab.operators.outcomes import (
    evaluate_outcomes,
    fit_outcome_model,
    build_outcome_examples,
    predict_outcomes,
)


def run_outcome_training(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write ``model``, ``predictions`` and ``evaluation`` outputs, and return the predictions.

    Predictions come from the reloaded model. If the training set lacks any of the three outcome
    classes, no model is written and the probabilities are null.
    """
    history = History(spark, data_dir)
    examples = build_outcome_examples(history.rosters, history.lineup_strengths)
    model = fit_outcome_model(examples)
    if model:
        model.save(f"{output_dir}/model")
        model = PipelineModel.load(f"{output_dir}/model")
    predictions = predict_outcomes(examples, model)
    predictions.write.parquet(f"{output_dir}/predictions")
    saved_predictions = spark.read.schema(predictions.schema).parquet(
        f"{output_dir}/predictions"
    )
    evaluate_outcomes(saved_predictions).write.options(**KEEP_NULLS_OPTIONS).json(
        f"{output_dir}/evaluation"
    )
    return saved_predictions
