"""Fit an action-value model to historical events, and write state values and player value added."""

from pyspark.sql import DataFrame, SparkSession

from pitchlab.operators.action_values import (
    count_transitions,
    compute_state_values,
    value_added,
)
from pitchlab.sources.tables import Tables


def value_actions(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write the ``states`` and ``players`` tables to ``output_dir``, and return ``players``."""
    events = Tables(spark, data_dir).events
    transitions = count_transitions(events)
    state_values = compute_state_values(transitions)
    state_values.select("state.*", "event_count", "value").write.parquet(
        f"{output_dir}/states"
    )
    players = value_added(events, transitions, state_values)
    players.write.parquet(f"{output_dir}/players")
    return spark.read.schema(players.schema).parquet(f"{output_dir}/players")
