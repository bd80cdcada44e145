"""Monthly snapshots of profiles and chemistry, for consumers that load one period at a time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.functions.dates import month_of
from pitchlab.operators.chemistry import PAIR_KEY, chemistry_deltas
from pitchlab.plans.scratch import materialize, release
from pitchlab.rules import CLASSIC, START_CHEMISTRY, Rules
from pitchlab.sources.snapshots import load_batches, save_batches

# Batch key for matches with a null kickoff; it sorts before every month.
UNDATED_BATCH = "0000-00"
# Approximate size of the pairs during a sort, as a multiple of their profiles' stored size.
PAIR_EXPANSION = 64

_LAST_MATCH_COLUMNS = ("match_id", "team_id", "minutes", "contribution", "rating")
_PROFILE_SCHEMA = """
    player_id bigint, match_id bigint, team_id bigint, minutes bigint, contribution double,
    rating double, match_ids array<bigint>, played array<boolean>, ratings array<double>,
    batch string"""
_CHEMISTRY_SCHEMA = "player_a bigint, player_b bigint, chemistry double, batch string"


def _batch_month() -> Column:
    return F.coalesce(month_of("kickoff"), F.lit(UNDATED_BATCH))


def save_profiles(profiles: DataFrame, location: str) -> None:
    """Save a snapshot of each month's rated players, with their last match and cumulative history.

    Each month's matches are fanned out to the player's later months, so histories are aggregated
    in parallel per player and month. The per-player window collects only the month keys.
    """
    player_month_key = ["player_id", "batch"]
    monthly_profiles = materialize(
        profiles.withColumn("batch", _batch_month())
        .groupBy(*player_month_key)
        .agg(
            *alias_columns(
                **{name: f"max_by({name}, seq)" for name in _LAST_MATCH_COLUMNS}
            ),
            *alias_columns(
                matches="collect_list(struct(seq, match_id, played, rating))"
            ),
        )
    )
    descending_window = Window.partitionBy("player_id").orderBy(F.desc("batch"))
    target_months = monthly_profiles.select(
        *player_month_key,
        *alias_columns(later=F.collect_list("batch").over(descending_window)),
    )
    histories = (
        monthly_profiles.join(target_months, player_month_key)
        .selectExpr("player_id", "explode(later) AS batch", "matches")
        .groupBy(*player_month_key)
        .agg(*alias_columns(history="sort_array(flatten(collect_list(matches)))"))
    )
    history_columns = alias_columns(
        match_ids="history.match_id", played="history.played", ratings="history.rating"
    )
    snapshots = monthly_profiles.join(histories, player_month_key).select(
        "player_id", *_LAST_MATCH_COLUMNS, *history_columns, "batch"
    )
    save_batches(snapshots, location, ["player_id"])
    release(monthly_profiles)


def load_profiles(spark: SparkSession, location: str) -> DataFrame:
    """Load each player's latest profile snapshot, with the number of ``versions`` saved.

    The latest batch is computed from the key columns alone, then joined back bucket by bucket,
    so the history arrays are never shuffled or sorted.
    """
    snapshots = load_batches(spark, location, _PROFILE_SCHEMA)
    latest_batches = snapshots.groupBy(*alias_columns(picked_id="player_id")).agg(
        *alias_columns(newest="max(batch)", versions="count(*)")
    )
    # An equality would add batch to the join key, which would then not match the bucketing.
    is_latest = F.expr("player_id = picked_id AND batch >= newest")
    return snapshots.join(latest_batches.hint("shuffle_hash"), is_latest).drop(
        "picked_id", "newest"
    )


def save_chemistry(profiles: DataFrame, location: str, rules: Rules = CLASSIC) -> None:
    """Save month-end chemistry snapshots for the pairs that shared a match in each month."""
    cumulative_window = Window.partitionBy(*PAIR_KEY).orderBy("batch")

    def compute_month_end_chemistry(deltas: DataFrame) -> DataFrame:
        return (
            deltas.groupBy(*PAIR_KEY, "batch")
            .agg(*alias_columns(gained="sum(delta)"))
            .withColumn(
                "chemistry", START_CHEMISTRY + F.sum("gained").over(cumulative_window)
            )
            .drop("gained")
        )

    deltas = chemistry_deltas(
        profiles.withColumn("batch", _batch_month()), rules, carry=["batch"]
    )
    batch_deltas = deltas.select(*PAIR_KEY, "a.batch", "delta")
    save_batches(
        batch_deltas, location, PAIR_KEY, compute_month_end_chemistry, PAIR_EXPANSION
    )


def load_chemistry(spark: SparkSession, location: str) -> DataFrame:
    """Load each pair's latest chemistry snapshot, with its ``previous`` value and version count."""
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("batch")
    window_exprs = {
        "versions": F.count("*"),
        "previous": F.lag("chemistry", default=START_CHEMISTRY),
        "next_batch": F.lead("batch"),
    }
    return (
        load_batches(spark, location, _CHEMISTRY_SCHEMA)
        .withColumns(
            {name: expr.over(pair_window) for name, expr in window_exprs.items()}
        )
        .filter("next_batch IS NULL")
        .drop("next_batch")
    )
