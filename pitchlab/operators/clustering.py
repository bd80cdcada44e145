"""Clustering of cold-start players, who have too few matches to estimate chemistry directly."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.functions.kmeans import kmeans_labels
from pitchlab.operators.ratings import DEFAULT_PLAYER_STATE, latest_state
from pitchlab.operators.reports import PROFILE_FIGURES, profile_figures_sql
from pitchlab.plans.scratch import materialize
from pitchlab.plans.skew import lookup_join
from pitchlab.rules import (
    CLASSIC,
    CLUSTER_RATING_CEILING,
    CLUSTER_SEED,
    CLUSTERS,
    ESTABLISHED_MATCHES,
    LINEUP_SIZE,
    Rules,
)

DIMENSIONS = len(PROFILE_FIGURES) + 1
# Round features to nine decimals so floating-point noise does not create distinct vectors.
_FEATURE_VECTOR_SQL = "transform(features, value -> round(value, 9))"

# Training settings for the global k-means model.
MIN_TASKS = 4
VECTORS_PER_TASK = 500_000
MAX_ITERATIONS = 10_000
SEEDING_ROUNDS = 2
SEEDS_TO_TRY = 10


def add_cluster_features(state: DataFrame, rules: Rules = CLASSIC) -> DataFrame:
    """Add ``features`` and the ``cold_start`` and ``clustered`` flags to ``player_state`` rows.

    The features are the five profile metrics and the rating, unscaled.
    """
    features_sql = ", ".join(
        f"double({expr})" for expr in profile_figures_sql(rules).values()
    )
    cold_start_sql = f"matches_played < {ESTABLISHED_MATCHES}"
    return state.select(
        "*",
        *alias_columns(
            features=f"array({features_sql}, rating)",
            cold_start=cold_start_sql,
            clustered=f"{cold_start_sql} AND rating < {CLUSTER_RATING_CEILING}D",
        ),
    )


def build_member_features(
    members: DataFrame, profiles: DataFrame, rules: Rules = CLASSIC
) -> DataFrame:
    """Join the requested players to their latest state and apply ``add_cluster_features``."""
    state = latest_state(profiles).select("player_id", *DEFAULT_PLAYER_STATE)
    return add_cluster_features(
        lookup_join(members, state, ["player_id"]).fillna(DEFAULT_PLAYER_STATE), rules
    )


def cluster_request_players(members: DataFrame) -> DataFrame:
    """Cluster players independently for each request, pooling both sides.

    Returns every row of ``build_member_features``. ``cluster`` is the lowest player id in the
    row's cluster, or null for a player who is not clustered. ``vectors`` is the number of
    distinct feature vectors in the request.
    """
    # Sorting by vector makes the clustering independent of side and lineup slot.
    member_sql = f"""struct(
        NOT clustered AS left_out, if(clustered, {_FEATURE_VECTOR_SQL}, NULL) AS vector,
        player_id, side, cold_start)"""
    labels = kmeans_labels(
        F.col("points"), DIMENSIONS, 2 * LINEUP_SIZE, CLUSTERS, CLUSTER_SEED
    )
    labelled = (
        members.groupBy("request_id")
        .agg(*alias_columns(members=f"sort_array(collect_list({member_sql}))"))
        .withColumn("points", F.array_compact("members.vector"))
        .select(
            "*",
            *alias_columns(
                labels=labels, vectors="bigint(size(array_distinct(points)))"
            ),
        )
        .selectExpr("*", "posexplode(members) AS (index, member)")
        .selectExpr("request_id", "vectors", "member.*", "get(labels, index) AS label")
    )
    min_player_id = F.min("player_id").over(Window.partitionBy("request_id", "label"))
    return labelled.select(
        "request_id",
        "side",
        "player_id",
        "cold_start",
        "vectors",
        *alias_columns(cluster=F.when(F.expr("NOT left_out"), min_player_id)),
    )


def _squared_distance(centre: list[float]) -> Column:
    return F.expr(
        " + ".join(f"pow(features[{i}] - {x!r}D, 2)" for i, x in enumerate(centre))
    )


def _fit_centroids(population: DataFrame) -> list[list[float]]:
    """Fit k-means on the distinct feature vectors, weighted by count, and return the centroids."""
    vectors = materialize(
        population.groupBy(*alias_columns(features=_FEATURE_VECTOR_SQL)).count()
    )
    num_vectors = vectors.count()
    if num_vectors <= CLUSTERS:
        return sorted(row["features"] for row in vectors.take(CLUSTERS))
    # Initialization depends on partitioning and row order, so derive both from the data alone.
    training = (
        vectors.repartition(max(MIN_TASKS, num_vectors // VECTORS_PER_TASK), "features")
        .sortWithinPartitions("features")
        .withColumn("features", array_to_vector("features"))
    )
    for attempt in range(SEEDS_TO_TRY):
        model = KMeans(
            k=CLUSTERS,
            seed=CLUSTER_SEED + attempt,
            weightCol="count",
            initSteps=SEEDING_ROUNDS + attempt,
            maxIter=MAX_ITERATIONS,
            tol=1e-9,
        ).fit(training)
        if model.summary.numIter >= MAX_ITERATIONS:
            raise RuntimeError(
                f"k-means has not converged after {MAX_ITERATIONS} iterations"
            )
        if all(model.summary.clusterSizes):
            return sorted(centre.tolist() for centre in model.clusterCenters())
    raise RuntimeError(
        f"k-means left a cluster empty with each of {SEEDS_TO_TRY} seeds"
    )


def cluster_players(state: DataFrame, rules: Rules = CLASSIC) -> DataFrame:
    """Cluster all eligible cold-start players in ``player_state`` with a single MLlib model."""
    population = materialize(
        add_cluster_features(state, rules)
        .filter("clustered")
        .select("player_id", "features")
    )
    distances = F.array(*map(_squared_distance, _fit_centroids(population))).cast(
        "array<double>"
    )
    return population.withColumn("distances", distances).select(
        *population.columns,
        *alias_columns(
            cluster="int(array_position(distances, array_min(distances))) - 1"
        ),
    )


def evaluate_clusters(clustered: DataFrame) -> DataFrame:
    """Compute the size, centroid and squared-Euclidean silhouette per ``cluster_players`` cluster.

    A point's mean squared distance to a cluster is its squared distance to the centroid
    plus the cluster's variance, so no pairwise distances are needed.
    """
    feature_exprs = [f"features[{i}]" for i in range(DIMENSIONS)]
    cluster_aggs = alias_columns(
        members="count(*)",
        centre=F.array(*(F.expr(f"avg({feature})") for feature in feature_exprs)),
        variance=" + ".join(f"var_pop({feature})" for feature in feature_exprs),
    )
    cluster_stats = clustered.groupBy("cluster").agg(*cluster_aggs).take(CLUSTERS)
    distance_structs = (
        F.struct(
            F.lit(row["cluster"]),
            F.lit(row["members"]),
            _squared_distance(row["centre"]) + row["variance"],
        )
        for row in cluster_stats
    )
    mean_distances = F.array(*distance_structs).cast(
        "array<struct<id: int, size: bigint, mean: double>>"
    )
    scored = (
        clustered.withColumn("reach", mean_distances)
        .select(
            "cluster",
            "features",
            *alias_columns(
                own="get(filter(reach, c -> c.id = cluster), 0)",
                b="array_min(filter(reach, c -> c.id <> cluster).mean)",
            ),
        )
        .withColumn("a", F.expr("try_divide(own.mean * own.size, own.size - 1)"))
    )
    silhouette_sql = (
        "if(b IS NULL, NULL, coalesce(try_divide(b - a, greatest(a, b)), 0D))"
    )
    return (
        scored.groupBy("cluster")
        .agg(*cluster_aggs, *alias_columns(cluster_silhouette=f"avg({silhouette_sql})"))
        .agg(
            *alias_columns(
                population="sum(members)",
                silhouette="sum(members * cluster_silhouette) / sum(members)",
                clusters="collect_list(struct(cluster, members, centre, cluster_silhouette))",
            )
        )
        .selectExpr("population", "silhouette", "inline(clusters)")
        .select(
            "cluster",
            "population",
            "members",
            "centre",
            "cluster_silhouette",
            "silhouette",
        )
    )
