"""Cluster established players into five playing styles with k-means, with PCA for plotting."""

import logging
from dataclasses import asdict, dataclass
from functools import partial
from itertools import permutations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cricflow.functions.numeric import round_half_even
from cricflow.models.registry import ModelFolder
from cricflow.models.training import SEED, build_training_set
from cricflow.operators.scaling import Scaling
from cricflow.operators.selection import top_per_group
from cricflow.session import checkpoint, run_in_parallel
from cricflow.sources.batch import create_small_df

log = logging.getLogger(__name__)

BATTING_FEATURES = [
    "batting_average",
    "strike_rate",
    "boundary_pct",
    "consistency_score",
]
STYLE_FEATURES = [*BATTING_FEATURES, "economy_rate", "wickets_taken"]

# Style labels in cluster ID order, with the feature weights used to match each to a centroid.
STYLES = {
    "Anchor (Consistent Accumulator)": {
        "batting_average": 1.0,
        "consistency_score": 0.5,
    },
    "Power Hitter (Aggressive Boundary Scorer)": {
        "strike_rate": 0.7,
        "boundary_pct": 0.7,
    },
    "All-Rounder (Dual Threat)": {"batting_average": 0.7, "wickets_taken": 0.7},
    "Specialist Bowler (Economy Expert)": {
        "batting_average": -0.7,
        "wickets_taken": 0.7,
    },
    "Impact Player (Match Winner)": {"strike_rate": 0.7, "wickets_taken": 0.7},
}

RESTARTS = 10
SAMPLE_PLAYERS = 5

_MAX_ITERATIONS = 300
_Z_COLUMNS = [f"z_{name}" for name in STYLE_FEATURES]


@dataclass(frozen=True)
class StyleMap:
    """Scaling parameters and the first two principal components of the style features."""

    scaling: Scaling
    directions: list[list[float]]

    @classmethod
    def fit(cls, players: DataFrame) -> "StyleMap":
        """Fit PCA by aggregating the 6x6 covariance matrix in Spark and decomposing it locally."""
        scaling = Scaling.fit(players, STYLE_FEATURES)
        z = [scaling.z_score(name) for name in STYLE_FEATURES]
        lower_triangle = np.tril_indices(len(z))
        covariance = np.zeros((len(z), len(z)))
        covariance_exprs = [
            F.zeroifnull(F.avg(z[i] * z[j])) for i, j in zip(*lower_triangle)
        ]
        covariance[lower_triangle] = players.agg(*covariance_exprs).first()

        components = []
        for eigenvector in np.linalg.eigh(covariance).eigenvectors.T[::-1][:2]:
            # An eigenvector's sign is arbitrary, so make its largest-magnitude entry positive.
            max_index = np.abs(eigenvector).round(12).argmax()
            components.append((eigenvector * np.sign(eigenvector[max_index])).tolist())
        return cls(scaling, components)

    def place(self, players: DataFrame) -> DataFrame:
        """Add the standardised features and the coordinates ``pca_x`` and ``pca_y``."""
        z_scores = dict(zip(_Z_COLUMNS, map(self.scaling.z_score, STYLE_FEATURES)))
        coordinates = {
            axis: sum(
                F.col(name) * weight for name, weight in zip(_Z_COLUMNS, component)
            )
            for axis, component in zip(("pca_x", "pca_y"), self.directions)
        }
        return players.withColumns(z_scores).withColumns(coordinates)


def filter_eligible_players(features: DataFrame) -> DataFrame:
    """Return all players' style features, or no rows if there are fewer players than clusters."""
    players = checkpoint(features.select("player_name", "team_name", *STYLE_FEATURES))
    return players.filter(F.lit(players.count() >= len(STYLES)))


def train(features: DataFrame, folder: ModelFolder, seed: int = SEED) -> DataFrame:
    """Cluster the players, save the model and its reports, and return the stored assignments."""
    players = filter_eligible_players(features)
    style_map = StyleMap.fit(players)
    points = style_map.place(players)
    player_count = players.count()
    centroids, inertia = (
        _fit_best_centroids(points, seed)
        if player_count
        else ([[0.0] * len(_Z_COLUMNS)], None)
    )
    log.info("Sum of squared distances to the centres: %s", inertia)

    clusters = folder.replace("player_clusters", _assign_clusters(points, centroids))
    model = {"features": STYLE_FEATURES, "centres": centroids, **asdict(style_map)}
    folder.save_report("model", model)
    folder.save_report(
        "cluster_summary",
        [row.asDict() for row in summarise_clusters(clusters).collect()],
    )
    parameters = {"clusters": len(STYLES), "restarts": RESTARTS, "seed": seed}
    folder.save_report(
        "metrics", {"rows": player_count, "parameters": parameters, "inertia": inertia}
    )
    return clusters


def predict(folder: ModelFolder, features: DataFrame) -> DataFrame:
    """Assign each player a style and PCA coordinates using the saved centroids and projection."""
    folder.require_model()
    model = folder.read_report("model")
    style_map = StyleMap(Scaling(**model["scaling"]), model["directions"])
    return _assign_clusters(style_map.place(features), model["centres"])


def summarise_clusters(clusters: DataFrame) -> DataFrame:
    """Return each cluster's size, mean batting stats and sample names; empty for empty input."""
    styles = [] if clusters.isEmpty() else enumerate(STYLES)
    labels = create_small_df(
        clusters.sparkSession, styles, "cluster_id int, cluster_label string"
    )
    cluster_stats = clusters.groupBy("cluster_id").agg(
        F.count("*").alias("player_count"),
        round_half_even(F.avg("batting_average"), 2).alias("avg_batting_average"),
        round_half_even(F.avg("strike_rate"), 2).alias("avg_strike_rate"),
    )
    samples = (
        top_per_group(clusters, ["cluster_id"], ["player_name"], SAMPLE_PLAYERS)
        .groupBy("cluster_id")
        .agg(F.sort_array(F.collect_list("player_name")).alias("sample_players"))
    )
    empty_cluster_defaults = {
        "player_count": F.zeroifnull("player_count"),
        "sample_players": F.coalesce("sample_players", F.array()),
    }
    summary = labels.join(cluster_stats, "cluster_id", "left").join(
        samples, "cluster_id", "left"
    )
    return summary.withColumns(empty_cluster_defaults).orderBy("cluster_id")


def _fit_best_centroids(
    points: DataFrame, seed: int
) -> tuple[list[list[float]], float]:
    """Return the best k-means restart's centroids, ordered to match ``STYLES``, and its cost."""
    training_df = build_training_set(points, ["player_name"], _Z_COLUMNS)

    def fit_kmeans(seed_offset: int) -> tuple[float, list[list[float]]]:
        # Five initialisation steps find five distinct points even when one is an outlier.
        kmeans = KMeans(
            k=len(STYLES), seed=seed + seed_offset, initSteps=5, maxIter=_MAX_ITERATIONS
        )
        model = kmeans.fit(training_df)
        return model.summary.trainingCost, sorted(
            c.tolist() for c in model.clusterCenters()
        )

    cost, centroids = min(
        run_in_parallel(
            points.sparkSession, *[partial(fit_kmeans, n) for n in range(RESTARTS)]
        )
    )

    def score_style_match(ordered_centroids: tuple[list[float], ...]) -> float:
        return sum(
            weight * centroid[STYLE_FEATURES.index(feature)]
            for centroid, weights in zip(ordered_centroids, STYLES.values())
            for feature, weight in weights.items()
        )

    return list(max(permutations(centroids), key=score_style_match)), cost


def _assign_clusters(points: DataFrame, centroids: list[list[float]]) -> DataFrame:
    distances = F.array(
        *[
            sum((F.col(name) - value) ** 2 for name, value in zip(_Z_COLUMNS, centroid))
            for centroid in centroids
        ]
    )
    nearest_cluster = (F.array_position(distances, F.array_min(distances)) - 1).cast(
        "int"
    )
    label = F.lit(list(STYLES))[F.col("cluster_id")].alias("cluster_label")
    return points.withColumn("cluster_id", nearest_cluster).select(
        "player_name",
        "team_name",
        "cluster_id",
        label,
        "pca_x",
        "pca_y",
        *BATTING_FEATURES,
    )
