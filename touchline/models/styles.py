"""Player similarity search and clustering by playing style."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
)

from touchline.functions.nulls import all_not_null
from touchline.operators.neighbours import find_nearest_neighbours
from touchline.session import checkpointed
from touchline.sources.versioned import VersionedTable

# Season totals whose per-90-minute rates are the style features; `s` is saves.
STYLE_FEATURES = ("influence", "creativity", "threat", "s")
MIN_REGULAR_MINUTES = 450


def standardise_styles(
    players: DataFrame, min_minutes: int = MIN_REGULAR_MINUTES
) -> DataFrame:
    """Return z-scores of the per-90 style rates of regular players. Constant features become 0."""
    # Dividing whole numbers gives equal doubles for equal rates, so a constant rate has variance 0.
    scaled_minutes = col("minute_play") * 10_000.0
    rates = checkpointed(
        players.where(
            (col("minute_play") >= min_minutes) & all_not_null(*STYLE_FEATURES)
        ).select(
            col("code").alias("player_code"),
            "element_type",
            *[
                (F.round(col(name) * 10_000.0) * 90 / scaled_minutes).alias(name)
                for name in STYLE_FEATURES
            ],
        )
    )
    stats = rates.agg(
        *[struct(avg(name), stddev_pop(name)) for name in STYLE_FEATURES]
    ).first()
    return rates.withColumns(
        {
            name: (col(name) - mean) / std if std else lit(0.0)
            for name, (mean, std) in zip(STYLE_FEATURES, stats)
        }
    )


def similar_players(players: DataFrame, top_n: int = 5) -> DataFrame:
    """Find each regular player's `top_n` approximate nearest neighbours in the same position."""
    styles = standardise_styles(players.where(all_not_null("element_type")))
    nearest = find_nearest_neighbours(
        styles, "element_type", "player_code", STYLE_FEATURES, top_n
    )
    return nearest.withColumnRenamed("neighbour", "neighbor_code")


def cluster_player_styles(
    players: DataFrame, centroids_folder: str, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Return each regular player's k-means style cluster and distance from its centroid.

    Clusters are numbered in order of their lowest player code. Centroids are written to
    `centroids_folder`.
    """
    styles = standardise_styles(players)
    if styles.count() < 2:
        assigned = styles.withColumn("prediction", lit(0))
    else:
        vectors = styles.withColumn("features", array_to_vector(array(*STYLE_FEATURES)))
        assigned = (
            KMeans(k=num_clusters, seed=seed, tol=0.01).fit(vectors).transform(vectors)
        )

    centroids = assigned.groupBy("prediction").agg(
        struct(
            F.min("player_code").alias("first_player"),
            count("*").alias("players"),
            *[avg(name).alias(f"mean_{name}") for name in STYLE_FEATURES],
            "prediction",
        ).alias("centre")
    )
    # With one centroid per cluster, it is safe to collect them into an array and broadcast below.
    sorted_centroids = centroids.agg(
        sort_array(collect_list("centre")).alias("centres")
    )
    indexed_centroids = sorted_centroids.select(
        posexplode("centres").alias("cluster", "centre")
    )
    centroid_table = VersionedTable(players.sparkSession, centroids_folder)
    centroid_table.replace(indexed_centroids.select("cluster", "centre.*"))
    squared_distance = sum(
        (col(name) - col(f"mean_{name}")) ** 2 for name in STYLE_FEATURES
    )
    return assigned.join(broadcast(centroid_table.read()), "prediction").select(
        "player_code",
        "element_type",
        "cluster",
        sqrt(squared_distance).alias("distance"),
    )
