"""Cluster users into behavioural segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    log1p,
    sqrt,
    struct,
)

from cartwheel.functions.events import is_type
from cartwheel.schema import EVENT_TYPES
from cartwheel.scratch import materialize, snapshot


def segment_users(events: DataFrame, segments: int = 6, seed: int = 0) -> DataFrame:
    """Assign each user a k-means `segment` and compute the `distance` to its centroid.

    Features are the counts of each event type, log-transformed so that a few highly active
    users don't dominate the clustering.
    """
    users = snapshot(
        events.groupBy("user_id").agg(
            count("*").alias("events"),
            *(log1p(count_if(is_type(name))).alias(name) for name in EVENT_TYPES),
        ),
        count=count("*"),
    )
    if users.measures["count"]:
        vectors = users.rows.withColumn(
            "features", array_to_vector(array(*EVENT_TYPES))
        )
        kmeans = KMeans(
            k=segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment"
        )
        assignments = materialize(
            kmeans.fit(vectors).transform(vectors).drop("features")
        )
    else:
        assignments = users.rows.withColumn("segment", lit(0))

    means = struct(*(avg(name).alias(name) for name in EVENT_TYPES))
    centroids = assignments.groupBy("segment").agg(means.alias("centre"))
    squared_distance = sum(
        (col(name) - col("centre")[name]) ** 2 for name in EVENT_TYPES
    )
    # The centroids are safe to broadcast: there is only one row per segment.
    return assignments.join(broadcast(centroids), "segment").select(
        "user_id", "events", "segment", sqrt(squared_distance).alias("distance")
    )
