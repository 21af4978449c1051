"""Segment seat holders using k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatsweep.scratch import materialize

NUM_SEGMENTS = 5
FEATURE_COLUMNS = ["seats", "idle_seats", "event_count"]


def segment_users(
    states: DataFrame,
    events: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    seed: int = 1,
) -> DataFrame:
    """Return each seat holder's features and ``segment``. ``states`` is `activity.seat_states`.

    Users are clustered on ``ln(1 + feature)``. The features are small counts, so there are far
    fewer distinct vectors than users. Training runs on those vectors, weighted by user count.
    """
    seat_counts = states.groupBy("user_id").agg(
        F.count("*").alias("seats"), F.count_if(~F.col("in_use")).alias("idle_seats")
    )
    event_counts = events.groupBy("user_id").agg(F.count("*").alias("event_count"))
    users = materialize(
        seat_counts.join(event_counts, "user_id", "left").fillna(0, ["event_count"])
    )

    feature_vector = array_to_vector(F.array(*map(F.log1p, FEATURE_COLUMNS)))
    weighted_points = materialize(
        users.groupBy(FEATURE_COLUMNS).count().orderBy(FEATURE_COLUMNS)
    )
    if weighted_points.isEmpty():
        return users.withColumn("segment", F.lit(0))
    kmeans = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        seed=seed,
        maxIter=100,
        tol=5e-3,
    )
    model = kmeans.fit(weighted_points.withColumn("features", feature_vector))
    return model.transform(users.withColumn("features", feature_vector)).drop(
        "features"
    )


def describe_segments(users: DataFrame) -> DataFrame:
    """Return each segment's size and centroid."""
    means = (
        F.avg(F.log1p(feature)).alias(f"mean_log_{feature}")
        for feature in FEATURE_COLUMNS
    )
    return users.groupBy("segment").agg(F.count("*").alias("users"), *means)
