"""User segmentation by browsing and purchase behavior."""

from datetime import timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, count, lit, log1p

from shoptrail.functions.measures import is_event
from shoptrail.operators.sessions import sessions, count_measure
from shoptrail.runtime import staged, stage_with_metrics
from shoptrail.schemas import FUNNEL
from shoptrail.settings import SESSION_GAP
from shoptrail.sources.dataset import read_events, session_gap

STEP_COUNTS = dict(
    zip(("list_views", "product_views", "checkouts", "orders"), FUNNEL, strict=True)
)


def build_activity_profiles(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count each user's sessions and their events at each funnel step."""
    user_sessions = sessions(
        events,
        gap,
        **{name: count_measure(is_event(event)) for name, event in STEP_COUNTS.items()}
    )
    return user_sessions.groupBy("user_id").agg(
        count("*").alias("sessions"), *(F.sum(name).alias(name) for name in STEP_COUNTS)
    )


def assign_segments(
    profiles: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add each profile's k-means ``segment``, numbered from 0 for the least active.

    Counts are log-scaled so that a few highly active users do not form their own clusters. Many users have
    identical counts, so k-means runs on the distinct points, weighted by user count.
    """
    count_cols = ["sessions", *STEP_COUNTS]
    features = [log1p(name) for name in count_cols]
    profiles = staged(profiles)
    centroids = sorted(
        _fit_centroids(
            profiles.groupBy(array(*features).alias("point")).count(),
            num_segments,
            seed,
        ),
        key=sum,
    )
    distances = array(
        *(
            sum((x - mean) ** 2 for x, mean in zip(features, centroid, strict=True))
            for centroid in centroids
        )
    )
    nearest = (
        array_position(distances, array_min(distances)) - 1 if centroids else lit(None)
    )
    return profiles.withColumn("segment", nearest.cast("int"))


def _fit_centroids(
    points: DataFrame, num_segments: int, seed: int
) -> list[list[float]]:
    points, metrics = stage_with_metrics(points, points=count("*"))
    if metrics["points"] <= num_segments:
        return [row.point for row in points.collect()]
    # On small inputs, the default two initialization steps may yield fewer than k initial centroids.
    k_means = KMeans(
        k=num_segments, seed=seed, weightCol="count", initSteps=5, maxIter=100
    )
    model = k_means.fit(points.withColumn("features", array_to_vector("point")))
    return [centroid.tolist() for centroid in model.clusterCenters()]


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's activity counts and assign them to one of five segments."""
    return assign_segments(
        build_activity_profiles(
            read_events(spark, data_dir), session_gap(spark, data_dir)
        )
    )
