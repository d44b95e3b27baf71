"""Cluster users into behavioural segments by activity, breadth and pace."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boughline.scratch import materialize_measuring

_FEATURES = {"activity": "ln(clicks)", "breadth": "ln(websites)", "tempo": "pace"}
# A standard deviation this small is floating-point error on a constant feature.
_MIN_STDDEV = 1e-9


def segment_users(clicks: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return each user's ``clicks``, ``websites`` and ``pace``, their standardised features, and a k-means ``segment``.

    ``pace`` is the mean of ``ln(1 + time_spent)``, with negative times clamped to 0.
    """
    users = (
        clicks.filter("user_id <> ''")
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS clicks"),
            F.expr("count(DISTINCT website) AS websites"),
            F.expr("avg(log1p(greatest(time_spent, 0))) AS pace"),
        )
    )
    stat_exprs = {
        name: F.expr(f"array(avg({sql}), stddev_pop({sql}))")
        for name, sql in _FEATURES.items()
    }
    users, stats = materialize_measuring(users, **stat_exprs)
    scaled_features = {
        name: (F.expr(_FEATURES[name]) - mean) / stddev
        for name, (mean, stddev) in stats.items()
        if stddev and stddev > _MIN_STDDEV
    }
    user_features = users.withColumns(
        dict.fromkeys(_FEATURES, F.lit(0.0)) | scaled_features
    )
    if not scaled_features:
        return user_features.withColumn("segment", F.lit(0))
    user_features = user_features.withColumn(
        "features", array_to_vector(F.array(*_FEATURES))
    )
    model = KMeans(k=num_segments, seed=seed, predictionCol="segment", tol=0.01).fit(
        user_features
    )
    return model.transform(user_features).drop("features")


def describe_segments(segmented_users: DataFrame) -> DataFrame:
    """Return each segment's user count and its centroid in standardised feature space."""
    return segmented_users.groupBy("segment").agg(
        F.expr("count(*) AS users"), *(F.avg(name).alias(name) for name in _FEATURES)
    )
