"""Behavioural segmentation of viewers with k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.models import ModelResult
from tallyline.operators.viewing.events import IS_FINISH, deduplicate_events
from tallyline.session import run_concurrently
from tallyline.sources.scratch import materialize_with_metrics

NUM_SEGMENTS = 4

_FEATURE_COLUMNS = ("finish_share", "like_share", "search_share", "active_days")
_FEATURE_EXPRESSIONS = ("finish_share", "like_share", "search_share", "ln(active_days)")

# K-means only finds a local optimum, so try several initialisations and keep the best fit.
_INIT_MODES = ("k-means||", "k-means||", "random")


def _feature_array_sql(agg_template: str) -> str:
    return f"array({', '.join(map(agg_template.format, _FEATURE_EXPRESSIONS))})"


def _fit_kmeans(
    points: DataFrame, segments: int, seed: int, start: str
) -> tuple[int, float, KMeansModel]:
    model = KMeans(
        k=segments, seed=seed, initMode=start, maxIter=100, tol=1e-3, weightCol="count"
    ).fit(points)
    num_empty_clusters = segments - sum(size > 0 for size in model.summary.clusterSizes)
    return num_empty_clusters, model.summary.trainingCost, model


def _build_user_features(events: DataFrame) -> DataFrame:
    return (
        deduplicate_events(events, "user_id", "event_type", "event_date")
        .groupBy("user_id")
        .agg(
            F.expr(f"count_if({IS_FINISH}) / count(*) AS finish_share"),
            F.expr("count_if(event_type = 'LIKED') / count(*) AS like_share"),
            F.expr("count_if(event_type = 'SEARCHED') / count(*) AS search_share"),
            F.expr("size(collect_set(event_date)) AS active_days"),
        )
    )


def _with_segment(users: DataFrame, feature_vector: Column, segments: int) -> DataFrame:
    """Add ``segment``. Users with identical features become one weighted row to shrink the k-means input."""
    points, metrics = materialize_with_metrics(
        users.groupBy(*_FEATURE_COLUMNS).count(), points="count(*)"
    )
    fit = partial(
        _fit_kmeans,
        points.withColumn("features", feature_vector),
        min(segments, metrics["points"]),
    )
    fit_results = run_concurrently(
        users.sparkSession,
        [partial(fit, seed, init_mode) for seed, init_mode in enumerate(_INIT_MODES)],
    )
    *_, best_model = min(fit_results, key=lambda result: result[:2])
    return best_model.transform(
        users.withColumn("features", feature_vector)
    ).selectExpr(*users.columns, "prediction AS segment")


def segment_viewers(events: DataFrame, segments: int = NUM_SEGMENTS) -> ModelResult:
    """Cluster users by their finish, like and search shares and log active days, each scaled to unit variance."""
    users, metrics = materialize_with_metrics(
        _build_user_features(events),
        means=_feature_array_sql("coalesce(avg({0}), 0)"),
        scales=_feature_array_sql("IF(min({0}) < max({0}), 1 / stddev_pop({0}), 0)"),
    )
    feature_stats = zip(_FEATURE_EXPRESSIONS, metrics["means"], metrics["scales"])
    feature_vector = array_to_vector(
        F.array(*((F.expr(expr) - mean) * scale for expr, mean, scale in feature_stats))
    )
    all_constant = not any(metrics["scales"])
    segmented = (
        users.withColumn("segment", F.lit(0))
        if all_constant
        else _with_segment(users, feature_vector, segments)
    )
    means = (F.avg(name).alias(f"mean_{name}") for name in _FEATURE_COLUMNS)
    return ModelResult(
        segmented, segmented.groupBy("segment").agg(F.count("*").alias("users"), *means)
    )
