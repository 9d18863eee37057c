"""Personalised movie recommendations based on what similar viewers have started.

Implicit ALS factorises all (user, movie) pairs into a few non-negative latent factors. Users are clustered
by their strongest factor (the ``taste`` column), and all movies are ranked within each cluster. Each user
gets their cluster's top unseen movies, which is exact under the model and avoids a user-movie cross join.
"""

from datetime import timedelta

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.times import between_days
from tallyline.models import ModelResult
from tallyline.operators.joins import lookup
from tallyline.operators.ordered import with_running_aggregates
from tallyline.operators.viewing.events import IS_START, last_event_day
from tallyline.sources.scratch import materialize, materialize_with_metrics

TOP_K = 10
TEST_DAYS = 7
NUM_CLUSTERS = 12

# Weight of global popularity in a cluster's scores. It ranks movies that have few starts within the cluster.
POPULARITY_WEIGHT = 0.02
# The cluster of all users, used as the popularity baseline in evaluation.
_GLOBAL_CLUSTER_ID = 0


def _index_distinct_values(
    interactions: DataFrame, input_col: str, index_col: str
) -> DataFrame:
    return with_running_aggregates(
        interactions.select(input_col).distinct(),
        [],
        [input_col],
        {index_col: (F.sum, F.lit(1))},
    )


def _assign_user_clusters(interactions: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each user a ``taste`` cluster: the 1-based index of their strongest ALS factor."""
    users = materialize(_index_distinct_values(interactions, "user_id", "user"))
    pairs = lookup(
        lookup(interactions, users, "user_id", "inner"),
        _index_distinct_values(interactions, "movie_id", "item"),
        "movie_id",
        "inner",
    )
    als = ALS(
        rank=num_clusters,
        implicitPrefs=True,
        nonnegative=True,
        alpha=20,
        regParam=0.1,
        maxIter=8,
        seed=1,
    )
    als.setNumBlocks(interactions.sparkSession.sparkContext.defaultParallelism)
    model = als.fit(materialize(pairs.selectExpr("user", "item", "1F AS rating")))
    cluster_expr = "int(array_position(features, array_max(features))) AS taste"
    return materialize(
        users.join(
            model.userFactors.selectExpr("id AS user", cluster_expr), "user"
        ).drop("user")
    )


def _rank_movies_by_cluster(interactions: DataFrame, num_clusters: int) -> DataFrame:
    """Compute every movie's ``score`` and rank (``place``) within each cluster."""
    viewer_counts = interactions.groupBy("taste", "movie_id").count()
    global_counts = viewer_counts.filter(f"taste = {_GLOBAL_CLUSTER_ID}").selectExpr(
        "movie_id",
        "count AS overall",
        f"explode(sequence({_GLOBAL_CLUSTER_ID}, {num_clusters})) AS taste",
    )
    scores = global_counts.join(
        viewer_counts, ["taste", "movie_id"], "left"
    ).selectExpr(
        "taste",
        "movie_id",
        f"coalesce(count, 0) + overall * {POPULARITY_WEIGHT}D AS score",
    )
    return with_running_aggregates(
        scores, ["taste"], [F.desc("score"), "movie_id"], {"place": (F.sum, F.lit(1))}
    )


def _select_top_unseen(
    interactions: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Select the ``top_k`` highest-ranked unseen movies for each user and cluster they belong to.

    The k-th unseen movie has rank k plus the number of seen movies with fewer than k unseen movies above them.
    """
    group_keys = ["user_id", "taste"]
    seen_ranks = lookup(interactions, rankings, ["taste", "movie_id"], "inner").select(
        *group_keys, "place"
    )
    running_counts = with_running_aggregates(
        seen_ranks, group_keys, ["place"], {"seen": (F.sum, F.lit(1))}
    )
    ranks_expr = F.array(
        *(
            F.count_if(F.col("place") - F.col("seen") < k) + k
            for k in range(1, top_k + 1)
        )
    )
    unseen_ranks = running_counts.groupBy(*group_keys).agg(ranks_expr.alias("places"))
    unseen_ranks = unseen_ranks.selectExpr(
        *group_keys, "posexplode(places) AS (at, place)"
    )
    recommendations = lookup(unseen_ranks, rankings, ["taste", "place"], "inner")
    return recommendations.selectExpr(
        *group_keys, "at + 1 AS movie_rank", "movie_id", "score"
    )


def _count_hits(
    recommendations: DataFrame, interactions: DataFrame, test_starts: DataFrame
) -> DataFrame:
    """Count test users who started an unseen movie, and those with a hit from the model and from the baseline.

    Cold-start users and movies are excluded.
    """
    new_starts = (
        test_starts.select("user_id", "movie_id")
        .distinct()
        .join(interactions, ["user_id", "movie_id"], "left_anti")
    )
    for join_key in ("movie_id", "user_id"):
        new_starts = lookup(
            new_starts, interactions.select(join_key).distinct(), join_key, "left_semi"
        )
    return new_starts.join(recommendations, ["user_id", "movie_id"], "left").selectExpr(
        "count(DISTINCT user_id) AS test_users",
        f"count(DISTINCT IF(taste != {_GLOBAL_CLUSTER_ID}, user_id, NULL)) AS model_hits",
        f"count(DISTINCT IF(taste = {_GLOBAL_CLUSTER_ID}, user_id, NULL)) AS popularity_hits",
    )


def recommend_movies(
    events: DataFrame,
    top_k: int = TOP_K,
    test_days: int = TEST_DAYS,
    num_clusters: int = NUM_CLUSTERS,
) -> ModelResult:
    """Recommend each user's ``top_k`` highest-scoring unseen movies, holding out the last ``test_days`` days.

    The report evaluates the recommendations and a popularity baseline on the holdout period.
    """
    is_training = between_days(
        "event_date", None, last_event_day(events) - timedelta(days=test_days)
    )
    starts = events.filter(IS_START)
    pairs = starts.filter(is_training).select("user_id", "movie_id").distinct()
    interactions, metrics = materialize_with_metrics(pairs, rows="count(*)")
    clustered = interactions.withColumn("taste", F.lit(_GLOBAL_CLUSTER_ID))
    if metrics["rows"]:
        clustered = clustered.unionByName(
            lookup(
                interactions,
                _assign_user_clusters(interactions, num_clusters),
                "user_id",
                "inner",
            )
        )
    recommendations = materialize(
        _select_top_unseen(
            clustered,
            materialize(_rank_movies_by_cluster(clustered, num_clusters)),
            top_k,
        )
    )
    return ModelResult(
        recommendations.filter(f"taste != {_GLOBAL_CLUSTER_ID}").drop("taste"),
        _count_hits(recommendations, interactions, starts.filter(~is_training)),
    )
