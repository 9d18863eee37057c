"""Read-only reports computed directly from the viewing events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.joins import lookup
from tallyline.operators.viewing import audience, flow, metrics, playback, retention
from tallyline.operators.viewing.events import last_event_day, deduplicate_events
from tallyline.sources.event_table import read_events, read_with_partner_events
from tallyline.sources.scratch import materialize


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six daily metrics for every day from the first event to the last."""
    return metrics.daily_metrics(read_events(spark, data_dir))


def _compute_daily_engagement(
    spark: SparkSession, data_dir: str, *metric_exprs: str
) -> DataFrame:
    events = read_events(spark, data_dir)
    return (
        metrics.build_date_spine(events)
        .join(
            metrics.engagement(events).selectExpr("event_date", *metric_exprs),
            "event_date",
            "left",
        )
        .fillna(0)
    )


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct users with any event per day."""
    return _compute_daily_engagement(spark, data_dir, "users AS dau")


def avg_view_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean playback position of finish events per day, or 0 for days with none."""
    return _compute_daily_engagement(
        spark, data_dir, "finishes", "avg_view_time_seconds"
    )


def view_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily ratio of finishes to starts."""
    return _compute_daily_engagement(
        spark, data_dir, "starts", "finishes", "view_conversion"
    )


def engagement_by_device(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Compute daily users, view time and conversion per device, with daily totals. Defaults to all days."""
    return metrics.engagement_by_device(
        read_events(spark, data_dir, first_day, last_day)
    )


def top_movies_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = metrics.TOP_MOVIES,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return each day's top ``k`` movies by distinct viewers. Defaults to all days."""
    return metrics.top_movies_daily(
        read_events(spark, data_dir, first_day, last_day), k
    )


def first_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's cohort date, the day they first started a view."""
    return retention.first_views(read_events(spark, data_dir))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new viewers per day."""
    return retention.cohort_sizes(read_events(spark, data_dir))


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's active days during their first week."""
    return retention.cohort_activity(read_events(spark, data_dir))


def retention_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-1 and day-7 retention per cohort."""
    return retention.retention_rates(read_events(spark, data_dir))


def retention_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    last_day_number: int = retention.LAST_DAY_NUMBER,
) -> DataFrame:
    """Compute each cohort's retention for every day up to ``last_day_number``."""
    return retention.retention_matrix(
        read_events(spark, data_dir), last_day_number=last_day_number
    )


def retention_by_first_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-1 and day-7 retention by the movie that viewers started first."""
    events = read_events(spark, data_dir)
    return retention.retention_by_first_movie(events, last_event_day(events))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active users for every day, along with new and returned users."""
    return audience.rolling_active_users(read_events(spark, data_dir))


def viewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per viewer: cohort date, activity, longest streak and main device."""
    return audience.viewer_profiles(read_events(spark, data_dir))


def detect_abnormal_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag shared or automated accounts that inflate the metrics, with evidence from first-party and partner apps."""
    return audience.abnormal_viewers(read_with_partner_events(spark, data_dir))


def metrics_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily metrics of first-party and partner events with and without duplicates and abnormal accounts."""
    raw = read_with_partner_events(spark, data_dir)
    flagged = materialize(audience.abnormal_viewers(raw).select("user_id"))
    input_columns = (
        "user_id",
        "movie_id",
        "event_type",
        "event_date",
        "progress_seconds",
    )
    return metrics.compare_metrics(
        raw,
        deduplicate_events(
            lookup(raw, flagged, "user_id", "left_anti"), *input_columns
        ),
    )


def daily_watch_time(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_seconds: int = playback.PLAYBACK_GAP_SECONDS,
) -> DataFrame:
    """Compute play and pause time per movie and day, including unfinished views."""
    return playback.daily_watch_time(read_events(spark, data_dir), gap_seconds)


def playback_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_seconds: int = playback.PLAYBACK_GAP_SECONDS,
) -> DataFrame:
    """Return each playback session with its user, movie, progress and final state."""
    return playback.playback_sessions(read_events(spark, data_dir), gap_seconds)


def peak_concurrent_playbacks(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_seconds: int = playback.PLAYBACK_GAP_SECONDS,
) -> DataFrame:
    """Compute the daily peak of concurrent playbacks, for capacity planning."""
    return playback.peak_concurrent_playbacks(read_events(spark, data_dir), gap_seconds)


def movie_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paused, liked and finished views per movie, and report where viewers drop off."""
    return playback.movie_funnel(read_events(spark, data_dir))


def search_to_view(
    spark: SparkSession,
    data_dir: str,
    *,
    within_seconds: int = playback.SEARCH_WITHIN_SECONDS,
) -> DataFrame:
    """Match each search to the movie that the viewer started next."""
    return playback.search_to_view(read_events(spark, data_dir), within_seconds)


def rank_movies_by_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies by the strength of inbound viewer transitions from other movies."""
    return flow.rank_movies_by_flow(read_events(spark, data_dir))
