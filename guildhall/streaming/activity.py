"""Streaming jobs that derive successful logins and sessions from the activity log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.times import interval
from guildhall.loads.increments import (
    ARRIVAL_MINUTE,
    MINUTE,
    append_new_keys,
    arrival_minute,
    to_epoch_minutes,
    read_overlapping_rows,
)
from guildhall.models.logins import LOGIN_STORY_CODES, with_request_key
from guildhall.operators.joins import join_summary, semi_join_within
from guildhall.operators.sessions import (
    ABSORBED,
    END,
    START,
    build_partial_sessions,
    extend_sessions,
)
from guildhall.sources.reader import Sources
from guildhall.storage.tables import StoredTable
from guildhall.storage.target import Target
from guildhall.streaming.runner import AVAILABLE_NOW, Pace, run_stream

# Events that arrive more than this long after their event time are dropped.
MAX_DELAY = timedelta(days=7)
# Maximum time difference between a login story and its request.
REQUEST_TOLERANCE = timedelta(hours=1)
# Inactivity longer than this ends a session.
SESSION_GAP = timedelta(minutes=30)

_EVENT_MINUTE = "event_minute"
_END_MINUTE = "end_minute"


def _drop_late_events(events: DataFrame) -> DataFrame:
    """Drop late or undated events, based on ``loaded_at - ts`` rather than processing time."""
    return events.where(F.col("loaded_at") - F.col("ts") <= interval(MAX_DELAY))


def _filter_login_events(events: DataFrame) -> DataFrame:
    """Select login stories and successful requests, the two sides of the login join."""
    is_story = (F.col("src") == "story") & F.col("event_code").isin(LOGIN_STORY_CODES)
    is_success = (F.col("src") == "request") & F.col("success")
    return (
        with_request_key(_drop_late_events(events.where(is_story | is_success)))
        .select("src", "id", "user_id", "ts", "event_code", "request_key")
        .withColumn(_EVENT_MINUTE, to_epoch_minutes("ts"))
    )


def _get_confirmed_stories(login_events: DataFrame) -> DataFrame:
    stories, requests = (
        login_events.where(F.col("src") == source) for source in ("story", "request")
    )
    confirmed = semi_join_within(
        stories, requests, "request_key", "ts", REQUEST_TOLERANCE
    )
    return confirmed.drop("src").withColumnRenamed("id", "story_id").distinct()


def _find_new_logins(login_events: StoredTable, logins: StoredTable) -> DataFrame:
    """Find new logins by matching the latest batch's events with each other and earlier events."""
    new_events = login_events.last_appended()
    if not logins.exists():
        return _get_confirmed_stories(new_events)
    window_events = read_overlapping_rows(login_events, new_events, REQUEST_TOLERANCE)
    existing_logins = read_overlapping_rows(logins, new_events, REQUEST_TOLERANCE)
    candidates = join_summary(
        window_events,
        new_events.select("request_key").distinct(),
        ["request_key"],
        "left_semi",
    )
    return _get_confirmed_stories(candidates).join(
        existing_logins, "story_id", "left_anti"
    )


def successful_logins_stream(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Match login stories to their requests in any arrival order, and store each login once."""
    target = target or Target.scratch(spark)
    logins = target.table("successful_logins_stream", sorted_by=_EVENT_MINUTE)
    login_events = target.table(
        "successful_logins_stream_evidence", sorted_by=_EVENT_MINUTE
    )
    events = Sources(spark, source_dir).stream("account_events", pace.files_per_batch)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        login_events.append(batch_df, batch_id)
        logins.append(_find_new_logins(login_events, logins), batch_id)

    return run_stream(_filter_login_events(events), process_batch, logins, pace).drop(
        _EVENT_MINUTE
    )


def _compute_session_changes(stories: DataFrame, sessions: StoredTable) -> DataFrame:
    """Compute session upserts and deletes, skipping sessions that ended too early to be extended."""
    counts = {
        "story_count": F.count("*"),
        "login_count": F.count_if(F.col("event_code").isin(LOGIN_STORY_CODES)),
    }
    partial_sessions = build_partial_sessions(
        stories, "user_id", "ts", SESSION_GAP, counts
    )
    existing_sessions = partial_sessions.limit(0)
    if sessions.exists():
        cutoff_minute = stories.agg(
            F.min(to_epoch_minutes("ts")) - SESSION_GAP // MINUTE
        ).first()[0]
        existing_sessions = sessions.read().where(F.col(_END_MINUTE) >= cutoff_minute)
    changes = extend_sessions(
        existing_sessions, partial_sessions, "user_id", SESSION_GAP, list(counts)
    )
    return changes.withColumn(_END_MINUTE, to_epoch_minutes(END))


def activity_sessions_stream(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each user's stories. A late story may extend a session or merge two."""
    target = target or Target.scratch(spark)
    sessions = target.table(
        "activity_sessions_stream", ["user_id", START], sorted_by=_END_MINUTE
    )
    seen_stories = target.table(
        "activity_sessions_stream_stories", sorted_by=ARRIVAL_MINUTE
    )
    events = Sources(spark, source_dir).stream("story", pace.files_per_batch)
    stories = _drop_late_events(events.dropna(subset="user_id")).select(
        "id", "user_id", "ts", "event_code", arrival_minute()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_stories = append_new_keys(seen_stories, batch_df, "id", batch_id)
        sessions.merge(
            _compute_session_changes(new_stories, sessions),
            batch_id,
            deleted_flag=ABSORBED,
        )

    return run_stream(stories, process_batch, sessions, pace).drop(_END_MINUTE)
