"""Incremental sessionization: group events into sessions separated by an inactivity gap."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guildhall.functions.times import interval, time_slot
from guildhall.operators.frames import union_tagged

START = "session_start"
END = "session_end"
ABSORBED = "absorbed"


def build_partial_sessions(
    events: DataFrame,
    key: str,
    time_col: str,
    gap: timedelta,
    count_exprs: Mapping[str, Column],
) -> DataFrame:
    """Aggregate events into one partial session per key and time slot of length ``gap``.

    Events in the same slot always share a session. After this step, the row count per key is
    bounded by the number of time slots, regardless of event volume.
    """
    measures = [expr.alias(name) for name, expr in count_exprs.items()]
    return (
        events.groupBy(key, time_slot(F.col(time_col), gap).alias("_slot"))
        .agg(F.min(time_col).alias(START), F.max(time_col).alias(END), *measures)
        .drop("_slot")
    )


def extend_sessions(
    sessions: DataFrame,
    partial_sessions: DataFrame,
    key: str,
    gap: timedelta,
    count_cols: Sequence[str],
) -> DataFrame:
    """Merge new partial sessions with each other and with existing sessions at most ``gap`` away.

    Returns only the changes: new and extended sessions, plus existing sessions that were merged
    into one with an earlier start, flagged as ``absorbed``.
    """
    time_bounds = partial_sessions.groupBy(key).agg(
        (F.min(START) - interval(gap)).alias("_from"),
        (F.max(END) + interval(gap)).alias("_until"),
    )
    candidates = (
        sessions.join(time_bounds, key)
        .where((F.col(END) >= F.col("_from")) & (F.col(START) <= F.col("_until")))
        .select(*partial_sessions.columns)
    )
    combined = _with_merged_session_start(
        union_tagged({"known": candidates, "new": partial_sessions}, "_origin"),
        key,
        gap,
    )
    session_window = Window.partitionBy(key, "_joint_start")
    is_new = F.col("_origin") == "new"
    session_aggs = {
        END: F.max(END).over(session_window),
        **{name: F.sum(name).over(session_window) for name in count_cols},
        "_has_news": F.bool_or(is_new).over(session_window),
    }
    return (
        combined.withColumns(session_aggs)
        .withColumn(ABSORBED, ~is_new & (F.col(START) != F.col("_joint_start")))
        .where(F.col(ABSORBED) | (F.col("_opens_session") & F.col("_has_news")))
        .select(*partial_sessions.columns, ABSORBED)
    )


def _with_merged_session_start(
    sessions: DataFrame, key: str, gap: timedelta
) -> DataFrame:
    window = Window.partitionBy(key).orderBy(START, END)
    prev_max_end = F.max(END).over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_session_start = prev_max_end.isNull() | (
        F.col(START) - prev_max_end > interval(gap)
    )
    return sessions.withColumn("_opens_session", is_session_start).withColumn(
        "_joint_start",
        F.max(F.when(F.col("_opens_session"), F.col(START))).over(window),
    )
