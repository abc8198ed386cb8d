"""Track the current state of each offer from a stream of offer events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.loads.increments import merge_aggregates
from guildhall.models.offers import RESPONSE_STATES, VISIBLE_STATE
from guildhall.sources.reader import Sources
from guildhall.storage.target import Target
from guildhall.streaming.runner import AVAILABLE_NOW, Pace, run_stream

OPEN_STATES = ["DRAFT", VISIBLE_STATE]
# Offer states in lifecycle order. On a timestamp tie, the later state in this list takes precedence.
LIFECYCLE_STATES = [*OPEN_STATES, *RESPONSE_STATES]


def offer_state_stream(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each offer's current state from events that may arrive out of order.

    The target row holds all the state needed for an offer, so the streaming query is stateless.
    """
    table = (target or Target.scratch(spark)).table(
        "offer_state_stream", ["offer_id"], "offer_id"
    )
    events_df = Sources(spark, source_dir).stream("offer_events", pace.files_per_batch)
    states_df = events_df.where(
        F.isnotnull("ts") & F.col("state").isin(LIFECYCLE_STATES)
    ).select(
        F.col("offer_instance_id").alias("offer_id"),
        F.col("state").alias("current_state"),
        F.col("ts").alias("state_ts"),
        F.when(F.col("state") == VISIBLE_STATE, F.col("ts")).alias("first_active_ts"),
    )
    ordering_key = F.struct(
        "state_ts", F.array_position(F.lit(LIFECYCLE_STATES), F.col("current_state"))
    )
    latest_state = F.max_by("current_state", ordering_key)
    agg_exprs = [
        latest_state.alias("current_state"),
        F.max("state_ts").alias("state_ts"),
        F.min("first_active_ts").alias("first_active_ts"),
        latest_state.isin(OPEN_STATES).alias("is_open"),
    ]

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_aggregates(
            table, batch_df.groupBy("offer_id").agg(*agg_exprs), agg_exprs, batch_id
        )

    return run_stream(states_df, upsert_batch, table, pace)
