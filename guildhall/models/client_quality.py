"""Client quality mart, which maps opening scores from two upstream sources to quality segments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.codes import map_codes
from guildhall.functions.ordering import nulls_last
from guildhall.models.model import Model
from guildhall.operators.frames import stack, union_tagged
from guildhall.operators.joins import band_join
from guildhall.operators.ranking import get_first_per_key
from guildhall.operators.sequences import rank_within
from guildhall.sources.reader import Sources
from guildhall.storage.scratch import materialize
from guildhall.storage.target import Target

# src_table_name values for the mart's two score sources.
LABEL_SOURCE = "match.fjp_ltv"
VALUE_SOURCE = "cltvv2.openings"

CLIENT_JOIN_KEY = ["src_table_name", "client_key"]


def get_quality_segments(sources: Sources) -> DataFrame:
    """Return the projected client quality segments with their labels and amount ranges."""
    return (
        sources["quality_segment"]
        .where(F.col("recipient_table") == "client_dim")
        .where(F.col("recipient_column") == "projected_client_quality_segment")
        .select(
            "quality_value",
            F.col("title").alias("quality_segment"),
            "min_value",
            "max_value",
        )
    )


def get_client_companies(sources: Sources) -> DataFrame:
    """Return the current and legacy id of each client company."""
    return (
        sources["organizations"]
        .where(F.col("grain_name") == "client")
        .select(
            F.col("uid").alias("company_uid"), F.col("legacy_ref").alias("client_id")
        )
    )


def get_clients_by_source(sources: Sources) -> DataFrame:
    """Return one row per client company and score source, with its join key as ``client_key``."""
    keys_by_source = {
        LABEL_SOURCE: {"client_key": F.col("client_id")},
        VALUE_SOURCE: {"client_key": F.col("company_uid")},
    }
    return get_client_companies(sources).select(
        "*", stack("src_table_name", keys_by_source)
    )


def enrich_scores(sources: Sources, how: str = "inner") -> DataFrame:
    """Union both score sources and add each score's segment, opening and ``client_key``.

    An amount on a boundary shared by two segments produces two rows.
    """
    segments = get_quality_segments(sources).withColumn("has_segment", F.lit(True))
    openings = sources["openings"].select(
        F.col("uid").alias("opening_uid"),
        F.col("company_uid").alias("posted_by"),
        F.col("created_ts").cast("date").alias("post_date"),
        "is_fjp",
        F.lit(True).alias("has_opening"),
    )
    label_scores = sources["match_score"]
    value_scores = sources["value_score"]
    scores_by_source = {
        LABEL_SOURCE: label_scores.join(
            segments, F.col("pred_label") == F.col("quality_value"), how
        ),
        VALUE_SOURCE: band_join(
            value_scores, segments, "dollar_amount", "min_value", "max_value", how
        ),
    }
    client_keys = {LABEL_SOURCE: F.col("employer"), VALUE_SOURCE: F.col("posted_by")}
    return (
        union_tagged(scores_by_source, "src_table_name")
        .join(openings, "opening_uid", how)
        .withColumn("client_key", map_codes("src_table_name", client_keys))
    )


def get_segmented_scores(sources: Sources) -> DataFrame:
    """Return the scores joined to their opening, client and segment."""
    scores = enrich_scores(sources).join(
        get_clients_by_source(sources), CLIENT_JOIN_KEY
    )
    return scores.select(
        "id",
        "company_uid",
        "client_id",
        "opening_uid",
        "post_date",
        "is_fjp",
        "quality_value",
        "quality_segment",
        "src_table_name",
    )


def _score_priority_order() -> list[Column | str]:
    """Return the sort order for a client's scores: possible first job posts, then oldest post."""
    return [
        ~F.col("is_fjp"),
        *nulls_last("post_date"),
        "src_table_name",
        "opening_uid",
        *nulls_last("quality_value"),
        *nulls_last("quality_segment"),
        "id",
    ]


def build_client_quality_mart(sources: Sources) -> DataFrame:
    """Rank the segmented scores per client."""
    scores = materialize(get_segmented_scores(sources), "segmented-scores")
    return rank_within(
        scores, ["company_uid"], _score_priority_order(), "row_rank"
    ).drop("id")


CLIENT_QUALITY_MART = Model(
    "client_quality_mart",
    build_client_quality_mart,
    key=("company_uid", "row_rank"),
    layer="marts",
    materialized="table",
)


def client_quality_mart(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Overwrite the client quality mart table and return it."""
    return CLIENT_QUALITY_MART.run(spark, source_dir, target)


def client_quality_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each client company the segment of its top-ranked score in the mart, if any."""
    sources = Sources(spark, source_dir)
    top_ranked = get_first_per_key(
        get_segmented_scores(sources), ["company_uid"], _score_priority_order()
    )
    columns = [
        "company_uid",
        "quality_value",
        "quality_segment",
        "opening_uid",
        "src_table_name",
    ]
    return get_client_companies(sources).join(
        top_ranked.select(columns), "company_uid", "left"
    )
