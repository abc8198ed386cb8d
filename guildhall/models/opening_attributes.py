"""Derived opening attributes: budgets, reporting codes, locations and featured ads.

Each is available as a standalone job over all openings and as part of the openings staging model.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.aggregates import latest_record
from guildhall.functions.codes import map_codes
from guildhall.functions.json_text import json_id, json_string, with_parsed_json
from guildhall.functions.numbers import is_invalid_amount, parse_amount
from guildhall.operators.frames import union_tagged
from guildhall.operators.joins import with_existence_flag
from guildhall.sources.reader import Sources
from guildhall.storage.target import Target

log = logging.getLogger(__name__)

# Mappings from an opening's source codes to reporting codes.
JOB_TYPES = {"FIXED_PRICE": "Fixed", "HOURLY": "Hourly"}
CONTRACTOR_TIERS = {"ENTRY_LEVEL": 1, "INTERMEDIATE": 2, "EXPERT": 3}
ENGAGEMENT_TYPES = {"FULL_TIME": 1, "PART_TIME": 2, "AS_NEEDED": 4}
# Source table for each place type.
PLACE_SOURCES = {"POSTAL_CODE": "postal_code", "AREA": "area", "CITY": "city"}

PLACE_COLUMNS = ("area_type", "area_id", "area_name")
POSITION_COLUMNS = ("latitude", "longitude", "metro_code")


def code_columns() -> list[Column]:
    """Return column expressions for an opening's parsed budgets and reporting codes."""
    return [
        parse_amount(F.col("amount")).alias("derived_amount"),
        parse_amount(F.col("max_amount")).alias("derived_max_amount"),
        map_codes("job_type", JOB_TYPES).alias("derived_type"),
        map_codes("contractor_tier", CONTRACTOR_TIERS).alias("derived_contractor_tier"),
        map_codes("engagement_type", ENGAGEMENT_TYPES, otherwise=0).alias(
            "derived_engagement_type"
        ),
    ]


def _union_places(sources: Sources) -> DataFrame:
    """Union all place types into one lookup table so that a single join resolves any of them."""
    places_by_type = {
        area_type: sources[name] for area_type, name in PLACE_SOURCES.items()
    }
    return union_tagged(places_by_type, "area_type").select(
        "area_type", F.col("id").alias("area_id"), "latitude", "longitude", "city_id"
    )


def with_first_place(qualifications: DataFrame) -> DataFrame:
    """Add the type, ID and name of the first place in each qualification's ``locations`` JSON."""
    place_cols = {
        "area_type": json_string("places", "$[0][0]"),
        "area_id": json_id("places", "$[0][1]"),
        "area_name": json_string("places", "$[0][2]"),
    }
    return (
        with_parsed_json(qualifications, "locations", "places")
        .withColumns(place_cols)
        .drop("places")
    )


def with_coordinates(df: DataFrame, sources: Sources) -> DataFrame:
    """Add the coordinates of each row's place and, for postal codes, the city's metro code."""
    metro_codes = sources["city"].select(F.col("id").alias("city_id"), "metro_code")
    return (
        df.join(_union_places(sources), ["area_type", "area_id"], "left")
        .join(metro_codes, "city_id", "left")
        .select(df["*"], *POSITION_COLUMNS)
    )


def get_ad_activations(sources: Sources) -> DataFrame:
    """Return the status change events in which an ad became active."""
    return sources["ad_status"].where(F.col("ad_status") == "ACTIVE")


def with_ads(openings: DataFrame, sources: Sources) -> DataFrame:
    """Add the latest ad price and first featured time; both are null for non-premium openings."""
    uid = F.col("opening_uid").alias("uid")
    prices = (
        sources["ad_price"]
        .groupBy(uid)
        .agg(latest_record("price")["price"].alias("_price"))
    )
    activations = (
        get_ad_activations(sources)
        .groupBy(uid)
        .agg(F.min("created_ts").alias("_first_active"))
    )
    is_premium = F.col("is_premium")
    return (
        openings.join(prices, "uid", "left")
        .join(activations, "uid", "left")
        .withColumn(
            "featured_job_price",
            F.when(is_premium, F.col("_price").cast("decimal(34,8)")),
        )
        .withColumn("job_featured_ts", F.when(is_premium, F.col("_first_active")))
        .drop("_price", "_first_active")
    )


def with_ai_flag(openings: DataFrame, sources: Sources) -> DataFrame:
    """Flag openings where the client opted in to an AI-generated description."""
    opt_ins = (
        sources["annotation"]
        .where(F.col("field_name").ilike("optInDescriptionAIv2"))
        .where(F.col("field_value").ilike("yes"))
        .select(F.col("opening_uid").alias("uid"))
    )
    return with_existence_flag(openings, opt_ins, "uid", "is_ai_generated_post")


def unreadable_budgets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return opening budgets that are populated but cannot be parsed as numbers."""
    return (
        Sources(spark, source_dir)["openings"]
        .unpivot("uid", ["amount", "max_amount"], "column_name", "raw_text")
        .where(is_invalid_amount(F.col("raw_text")))
    )


def opening_codes(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Parse opening budgets into numeric amounts and map source codes to reporting codes.

    Invalid budgets become null. Their count is logged and the raw values are published as a view.
    """
    target = target or Target.scratch(spark)
    invalid_budgets = target.publish_view(
        "unreadable_budgets", unreadable_budgets(spark, source_dir)
    )
    if count := invalid_budgets.count():
        log.warning(
            "%d unreadable budgets, see %s",
            count,
            target.view_name("unreadable_budgets"),
        )
    return Sources(spark, source_dir)["openings"].select("uid", *code_columns())


def opening_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve the first place in each qualification's JSON to coordinates and a metro code."""
    sources = Sources(spark, source_dir)
    places = with_first_place(sources["qualification"]).select(
        F.col("id").alias("qualification_id"), "opening_uid", *PLACE_COLUMNS
    )
    return with_coordinates(places, sources)


def opening_ads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all openings, with the latest ad price and first featured time for premium ones."""
    sources = Sources(spark, source_dir)
    return with_ads(sources["openings"].select("uid", "is_premium"), sources)
