"""Quarantine for invalid JSON that the models would read as missing values."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.json_text import (
    is_json_object,
    is_json_matrix,
    with_parsed_json,
)
from guildhall.operators.frames import union_tagged
from guildhall.sources.reader import Sources
from guildhall.storage.target import Target

# A location is [type, id, name].
LOCATION_WIDTH = 3


def find_invalid_json(
    df: DataFrame,
    id_column: str,
    json_column: str,
    matches_schema: Callable[[str], Column],
) -> DataFrame:
    """Return non-empty strings with malformed JSON or a schema mismatch, and their ``problem``."""
    errors = F.when(F.isnull("document"), F.lit(["invalid_json"])).when(
        ~matches_schema("document"), F.lit(["wrong_shape"])
    )
    # Drop valid rows with explode rather than a filter. A filter would be pushed down below the
    # parse step and would reparse the JSON for each reference.
    return with_parsed_json(
        df.where(F.col(json_column) != ""), json_column, "document"
    ).select(
        F.col(id_column).alias("row_id"),
        F.explode(errors).alias("problem"),
        F.col(json_column).alias("raw_text"),
    )


def _is_location_list(document: str) -> Column:
    return is_json_matrix(document, LOCATION_WIDTH)


def json_quarantine(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Quarantine offer terms and locations with malformed JSON or a schema mismatch."""
    sources = Sources(spark, source_dir)
    target = target or Target.scratch(spark)
    invalid_by_origin = {
        "offer_terms": find_invalid_json(
            sources["offers"], "instance_id", "offer_terms", is_json_object
        ),
        "locations": find_invalid_json(
            sources["qualification"], "id", "locations", _is_location_list
        ),
    }
    return target.publish_table(
        "json_quarantine", union_tagged(invalid_by_origin, "origin")
    )
