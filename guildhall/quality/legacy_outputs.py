"""Reader for the legacy script's outputs, which are delivered as a single unioned table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from guildhall.models.copies import LEGACY_ID_COLUMN
from guildhall.plans.build import BuiltModel
from guildhall.sources.locations import open_location
from guildhall.sources.schemas import SOURCE_COLUMN

LEGACY_TABLE = "legacy_outputs"
# In the legacy table, ``id`` is a surrogate row number. Each entry gives the
# (stored, published) column names of the model's own id.
SURROGATE_ID_COLUMNS = {
    "device_logins": ("event_id", "id"),
    "hourly_limits_copy": ("limit_id", "id"),
    "legacy_agencies_copy": ("record_id", LEGACY_ID_COLUMN),
    "legacy_companies_copy": ("record_id", "id"),
    "catalog_projects_copy": ("record_id", "id"),
}


def read_legacy_outputs(
    spark: SparkSession, source_dir: str, built_models: Sequence[BuiltModel]
) -> dict[str, DataFrame]:
    """Read each model's principal columns from the legacy table, or ``{}`` if it is missing."""
    location = open_location(spark, str(source_dir))
    if not location.has(LEGACY_TABLE):
        return {}
    legacy_df = location.read_as_stored(LEGACY_TABLE)

    def align_column(built: BuiltModel, name: str) -> Column:
        old_name, new_name = (
            SURROGATE_ID_COLUMNS[built.model.name] if name == "id" else (name, name)
        )
        new_type = built.rows.schema[new_name].dataType
        is_widened = _is_decimal_widening(legacy_df.schema[old_name].dataType, new_type)
        return (
            F.col(old_name).cast(new_type) if is_widened else F.col(old_name)
        ).alias(new_name)

    def extract_model_output(built: BuiltModel) -> DataFrame:
        columns = built.model.principal_columns(built.rows).columns
        model_df = legacy_df.where(F.col(SOURCE_COLUMN) == built.model.name)
        return model_df.select([align_column(built, name) for name in columns])

    return {built.model.name: extract_model_output(built) for built in built_models}


def _is_decimal_widening(old: DataType, new: DataType) -> bool:
    are_decimals = isinstance(old, DecimalType) and isinstance(new, DecimalType)
    return are_decimals and old.scale == new.scale and old.precision <= new.precision
