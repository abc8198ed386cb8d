"""Pass-through staging models that expose sources as is, including columns added upstream later."""

from pyspark.sql import DataFrame, SparkSession

from guildhall.models.model import Model
from guildhall.sources.reader import Sources
from guildhall.storage.target import Target

# The legacy system's id column name, which consumers of the agency view still use.
LEGACY_ID_COLUMN = "Record_ID#"


def _make_copy_model(
    source_name: str, model_name: str, *main_columns: str, id_column: str = "id"
) -> Model:
    def build(sources: Sources) -> DataFrame:
        return sources.with_undeclared_columns(source_name).withColumnRenamed(
            "id", id_column
        )

    returned_columns = (f"`{id_column}` AS id", *main_columns, "created_ts")
    return Model(model_name, build, key=(id_column,), returned=returned_columns)


HOURLY_LIMITS_COPY = _make_copy_model(
    "hourly_limit", "hourly_limits_copy", "contract_id", "weekly_hours"
)
LEGACY_AGENCIES_COPY = _make_copy_model(
    "agency",
    "legacy_agencies_copy",
    "company_rid",
    "title",
    "status",
    id_column=LEGACY_ID_COLUMN,
)
LEGACY_COMPANIES_COPY = _make_copy_model(
    "company", "legacy_companies_copy", "company_rid", "title", "country", "status"
)
CATALOG_PROJECTS_COPY = _make_copy_model(
    "project", "catalog_projects_copy", "person_uid", "title", "status"
)


def hourly_limits_copy(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Expose the weekly hour limits of contracts, including superseded and invalid limits."""
    return HOURLY_LIMITS_COPY.run(spark, source_dir, target)


def legacy_agencies_copy(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Expose the legacy agency records, including closed agencies."""
    return LEGACY_AGENCIES_COPY.run(spark, source_dir, target)


def legacy_companies_copy(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Expose every saved version of the legacy company records."""
    return LEGACY_COMPANIES_COPY.run(spark, source_dir, target)


def catalog_projects_copy(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Expose the catalog's project listings as the staged project dimension."""
    return CATALOG_PROJECTS_COPY.run(spark, source_dir, target)
