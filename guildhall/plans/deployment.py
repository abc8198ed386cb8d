"""Deploy groups of models to the catalog and describe the objects visible to a new session."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.models.model import Model
from guildhall.operators.frames import create_literal_df
from guildhall.plans.build import build_models
from guildhall.plans.selection import MODELS, select_models
from guildhall.session import run_concurrently
from guildhall.sources.reader import Sources
from guildhall.storage.target import Target

_DESCRIPTION_SCHEMA = (
    "target string, model_name string, column_name string, object_type string, data_type string, "
    "row_count bigint, null_count bigint"
)


@dataclass(frozen=True)
class Deployment:
    """The model selection and dates for one environment. Dates default to the time of the run."""

    environment: str
    select: Sequence[str]
    as_of: date | None = None
    load_ts: datetime | None = None


DEPLOYMENTS = (
    Deployment("prod", ["tag:warehouse"]),
    Deployment("dev", ["tag:revenue"]),
)


def describe_published(spark: SparkSession, targets: Sequence[Target]) -> list[tuple]:
    """Return one row per target, published model and principal column, using only the catalog."""

    def describe_model(entry: tuple[Target, Model]) -> list[tuple]:
        target, model = entry
        table_name = target.catalog_name(model.name)
        if not spark.catalog.tableExists(table_name):
            return []
        object_type = (
            "view"
            if spark.catalog.getTable(table_name).tableType == "VIEW"
            else "table"
        )
        df = model.principal_columns(spark.table(table_name))
        total, *non_null_counts = df.agg(
            F.count("*"), *map(F.count, df.columns)
        ).first()
        return [
            (
                target.environment,
                model.name,
                column,
                object_type,
                data_type,
                total,
                total - count,
            )
            for (column, data_type), count in zip(
                df.dtypes, non_null_counts, strict=True
            )
        ]

    entries = [(target, model) for target in targets for model in MODELS]
    return [
        row for rows in run_concurrently(spark, describe_model, entries) for row in rows
    ]


def published_catalog(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    deployments: Sequence[Deployment] = DEPLOYMENTS,
) -> DataFrame:
    """Deploy tagged models to prod and dev as persistent views and tables, and list their columns.

    Environments are created under the root and schema of ``target``. If it has no schema, a new
    one is generated.
    """
    target, sources = target or Target.scratch(spark), Sources(
        spark, source_dir, checked=True
    )
    schema = target.schema or f"guildhall_{uuid4().hex[:12]}"
    targets = [
        replace(target, environment=d.environment, schema=schema) for d in deployments
    ]
    for deployment, env_target in zip(deployments, targets, strict=True):
        variables = {"as_of": deployment.as_of, "load_ts": deployment.load_ts}
        build_models(
            select_models(deployment.select),
            sources,
            env_target,
            variables,
            counted=False,
        )
    new_session = spark.newSession()
    new_session.conf.set(
        "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    )
    return create_literal_df(
        spark, describe_published(new_session, targets), _DESCRIPTION_SCHEMA
    )
