"""Date-dependent jobs pinned to the dates of the 2024 year-end close.

When called directly, the underlying jobs default to the current run time.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from guildhall.models import freelancers, logins, memberships
from guildhall.plans import deployment, runs
from guildhall.quality import model_audits

AS_OF = date(2025, 1, 1)
LOAD_TS = datetime(2025, 2, 1)
# A mid-year snapshot of the revenue models was also kept in dev.
HALF_YEAR_AS_OF = date(2024, 7, 1)


def active_memberships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the memberships still active after the year-end close."""
    return memberships.active_memberships(spark, source_dir, as_of=AS_OF)


def device_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return device logins with the year-end load timestamp."""
    return logins.device_logins(spark, source_dir, load_ts=LOAD_TS)


def freelancer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the freelancer dimension with memberships as of the year-end close."""
    return freelancers.freelancer_dimension(spark, source_dir, as_of=AS_OF)


def full_refresh_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full refresh of all models as of the year-end close."""
    return runs.full_refresh_run(spark, source_dir, as_of=AS_OF, load_ts=LOAD_TS)


def model_migration_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit the models against the legacy script's year-end output."""
    return model_audits.model_migration_audit(spark, source_dir, as_of=AS_OF)


def published_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the published catalog for prod at year-end and dev at mid-year."""
    deployments = [
        deployment.Deployment("prod", ["tag:warehouse"], AS_OF, LOAD_TS),
        deployment.Deployment("dev", ["tag:revenue"], HALF_YEAR_AS_OF, LOAD_TS),
    ]
    return deployment.published_catalog(spark, source_dir, deployments=deployments)


JOBS = (
    active_memberships,
    device_logins,
    freelancer_dimension,
    full_refresh_run,
    model_migration_audit,
    published_catalog,
)
