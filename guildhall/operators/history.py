"""Slowly changing dimension (SCD Type 2) history: one row per change, with its validity period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildhall.operators.sequences import OrderedGroups, lead, row_number, lag

WITHDRAWN = "withdrawn"


def build_version_history(
    snapshots: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history from snapshots that are unique per key and ``valid_from``.

    A snapshot starts a new version if it is the first for its key or its tracked columns differ
    from the previous snapshot.
    """
    df = snapshots.withColumn("_values", F.struct(*tracked_cols))
    changes = (
        OrderedGroups.of(df, keys, ["valid_from"])
        .calculate(_earlier_values=lag("_values"))
        .where(~F.col("_values").eqNullSafe(F.col("_earlier_values")))
        .calculate(version_number=row_number(), valid_to=lead("valid_from"))
        .rows()
    )
    return changes.select(
        *keys,
        F.col("version_number").cast("int"),
        *tracked_cols,
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def get_changed_versions(
    rebuilt: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return new and changed versions, plus those only in ``stored``, flagged as ``withdrawn``."""
    join_keys = [*keys, "version_number"]
    payload = F.struct(*rebuilt.drop(*join_keys).columns)
    new = rebuilt.select(*join_keys, payload.alias("new"))
    old = stored.select(*join_keys, payload.alias("old"))
    changed = new.join(old, join_keys, "full").where("new IS DISTINCT FROM old")
    return changed.select(*join_keys, "new.*", F.isnull("new").alias(WITHDRAWN))
