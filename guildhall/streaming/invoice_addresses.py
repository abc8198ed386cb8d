"""Maintain each holder's current invoice address from a change stream of additions and removals.

A state table tracks whether each address has been added and whether it has been removed. Each
micro-batch looks up only its own addresses there and merges the changes into the holder table.
A holder's other addresses are read only when its current address is removed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.models.billing import ADDRESS_HOLDER_KEY
from guildhall.operators.frames import union_all
from guildhall.operators.joins import join_null_safe
from guildhall.sources.locations import stream_files
from guildhall.sources.schemas import ID, TEXT, TIMESTAMP
from guildhall.storage.scratch import Materializer, intermediates
from guildhall.storage.tables import StoredTable
from guildhall.storage.target import Target
from guildhall.streaming.runner import AVAILABLE_NOW, Pace, run_stream

ADD, REMOVE = "add", "remove"
ADDRESS_FIELDS = ("country", "state", "city", "postal_code")
# Every change carries the address ID and holder key; only additions need the address fields.
CHANGE_COLUMNS = {
    "change": TEXT,
    "change_ts": TIMESTAMP,
    "address_id": ID,
    **dict.fromkeys(ADDRESS_HOLDER_KEY, ID),
    **dict.fromkeys(ADDRESS_FIELDS, TEXT),
}

# Both tables are sorted by a hash of the holder key, since either of its two IDs may be null.
_HOLDER_HASH = "holder_hash"
_HOLDER_KEY = [_HOLDER_HASH, *ADDRESS_HOLDER_KEY]
_ADDRESS_KEY = [*_HOLDER_KEY, "address_id"]


def read_address_changes(
    spark: SparkSession, folder: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Stream address changes from the Parquet files arriving in a folder."""
    return stream_files(spark, folder, CHANGE_COLUMNS, pace.files_per_batch)


def apply_address_changes(
    changes: DataFrame, target: Target, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Apply a possibly out-of-order change stream to the table of current addresses.

    The table holds each holder's latest active address (added and never removed) and its count of
    active addresses. An address with a null timestamp is treated as the latest.
    """
    holders = target.table("invoice_address_stream", _HOLDER_KEY, _HOLDER_HASH)
    addresses = target.table(
        "invoice_address_stream_addresses", _ADDRESS_KEY, _HOLDER_HASH
    )
    recency = F.struct(F.isnull("change_ts").alias("is_undated"), "change_ts")
    normalized_changes = changes.withColumn("recency", recency).select(
        F.xxhash64(*ADDRESS_HOLDER_KEY).alias(_HOLDER_HASH),
        *ADDRESS_HOLDER_KEY,
        "address_id",
        F.when(F.col("change") == ADD, _address_struct()).alias("added"),
        F.col("change").eqNullSafe(REMOVE).alias("is_removed"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Write the address state last, so that a retried batch still sees the previous state.
        with intermediates(target.spark) as materialize:
            updates = materialize(_get_updated_addresses(batch_df, addresses))
            if not holders.has_batch(batch_id):
                holders.merge(
                    _get_changed_holders(updates, holders, addresses, materialize),
                    batch_id,
                    "is_gone",
                )
            addresses.merge(updates.drop("was_live"), batch_id)

    return run_stream(normalized_changes, process_batch, holders, pace).drop(
        _HOLDER_HASH, "recency"
    )


def _address_struct() -> Column:
    """Build an address struct that sorts by recency, so that ``max`` picks the current address."""
    return F.struct("recency", "address_id", *ADDRESS_FIELDS)


def _active_address() -> Column:
    return F.when(~F.col("is_removed"), F.col("added"))


def _get_updated_addresses(changes: DataFrame, addresses: StoredTable) -> DataFrame:
    """Return the new state of each address in the batch and whether it was previously active."""
    versions = [changes.withColumn("was_live", F.lit(False))]
    if addresses.exists():
        versions.append(
            addresses.read_keys(changes).withColumn(
                "was_live", F.isnotnull(_active_address())
            )
        )
    agg_exprs = (
        F.max(name).alias(name) for name in ("added", "is_removed", "was_live")
    )
    return union_all(versions).groupBy(_ADDRESS_KEY).agg(*agg_exprs)


def _get_changed_holders(
    updates: DataFrame,
    holders: StoredTable,
    addresses: StoredTable,
    materialize: Materializer,
) -> DataFrame:
    def select_candidates(df: DataFrame, address: Column, count: Column) -> DataFrame:
        return df.select(
            *_HOLDER_KEY, address.alias("address"), count.cast("long").alias("count")
        )

    count_delta = F.isnotnull(_active_address()).cast("int") - F.col("was_live").cast(
        "int"
    )
    candidates = [select_candidates(updates, _active_address(), count_delta)]
    if holders.exists():
        removals = updates.where("is_removed").select(*_ADDRESS_KEY, "is_removed")
        existing_holders = materialize(
            join_null_safe(holders.read_keys(updates), removals, _ADDRESS_KEY, "left")
        )
        retained_address = F.when(F.isnull("is_removed"), _address_struct())
        fallbacks = addresses.read_keys(
            existing_holders.where("is_removed"), _HOLDER_KEY
        )
        fallbacks = join_null_safe(
            fallbacks, removals.select(_ADDRESS_KEY), _ADDRESS_KEY, "left_anti"
        )
        candidates.append(
            select_candidates(
                existing_holders, retained_address, F.col("live_addresses")
            )
        )
        candidates.append(select_candidates(fallbacks, _active_address(), F.lit(0)))
    return (
        union_all(candidates)
        .groupBy(_HOLDER_KEY)
        .agg(F.max("address").alias("address"), F.sum("count").alias("live_addresses"))
        .selectExpr(
            *_HOLDER_KEY, "address.*", "live_addresses", "live_addresses = 0 AS is_gone"
        )
    )
