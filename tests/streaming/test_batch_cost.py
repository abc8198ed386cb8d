"""What a batch reads follows the batch, not the history before it."""

import pytest

from guildhall import Target
from guildhall.streaming.invoice_addresses import (
    apply_address_changes,
    read_address_changes,
)
from guildhall.streaming.offer_states import offer_state_stream
from guildhall.streaming.service_fees import service_fee_stream
from tests.support.sessions import count_rows_read


def address_stream(spark, source, target):
    return apply_address_changes(
        read_address_changes(spark, f"{source}/changes.parquet"), target
    )


# The table that each stream follows, and its rows for each key ``id``.
INPUTS = {
    offer_state_stream: (
        "offer_events",
        ["id AS offer_instance_id", "'ACTIVE' AS state", "localtimestamp() AS ts"],
    ),
    service_fee_stream: (
        "contract_details",
        [
            "id",
            "id AS term_id",
            "id AS contract_id",
            "explode(array('term', 'ledger')) AS src",
        ]
        + ["'APAdjustment' AS trx_type", "'Service Fee' AS accounting_subtype"]
        + ["CAST(10 AS decimal(5, 2)) AS service_fee_pct"],
    ),
    address_stream: (
        "changes",
        ["'add' AS change", "id AS address_id", "id div 2 AS company_rid"],
    ),
}


@pytest.mark.parametrize("stream", INPUTS, ids=lambda stream: stream.__name__)
def test_a_batch_reads_about_as_much_after_ten_times_the_history(
    spark, tmp_path, stream
):
    table, columns = INPUTS[stream]

    def rows_read_after(keys):
        source = f"{tmp_path}/raw{keys}"
        target = Target(spark, f"{tmp_path}/target{keys}")

        def deliver(ids):
            ids.selectExpr(columns).write.parquet(
                f"{source}/{table}.parquet", mode="append"
            )

        deliver(spark.range(0, 2 * keys, 2, numPartitions=1))
        stream(spark, source, target)
        deliver(spark.range(1_001, 1_002, numPartitions=1))
        return count_rows_read(spark, lambda: stream(spark, source, target))

    # Parquet skips by pages of 20,000 rows.
    assert rows_read_after(300_000) <= rows_read_after(30_000) + 30_000
