"""Tests for applying add and remove events to the current invoice address table."""

from guildhall.streaming.invoice_addresses import (
    ADD,
    CHANGE_COLUMNS,
    REMOVE,
    apply_address_changes,
    read_address_changes,
)
from tests.support.raw_tables import write_parquet_file
from tests.support.results import collect_by_key
from tests.support.stops import stop_at_write


def make_change_event(change_type, address_id, company=None):
    change_ts = f"2024-01-0{address_id}"
    return dict(
        change=change_type,
        address_id=address_id,
        company_rid=company,
        change_ts=change_ts,
    )


def test_deletes_apply_out_of_order_and_across_restarts(spark, tmp_path, target):
    def apply_changes(*changes):
        if changes:
            write_parquet_file(tmp_path / "changes", CHANGE_COLUMNS, changes)
        changes_df = read_address_changes(spark, str(tmp_path / "changes"))
        addresses_df = apply_address_changes(changes_df, target)
        return collect_by_key(
            addresses_df, "company_rid", "address_id", "live_addresses"
        )

    assert apply_changes(
        make_change_event(ADD, 1),
        make_change_event(ADD, 2),
        make_change_event(REMOVE, 3),
    ) == {None: (2, 2)}
    with stop_at_write("invoice_address_stream", 2):
        apply_changes(
            make_change_event(ADD, 3),
            make_change_event(REMOVE, 2),
            make_change_event(ADD, 4, company=7),
        )
    assert apply_changes() == {None: (1, 1), 7: (4, 1)}
    assert apply_changes(make_change_event(REMOVE, 1)) == {7: (4, 1)}
