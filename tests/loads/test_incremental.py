"""Tests for incremental loads: late-arriving data, idempotency and failure recovery."""

import os
from datetime import timedelta
from pathlib import Path

from guildhall.definitions import load_definition
from guildhall.loads import increments
from guildhall.loads.company_history import company_snapshot_history
from guildhall.loads.device_logins import device_logins_incremental
from guildhall.loads.offer_responses import offer_response_merge
from guildhall.operators.frames import create_literal_df
from guildhall.storage import spans
from tests.support.raw_tables import parse_ts
from tests.support.results import assert_matches_sql, assert_rows_equal, collect_by_key
from tests.support.stops import stop_at_write


def make_login_event(event_id, ts, loaded_at):
    return dict(id=event_id, event_code=2, ts=ts, loaded_at=loaded_at)


def test_each_run_appends_new_logins_regardless_of_event_time(spark, raw, target):
    def run_load(*new_events):
        result_df = device_logins_incremental(
            spark, raw(device=new_events), target, cutoffs=()
        )
        return collect_by_key(result_df, "id", "load_run")

    first_event = make_login_event(1, "2024-05-01", "2024-05-01")
    late_event = make_login_event(2, "2001-01-01", "2024-06-01")
    null_ts_event = make_login_event(3, None, "2024-06-01")
    assert run_load(first_event, first_event) == {1: 1}
    assert run_load(first_event, late_event, null_ts_event) == {1: 1, 2: 2, 3: 2}
    assert run_load() == {1: 1, 2: 2, 3: 2}


def get_latest_file(source_dir):
    return max(Path(source_dir, "account_events.parquet").glob("part-*"))


def test_loads_late_arriving_rows_regardless_of_file_mtime_and_name(spark, raw, target):
    device_logins_incremental(
        spark, raw(device=[make_login_event(1, None, "2024-12-20")]), target
    )
    restored_file = get_latest_file(
        raw(
            device=[
                make_login_event(2, None, "2024-12-10"),
                make_login_event(3, None, "2001-01-01"),
            ]
        )
    )
    os.utime(restored_file, (parse_ts("2001-01-02").timestamp(),) * 2)
    restored_file.rename(restored_file.with_name("restored [50%] {a,b}.parquet"))
    result_df = device_logins_incremental(spark, raw(), target)
    assert collect_by_key(result_df, "id", "load_run") == {1: 3, 2: 4, 3: 4}


def test_row_arriving_during_interrupted_backfill_loads_in_next_run(spark, raw, target):
    with stop_at_write("device_logins_incremental", 2):
        device_logins_incremental(
            spark, raw(device=[make_login_event(1, None, "2023-05-01")]), target
        )
    source = raw(
        device=[
            make_login_event(2, None, "2023-12-31 23:00"),
            make_login_event(3, None, "2024-11-01"),
        ]
    )
    result_df = device_logins_incremental(spark, source, target)
    assert collect_by_key(result_df, "id", "load_run") == {1: 1, 2: 2, 3: 3}


def test_reprocesses_file_only_if_replaced(spark, raw, target):
    def run_load():
        return collect_by_key(
            device_logins_incremental(spark, raw(), target, cutoffs=()),
            "id",
            "load_run",
        )

    skipped_file, replaced_file = (
        get_latest_file(raw(device=[make_login_event(i, None, "2024-01-01")]))
        for i in (1, 2)
    )
    run_load()
    # Corrupt the file but preserve its size and mtime, so any run that rereads it fails.
    original_stat = skipped_file.stat()
    skipped_file.write_bytes(bytes(original_stat.st_size))
    os.utime(skipped_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    get_latest_file(
        raw(device=[make_login_event(i, None, "2024-01-01") for i in (2, 3)])
    ).replace(replaced_file)
    assert run_load() == {1: 1, 2: 1, 3: 2}


def test_incremental_merge_inserts_late_arriving_offer(spark, raw, target):
    for offer_id, loaded_at in ((1, "2024-12-20"), (2, "2024-12-10")):
        source = raw(
            offer_events=[
                dict(offer_instance_id=offer_id, state="ACTIVE", loaded_at=loaded_at)
            ]
        )
        merged_df = offer_response_merge(spark, source, target)
    assert collect_by_key(merged_df, "offer_id", "first_batch", "last_batch") == {
        1: (3, 3),
        2: (4, 4),
    }


def test_history_with_backdated_snapshots_matches_full_rebuild(spark, raw, target):
    def load_snapshots(*snapshots):
        source = raw(
            company=[
                dict(company_rid=c, created_ts=ts, title=t) for c, ts, t in snapshots
            ]
        )
        history_df = company_snapshot_history(spark, source, target)
        assert_matches_sql(
            history_df, load_definition("company_snapshot_history"), source
        )
        return collect_by_key(
            history_df.where("is_current"), "company_rid", "version_number", "title"
        )

    initial_snapshots = [
        (c, ts, t)
        for c in (1, 2, 3)
        for ts, t in (("2024-01-01", "A"), ("2024-12-01", "B"))
    ]
    load_snapshots(*initial_snapshots, (1, "2024-09-01", "A"))
    late_snapshots = [
        (1, "2024-03-01", "between"),
        (2, "2024-12-01", "A"),
        (4, "2020-01-01", "old"),
    ]
    assert load_snapshots(*late_snapshots) == {
        1: (4, "B"),
        2: (1, "A"),
        3: (2, "B"),
        4: (1, "old"),
    }


def test_incremental_merge_upserts_only_offers_with_new_events(spark, raw, target):
    def merge_events(*events):
        columns = ("offer_instance_id", "state", "ts", "loaded_at")
        source = raw(
            offer_events=[dict(zip(columns, event, strict=True)) for event in events]
        )
        merged_df = offer_response_merge(spark, source, target, cutoffs=())
        return collect_by_key(
            merged_df, "offer_id", "offer_response_ts", "first_batch", "last_batch"
        )

    april = parse_ts("2024-04-01")
    may = parse_ts("2024-05-01")
    june = parse_ts("2024-06-01")
    merge_events((1, "DECLINED", may, may), (2, "ACTIVE", may, may))
    expected = {1: (may, 1, 2), 2: (None, 1, 1), 3: (june, 2, 2)}
    assert (
        merge_events((1, "CHANGED", april, june), (3, "EXPIRED", june, june))
        == expected
    )
    assert merge_events() == expected


def test_interrupted_login_load_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, target
):
    with stop_at_write("device_logins_incremental", 2):
        device_logins_incremental(spark, awkward_dir, target)
    result_df = device_logins_incremental(spark, awkward_dir, target)
    assert_matches_sql(
        result_df, load_definition("device_logins_incremental"), awkward_dir
    )


def test_interrupted_merge_leaves_table_readable_and_can_be_rerun(
    spark, awkward_dir, target
):
    with stop_at_write("offer_response_merge", 3):
        offer_response_merge(spark, awkward_dir, target)
    partial_df = target.table("offer_response_merge").read()
    assert_rows_equal(partial_df.select("last_batch").distinct(), [(1,), (2,)])
    result_df = offer_response_merge(spark, awkward_dir, target)
    assert_matches_sql(result_df, load_definition("offer_response_merge"), awkward_dir)


def test_history_has_one_version_per_change_and_is_idempotent(spark, raw, target):
    snapshots = [
        ("2024-01-01", "lost to the higher id"),
        ("2024-01-01", "A"),
        ("2024-02-01", None),
        ("2024-03-01", None),
        ("2024-08-01", None),
        ("2024-09-01", "A"),
    ]
    source = raw(
        company=[
            dict(company_rid=7, created_ts=ts, title=title) for ts, title in snapshots
        ]
    )
    for _ in range(2):
        history_df = company_snapshot_history(spark, source, target)
        assert collect_by_key(
            history_df, "version_number", "title", "valid_to", "is_current"
        ) == {
            1: ("A", parse_ts("2024-02-01"), False),
            2: (None, parse_ts("2024-09-01"), False),
            3: ("A", None, True),
        }


def test_reads_only_rows_overlapping_batch_time_ranges(spark, target, monkeypatch):
    def read_overlapping(*minutes):
        batch_df = create_literal_df(
            spark, [(minute,) for minute in minutes], "id bigint"
        )
        return increments.read_overlapping_rows(
            table, batch_df, margin=timedelta(minutes=2)
        )

    table = target.table("minutes", sorted_by="id")
    table.append(spark.range(-5000, 5000), batch=0)
    assert_rows_equal(read_overlapping(), [])
    assert_rows_equal(
        read_overlapping(-10, 3000, 3005),
        [(m,) for m in (*range(-12, -7), *range(2998, 3008))],
    )
    monkeypatch.setattr(spans, "MAX_SPANS", 1)
    assert_rows_equal(
        read_overlapping(-10, 3000, 3005), [(minute,) for minute in range(-12, 3008)]
    )
