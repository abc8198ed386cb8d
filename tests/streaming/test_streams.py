"""Streaming results are independent of batch boundaries, arrival order and restarts."""

import os
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from guildhall.definitions import load_definition
from guildhall.jobs import JOBS, JOBS_BY_THEME
from guildhall.streaming.activity import (
    activity_sessions_stream,
    successful_logins_stream,
)
from guildhall.streaming.offer_states import offer_state_stream
from guildhall.streaming.runner import Pace
from tests.support.awkward_data import generate_edge_case_tables
from tests.support.raw_tables import parse_ts, deliver
from tests.support.results import assert_matches_sql, assert_rows_equal
from tests.support.stops import stop_at_write

NUM_BATCHES = 3


@pytest.fixture(scope="module")
def scattered_dir(tmp_path_factory):
    """Write edge-case tables with rows and their duplicates randomly distributed across files."""
    folder = tmp_path_factory.mktemp("scattered")
    tables = generate_edge_case_tables(seed=2)
    for batch_id in range(NUM_BATCHES):
        deliver(
            folder,
            **{name: rows[batch_id::NUM_BATCHES] for name, rows in tables.items()},
        )
    return str(folder)


@pytest.mark.parametrize("name", [job.__name__ for job in JOBS_BY_THEME["Streams"]])
def test_stream_recovers_from_mid_batch_failure(spark, scattered_dir, target, name):
    run_job = partial(JOBS[name], spark, scattered_dir, target, Pace(files_per_batch=1))
    with stop_at_write(name, 2):
        run_job()
    assert_matches_sql(run_job(), load_definition(name), scattered_dir)
    assert target.table(name).has_batch(NUM_BATCHES - 1)


@pytest.mark.parametrize("name", ["offer_state_stream", "service_fee_stream"])
def test_committed_but_unacknowledged_batch_is_applied_exactly_once(
    spark, scattered_dir, target, name
):
    run_job = partial(JOBS[name], spark, scattered_dir, target, Pace(files_per_batch=1))
    with stop_at_write(name, 2, completed=True):
        run_job()
    assert_matches_sql(run_job(), load_definition(name), scattered_dir)


def test_late_story_merges_two_sessions(spark, raw, target):
    def ingest_stories(*timestamps):
        stories = [dict(user_id=1, ts=ts, loaded_at=ts) for ts in timestamps]
        sessions_df = activity_sessions_stream(spark, raw(story=stories), target)
        return sessions_df.select("session_start", "session_end", "story_count")

    first, middle, last = (
        parse_ts(f"2024-05-01 {time}") for time in ("10:00", "10:30", "11:00")
    )
    assert_rows_equal(ingest_stories(first, last), [(first, first, 1), (last, last, 1)])
    assert_rows_equal(ingest_stories(middle), [(first, last, 3)])


def test_story_matches_late_request_across_midnight(spark, raw, target):
    def make_event_rows(ts, **columns):
        return [dict(request_id=1, ts=ts, loaded_at=ts, **columns)]

    source = raw(story=make_event_rows("2024-05-01 23:30", id=7, event_code=2))
    assert_rows_equal(successful_logins_stream(spark, source, target), [])
    for _ in range(2):
        raw(request=make_event_rows("2024-05-02 00:30", success=True))
        assert_rows_equal(
            successful_logins_stream(spark, source, target).select("story_id"), [(7,)]
        )


def test_reads_new_file_with_old_modification_time(spark, raw, target):
    def write_draft_event(offer_id):
        return raw(
            offer_events=[
                dict(offer_instance_id=offer_id, state="DRAFT", ts="2024-05-01")
            ]
        )

    offer_state_stream(spark, write_draft_event(1), target)
    source = write_draft_event(2)
    os.utime(max(Path(source, "offer_events.parquet").iterdir()), (0, 0))
    assert_rows_equal(
        offer_state_stream(spark, source, target).select("offer_id"), [(1,), (2,)]
    )


def test_stream_starts_with_empty_source_directory(spark, tmp_path, target):
    (tmp_path / "offer_events.parquet").mkdir()
    assert_rows_equal(offer_state_stream(spark, str(tmp_path), target), [])
    event = dict(offer_instance_id=1, state="DRAFT", ts="2024-05-01")
    states_df = offer_state_stream(
        spark, deliver(tmp_path, offer_events=[event]), target
    )
    assert_rows_equal(states_df, [(1, "DRAFT", parse_ts("2024-05-01"), None, True)])


def test_logins_are_deduplicated_regardless_of_lateness(spark, raw, target):
    old = dict(
        id=1,
        event_code=2,
        username=" ÉA",
        ts="2001-01-01 23:59",
        loaded_at="2024-01-01",
    )
    undated = dict(id=2, event_code=2, loaded_at="2024-09-01")
    for batch in ([old, dict(event_code=3, loaded_at="2024-01-01")], [undated, old]):
        logins_df = JOBS["device_logins_stream"](spark, raw(device=batch), target)
    expected = [(1, " éa", date(2001, 1, 1)), (2, None, None)]
    assert_rows_equal(logins_df.select("id", "username", "event_date"), expected)


def test_daily_counts_deduplicate_users_and_events_across_batches(spark, raw, target):
    def make_login(event_id, username, loaded_at="2024-05-02"):
        return dict(
            id=event_id,
            event_code=2,
            username=username,
            ts="2024-05-01",
            loaded_at=loaded_at,
        )

    second_batch = [
        make_login(1, "Ann"),
        make_login(3, "ANN"),
        make_login(4, "bob", "2024-05-02 00:00:00.000001"),
    ]
    for batch in ([make_login(1, "Ann"), make_login(2, None)], second_batch):
        counts_df = JOBS["daily_device_logins_stream"](spark, raw(device=batch), target)
    assert_rows_equal(counts_df, [(date(2024, 5, 1), None, 3, 1, 1)])


def test_late_charge_is_counted_without_replacing_latest_charge(spark, raw, target):
    def make_charge(term_id, fee_pct, ts, amount=None):
        fields = dict(
            trx_type="APAdjustment", accounting_subtype="Service Fee", amount=amount
        )
        return dict(term_id=term_id, service_fee_pct=fee_pct, created_ts=ts, **fields)

    latest_ts = parse_ts("2024-05-01")
    raw(term=[dict(id=1, contract_id=7), dict(id=2, contract_id=7), dict(id=3)])
    second_batch = [
        make_charge(1, 1, "2020-01-01", -2),
        make_charge(2, 2, None),
        make_charge(1, None, latest_ts),
        make_charge(3, 3, latest_ts),
    ]
    for batch in (
        [make_charge(2, 10, latest_ts, 5), make_charge(1, 20, latest_ts)],
        second_batch,
    ):
        fees_df = JOBS["service_fee_stream"](spark, raw(ledger=batch), target)
    assert_rows_equal(fees_df, [(7, 20, latest_ts, 4, 3)])
