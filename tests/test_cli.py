"""Tests for CLI output, table writes and exit codes."""

import pytest

from guildhall import Target
from guildhall.cli import FAILURE, SUCCESS, main
from guildhall.jobs import JOBS
from guildhall.streaming.invoice_addresses import ADD, CHANGE_COLUMNS
from tests.support.raw_tables import write_parquet_file
from tests.support.results import collect_by_key

PAIR_COLUMNS = {"draft_proposal_uid": "bigint", "job_application_uid": "bigint"}


@pytest.fixture
def command(target):
    return lambda source, *args: main(
        [*args, "--source", str(source), "--target", target.root]
    )


def test_list_describes_every_job(capsys):
    assert main(["list"]) == SUCCESS
    job_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[0] == " "
    ]
    assert job_names == list(JOBS)


def test_query_reads_materialized_tables_and_live_views(spark, raw, command, capsys):
    source = raw(offers=[dict(instance_id=1)])
    assert (
        command(source, "build", "--env", "prod", "--select", "offer_fact") == SUCCESS
    )
    spark.catalog.dropTempView("prod_offer_fact")
    raw(offers=[dict(instance_id=2)], project=[dict(id=77)])
    sql = "SELECT offer_id, id FROM prod_offer_fact JOIN prod_catalog_projects_copy ON id = 77"
    capsys.readouterr()
    assert command(source, "query", sql, "--env", "prod") == SUCCESS
    output = capsys.readouterr().out.replace(" ", "")
    assert "|1|77|" in output and "|2|77|" not in output


def test_unknown_model_exits_with_usage_error(empty_dir, command, capsys):
    with pytest.raises(SystemExit, match="2"):
        command(empty_dir, "build", "--select", "nothing")
    assert "no model matches 'nothing'" in capsys.readouterr().err


def test_build_with_missing_sources_fails_and_logs_model_name(
    tmp_path, command, caplog
):
    assert command(tmp_path, "build", "--select", "device_logins") == FAILURE
    assert "device_logins failed: account_events cannot be read" in caplog.text


def test_store_materializes_views_as_of_given_date(raw, command, target, capsys):
    source = raw(
        user=[dict(id=1, username="ann")],
        membership=[dict(id=1, title="Plus", membership_category="paid")],
        subscription=[dict(user_id=1, product_id=1, expiry_date="2020-06-01")],
    )
    args = [
        "store",
        "--run-id",
        "a",
        "--as-of",
        "2020-01-01",
        "--select",
        "active_memberships",
    ]
    assert command(source, *args) == SUCCESS
    memberships_df = target.table("active_memberships").read()
    assert collect_by_key(memberships_df, "username", "membership_category") == {
        "ann": "paid"
    }
    capsys.readouterr()
    assert (
        command(source, "query", "SELECT username FROM dev_active_memberships")
        == SUCCESS
    )
    assert "ann" in capsys.readouterr().out


def test_failed_data_test_fails_command_and_is_listed_first(raw, command, capsys):
    assert command(raw(), "test") == SUCCESS
    assert command(raw(persons=[dict(uid=1)]), "test", "--rows", "1") == FAILURE
    assert "|false" in capsys.readouterr().out
    assert command(raw(), "test", "--only", "check_unique_keys") == SUCCESS


def test_audit_succeeds_only_if_every_model_passes(raw, command, tmp_path):
    pair = dict.fromkeys(PAIR_COLUMNS, 1)
    write_parquet_file(
        tmp_path / "legacy" / "submitted_proposals.parquet", PAIR_COLUMNS, [pair]
    )
    args = [
        raw(proposal=[pair]),
        "audit",
        "--legacy",
        str(tmp_path / "legacy"),
        "--select",
    ]
    assert command(*args, "submitted_proposals") == SUCCESS
    assert command(*args, "submitted_proposals", "device_logins") == FAILURE


def test_compare_diffs_two_tables_on_selected_columns(command, tmp_path, capsys):
    columns = {"id": "bigint", "name": "string", "city": "string"}
    write_parquet_file(
        tmp_path / "old.parquet", columns, [dict(id=1, name="A", city="Zenda")]
    )
    write_parquet_file(tmp_path / "new.parquet", columns, [dict(id=1, name="A")])
    args = [tmp_path, "compare", "old", "new", "--key", "id"]
    assert command(*args, "--columns", "name") == SUCCESS
    assert command(*args) == FAILURE
    assert "|city|null_in_new|1|" in capsys.readouterr().out.replace(" ", "")


def test_run_writes_report_to_table_of_same_name(spark, raw, command, target):
    source = raw(offers=[dict(instance_id=1)])
    assert command(source, "run", "offer_labels", "--env", "prod") == SUCCESS
    assert Target(spark, target.root, "prod").table("offer_labels").read().count() == 1


def test_ingests_csv_extract_and_address_changes(command, target, tmp_path):
    extract_path = tmp_path / "openings.csv"
    extract_path.write_text(
        "uid,title,description,amount,is_premium,created_ts\n1,a,b,5,true,\n"
    )
    assert command(extract_path, "load-extract") == SUCCESS
    assert collect_by_key(target.table("opening_extract").read(), "uid", "budget") == {
        1: 5
    }

    write_parquet_file(
        tmp_path / "changes",
        CHANGE_COLUMNS,
        [dict(change=ADD, address_id=1, city="Zenda")],
    )
    assert command(tmp_path / "changes", "apply-addresses") == SUCCESS
    addresses_df = target.table("invoice_address_stream").read()
    assert collect_by_key(addresses_df, "address_id", "city") == {1: "Zenda"}
