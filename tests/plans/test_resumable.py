"""Tests for resuming an interrupted build."""

from guildhall import Sources
from guildhall.definitions import load_definition
from guildhall.models.logins import ACCOUNT_LOGIN_ACTIVITY, USER_LOGIN_DATES
from guildhall.models.verifications import EMAIL_VERIFIED_TIMES
from guildhall.plans.resumable import store_models
from tests.support.results import assert_matches_sql, collect_by_key
from tests.support.stops import stop_at_write

MODELS = [ACCOUNT_LOGIN_ACTIVITY, EMAIL_VERIFIED_TIMES, USER_LOGIN_DATES]


def test_restart_builds_only_missing_models(spark, awkward_dir, empty_dir, target):
    def run_build(source_dir, run_id="monday"):
        journal = store_models(MODELS, Sources(spark, source_dir), target, run_id, {})
        return list(
            map(
                collect_by_key(journal, "model_name", "built_in_attempt").get,
                model_names,
            )
        )

    model_names = [model.name for model in MODELS]
    with stop_at_write("user_login_dates"):
        run_build(awkward_dir)
    assert target.table_names() == model_names[:2]

    # The sources are empty, so the expected rows can only come from the first attempt's tables.
    assert run_build(empty_dir) == [1, 1, 2]
    assert run_build(empty_dir) == [1, 1, 2]
    for name in model_names:
        assert_matches_sql(
            target.table(name).read(), load_definition(name), awkward_dir
        )

    assert run_build(empty_dir, run_id="tuesday") == [1, 1, 1]
    assert target.table("user_login_dates").read().isEmpty()
