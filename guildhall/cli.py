"""Build, test and query the marketplace's analytics tables.

The exit status is 0 on success, 1 if a model, data test or audit failed, and 2 for a wrong call.
"""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from guildhall.jobs import JOBS, JOBS_BY_THEME
from guildhall.loads.opening_extract import load_opening_extract, read_opening_extract
from guildhall.models.model import Model
from guildhall.operators.comparison import compare_columns
from guildhall.plans.build import BuildError
from guildhall.plans.resumable import store_models
from guildhall.plans.runs import full_refresh_run, selected_models_run
from guildhall.plans.selection import MODELS, UnknownModelError, select_models
from guildhall.quality.migration import report_row_comparison
from guildhall.quality.model_audits import audit_migration, rebuild_for_audit
from guildhall.quality.suite import DATA_TESTS, data_test_run
from guildhall.session import build_session
from guildhall.sources.locations import open_location
from guildhall.sources.reader import Sources, SourceSchemaError
from guildhall.storage.target import ENVIRONMENTS, Target
from guildhall.streaming.invoice_addresses import (
    apply_address_changes,
    read_address_changes,
)
from guildhall.streaming.runner import Pace

log = logging.getLogger(__name__)

SUCCESS, FAILURE = 0, 1


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _show_results(
    rows: DataFrame, options: Namespace, must_hold: str | None = None
) -> int:
    """Print the first rows. Any whose ``must_hold`` is false come first and fail the command."""
    (rows.sort(must_hold) if must_hold else rows).show(options.rows, truncate=False)
    is_sound = must_hold is None or rows.where(~rows[must_hold]).isEmpty()
    return SUCCESS if is_sound else FAILURE


def _get_selected_models(options: Namespace) -> list[Model]:
    chosen = select_models(options.select) if options.select else MODELS
    return sorted(chosen, key=lambda model: model.level)


def _get_run_variables(options: Namespace) -> dict[str, date | datetime | None]:
    return {"as_of": options.as_of, "load_ts": options.load_ts}


def _create_sources(options: Namespace, target: Target) -> Sources:
    return Sources(target.spark, options.source, checked=True)


def _build(options: Namespace, target: Target) -> int:
    """Build all models, or the selected ones, and replace their tables."""
    selection = options.select
    run = (
        partial(selected_models_run, select=selection)
        if selection
        else full_refresh_run
    )
    return _show_results(
        run(target.spark, options.source, target, **_get_run_variables(options)),
        options,
    )


def _store(options: Namespace, target: Target) -> int:
    """Store models as tables, views too; the same run id resumes a run that stopped."""
    models = _get_selected_models(options)
    sources = _create_sources(options, target)
    journal = store_models(
        models, sources, target, options.run_id, _get_run_variables(options)
    )
    return _show_results(journal, options)


def _test(options: Namespace, target: Target) -> int:
    """Verify the source schemas and run every data test, or the named ones."""
    _create_sources(options, target).verify()
    tests = [JOBS[name] for name in dict.fromkeys(options.only)]
    verdicts = data_test_run(target.spark, options.source, target, tests)
    return _show_results(verdicts, options, must_hold="passed")


def _audit(options: Namespace, target: Target) -> int:
    """Rebuild models and compare each with the legacy table of the same name."""
    models = _get_selected_models(options)
    location = open_location(target.spark, options.legacy)
    legacy = {
        m.name: location.read_as_stored(m.name) for m in models if location.has(m.name)
    }
    rebuilt = rebuild_for_audit(
        _create_sources(options, target), target, _get_run_variables(options), models
    )
    return _show_results(
        audit_migration(rebuilt, legacy, target), options, must_hold="signed_off"
    )


def _compare(options: Namespace, target: Target) -> int:
    """Compare any two tables of the source location, by row and by column."""
    location = open_location(target.spark, options.source)
    old = location.read_as_stored(options.old)
    new = location.read_as_stored(options.new)
    values = options.columns or [
        c for c in old.drop(*options.key).columns if c in new.columns
    ]
    name = f"{options.old}_against_{options.new}"
    rows = report_row_comparison(old, new, [*options.key, *values], target, name)
    _show_results(
        compare_columns(old, new, options.key, values).sort("column_name", "outcome"),
        options,
    )
    return SUCCESS if rows.where("verdict != 'same'").isEmpty() else FAILURE


def _run(options: Namespace, target: Target) -> int:
    """Run one job. A result that the job does not publish itself is stored under its name."""
    job = JOBS[options.job]
    accepted = inspect.signature(job).parameters
    offered = {
        "target": target,
        "pace": Pace(options.every, options.files_per_batch),
        "retrain": not options.saved_model,
        **_get_run_variables(options),
    }
    arguments = {name: value for name, value in offered.items() if name in accepted}
    rows = job(target.spark, options.source, **arguments)
    return _show_results(
        rows if "target" in accepted else target.publish_table(options.job, rows),
        options,
    )


def _query(options: Namespace, target: Target) -> int:
    """Run SQL over the sources, the stored tables, and views of the models that are not stored."""
    sources = _create_sources(options, target)
    stored = target.table_names()
    sources.register()
    for name in stored:
        target.publish_view(name, target.table(name).read())
    for model in MODELS:
        if (
            model.name not in stored
            and target.view_name(model.name) in options.sql.lower()
        ):
            target.publish_view(
                model.name, model.compute(sources, _get_run_variables(options))
            )
    return _show_results(target.spark.sql(options.sql), options)


def _load_extract(options: Namespace, target: Target) -> int:
    """Load the comma-separated extract of openings that lies in the source folder."""
    load = load_opening_extract(
        read_opening_extract(target.spark, options.source), target
    )
    return _show_results(load.outcomes().groupBy("outcome").count(), options)


def _apply_addresses(options: Namespace, target: Target) -> int:
    """Apply the invoice address changes that arrive in the source folder."""
    pace = Pace(options.every, options.files_per_batch)
    changes = read_address_changes(target.spark, options.source, pace)
    return _show_results(apply_address_changes(changes, target, pace), options)


def _list_jobs() -> int:
    for theme, jobs in JOBS_BY_THEME.items():
        print(theme)
        print(
            *(f"  {job.__name__:30}{_get_docstring_summary(job)}" for job in jobs),
            sep="\n",
        )
    return SUCCESS


def _build_parser() -> ArgumentParser:
    common, dates, selection, pace = (ArgumentParser(add_help=False) for _ in range(4))
    common.add_argument("--source", required=True, help="a folder, or catalog:<schema>")
    common.add_argument(
        "--target", required=True, help="the folder that holds the environments"
    )
    common.add_argument("--env", choices=ENVIRONMENTS, default="dev")
    common.add_argument(
        "--schema", help="also publish in the catalog, in <schema>_<env>"
    )
    common.add_argument(
        "--rows", type=int, default=50, help="how many result rows to print"
    )
    dates.add_argument("--as-of", type=date.fromisoformat, help="default: today")
    dates.add_argument(
        "--load-ts", type=datetime.fromisoformat, help="UTC; default: now"
    )
    selection.add_argument(
        "--select", nargs="+", help="model, +model or tag:<layer or tag>"
    )
    pace.add_argument(
        "--every", help="keep a stream running at this interval, e.g. '5 minutes'"
    )
    pace.add_argument("--files-per-batch", type=int, help="the most files in one batch")

    parser = ArgumentParser(prog="guildhall", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(name: str, action: Callable, *shared: ArgumentParser) -> ArgumentParser:
        own = commands.add_parser(
            name, parents=[common, *shared], help=_get_docstring_summary(action)
        )
        own.set_defaults(action=action)
        return own

    commands.add_parser("list", help="List the jobs.")
    command("build", _build, selection, dates)
    command("store", _store, selection, dates).add_argument("--run-id", required=True)
    tests = [test.__name__ for test in DATA_TESTS]
    command("test", _test).add_argument(
        "--only", nargs="+", choices=tests, default=tests
    )
    audit = command("audit", _audit, selection, dates)
    audit.add_argument("--legacy", required=True, help="a folder, or catalog:<schema>")
    compare = command("compare", _compare)
    compare.add_argument("old", help="the name of the table that is to be replaced")
    compare.add_argument("new", help="the name of its replacement")
    compare.add_argument(
        "--key", nargs="+", required=True, help="the columns that pair the rows"
    )
    compare.add_argument(
        "--columns", nargs="+", help="default: all that both tables have"
    )
    run = command("run", _run, dates, pace)
    run.add_argument("job", choices=JOBS, metavar="job", help="one of the listed jobs")
    run.add_argument(
        "--saved-model", action="store_true", help="score without training"
    )
    command("query", _query, dates).add_argument("sql")
    command("load-extract", _load_extract)
    command("apply-addresses", _apply_addresses, pace)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command == "list":
        return _list_jobs()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("guildhall").setLevel(logging.INFO)
    target = Target(build_session(), options.target, options.env, options.schema)
    try:
        return options.action(options, target)
    except UnknownModelError as error:
        parser.error(str(error))
    except (BuildError, SourceSchemaError, FileNotFoundError) as error:
        log.error("%s", error)
        return FAILURE
