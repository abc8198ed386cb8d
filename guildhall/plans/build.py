"""Build a set of models for a target."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from threading import Event
from typing import Any

from pyspark.sql import DataFrame

from guildhall.models.model import Model
from guildhall.session import DEFAULT_THREADS, run_concurrently
from guildhall.sources.reader import Sources
from guildhall.storage.target import Target

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuiltModel:
    """A model with its published DataFrame and, if computed, its row count."""

    model: Model
    rows: DataFrame
    row_count: int | None


class BuildError(Exception):
    """Raised when models fail. Their downstream models were skipped; all others were built."""

    def __init__(self, failed: Mapping[str, Exception], skipped: Iterable[str]) -> None:
        self.failed = dict(failed)
        self.skipped = list(skipped)
        lines = [f"{name} failed: {error}" for name, error in self.failed.items()]
        super().__init__(
            "\n".join([*lines, *(f"{name} was skipped" for name in self.skipped)])
        )


def read_model(
    model: Model, sources: Sources, target: Target, variables: Mapping[str, Any]
) -> DataFrame:
    """Read a table model's stored table if it exists; otherwise compute the model from sources."""
    table = target.table(model.name)
    if model.materialized == "table" and table.exists():
        return table.read()
    return model.compute(sources, variables)


def build_models(
    models: Iterable[Model],
    sources: Sources,
    target: Target,
    variables: Mapping[str, Any],
    threads: int = DEFAULT_THREADS,
    counted: bool = True,
) -> list[BuiltModel]:
    """Publish and optionally count models concurrently; each waits only for its dependencies."""
    models = list(models)
    built: dict[str, BuiltModel] = {}
    failed: dict[str, Exception] = {}
    done_events = {model.name: Event() for model in models}

    def read_parent(parent: Model) -> DataFrame:
        if parent.name in built:
            return built[parent.name].rows
        return read_model(parent, sources, target, variables)

    def wait_and_check_failed(ancestor: Model) -> bool:
        if ancestor.name in done_events:
            done_events[ancestor.name].wait()
        return ancestor.name in failed

    def build_model(model: Model) -> None:
        try:
            if not any(map(wait_and_check_failed, model.ancestors)):
                parent_dfs = [read_parent(parent) for parent in model.parents]
                df = model.compute(sources, variables, parent_dfs)
                df = model.publish(df, sources, variables, target)
                built[model.name] = BuiltModel(
                    model, df, df.count() if counted else None
                )
                log.info("built %s %s", model.materialized, model.name)
        except Exception as error:
            failed[model.name] = error
        finally:
            done_events[model.name].set()

    # Start lower levels first to avoid deadlock: no thread waits on a model that is still queued.
    run_concurrently(
        sources.spark,
        build_model,
        sorted(models, key=lambda model: model.level),
        threads,
    )
    if failed:
        skipped = [
            m.name for m in models if m.name not in built and m.name not in failed
        ]
        raise BuildError(failed, skipped) from next(iter(failed.values()))
    return [built[model.name] for model in models]
