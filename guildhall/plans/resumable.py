"""A build that materializes every model as a table and can resume after an interruption."""

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildhall.models.model import Model
from guildhall.operators.frames import create_literal_df
from guildhall.sources.reader import Sources
from guildhall.storage.target import Target

log = logging.getLogger(__name__)

_JOURNAL_SCHEMA = "model_name string, built_in_attempt int, row_count bigint"


def store_models(
    models: Sequence[Model],
    sources: Sources,
    target: Target,
    run_id: str,
    variables: Mapping[str, Any],
) -> DataFrame:
    """Write the models as tables in the given order, skipping those already completed in this run.

    Each table is recorded in the run's journal once it is complete, and models read the stored
    tables of their completed parents. Calling again with the same ``run_id`` resumes the run; a new
    ID rebuilds everything. Returns the journal.
    """
    spark = sources.spark
    journal = target.table(f"run_journals/{run_id}")
    empty_journal = create_literal_df(spark, [], _JOURNAL_SCHEMA)
    # Safe to collect: the journal has only one entry per model.
    entries = journal.read_or_empty(empty_journal).collect()
    completed = {entry.model_name for entry in entries}
    attempt = 1 + max((entry.built_in_attempt for entry in entries), default=0)

    def read_parent(parent: Model) -> DataFrame:
        if parent.name in completed:
            return target.table(parent.name).read()
        return parent.compute(sources, variables)

    for model in models:
        if model.name in completed:
            log.info("kept %s from an earlier attempt", model.name)
            target.publish_view(model.name, target.table(model.name).read())
            continue
        df = model.compute(
            sources, variables, [read_parent(parent) for parent in model.parents]
        )
        entry = (model.name, attempt, target.publish_table(model.name, df).count())
        completed.add(model.name)
        journal.append(
            create_literal_df(spark, [entry], _JOURNAL_SCHEMA), journal.next_batch()
        )
        log.info("stored %s in attempt %d: %d rows", *entry)
    return journal.read_or_empty(empty_journal).where(
        F.col("model_name").isin([model.name for model in models])
    )
