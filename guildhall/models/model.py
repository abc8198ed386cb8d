"""Model definition: metadata, dependencies and materialization."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession

from guildhall.models.views import render_view_sql
from guildhall.operators.frames import quoted
from guildhall.session import run_concurrently
from guildhall.sources.reader import Sources
from guildhall.storage.target import Target


@dataclass(frozen=True)
class Model:
    """A named dataset computed by ``build(sources, *parent_dfs, **variables)``.

    ``key`` lists the unique key columns and is empty if duplicates are allowed. If the model's job
    returns a subset of its columns, ``returned`` lists them as SQL expressions.
    """

    name: str
    build: Callable[..., DataFrame]
    key: tuple[str, ...] = ()
    returned: tuple[str, ...] = ()
    parents: tuple["Model", ...] = ()
    variables: tuple[str, ...] = ()
    layer: Literal["staging", "marts"] = "staging"
    materialized: Literal["view", "table"] = "view"

    @property
    def level(self) -> int:
        """Depth in the dependency graph: 0 without parents, else the highest parent level plus 1."""
        return max((parent.level + 1 for parent in self.parents), default=0)

    @property
    def ancestors(self) -> list["Model"]:
        """All direct and transitive upstream models."""
        return [
            model for parent in self.parents for model in (*parent.ancestors, parent)
        ]

    def compute(
        self,
        sources: Sources,
        variables: Mapping[str, Any],
        parent_dfs: Sequence[DataFrame] | None = None,
    ) -> DataFrame:
        """Build the model's DataFrame, computing ``parent_dfs`` from the sources if omitted."""
        if parent_dfs is None:
            parent_dfs = [parent.compute(sources, variables) for parent in self.parents]
        model_variables = {name: variables.get(name) for name in self.variables}
        return self.build(sources, *parent_dfs, **model_variables)

    def publish(
        self,
        df: DataFrame,
        sources: Sources,
        variables: Mapping[str, Any],
        target: Target,
    ) -> DataFrame:
        """Publish ``df`` as the model's view or table and return the published DataFrame."""
        if self.materialized == "table":
            return target.publish_table(self.name, df)
        if target.schema:
            columns = ", ".join(map(quoted, df.columns))
            sql = render_view_sql(self.name, sources, variables)
            target.publish_lasting_view(self.name, f"SELECT {columns} FROM ({sql})")
        return target.publish_view(self.name, df)

    def principal_columns(self, df: DataFrame) -> DataFrame:
        """Select the ``returned`` expressions, or all columns if none are configured."""
        return df.selectExpr(*self.returned) if self.returned else df

    def run(
        self,
        spark: SparkSession,
        source_dir: str,
        target: Target | None = None,
        **variables: Any,
    ) -> DataFrame:
        """Publish the upstream models, then this model, and return its job's output columns."""
        sources, target = Sources(spark, source_dir), target or Target.scratch(spark)

        def publish_model(model: Model) -> DataFrame:
            df = model.compute(
                sources,
                variables,
                run_concurrently(spark, publish_model, model.parents),
            )
            return model.publish(df, sources, variables, target)

        return self.principal_columns(publish_model(self))
