"""Spark SQL templates of the staging models, used for persistent catalog views.

A catalog can only store SQL text, which must stay correct as the source data changes. Each view
model therefore has a SQL template here in addition to its DataFrame implementation, which is used
in builds and adapts to the current key skew. Tests verify that the two are equivalent.

``{{name}}`` expands to a source, another view or a variable. ``{{name.*}}`` expands to a source
including its undeclared columns.
"""

import re
from collections.abc import Mapping
from importlib.resources import files
from typing import Any

from guildhall.sources.reader import Sources

_PLACEHOLDER = re.compile(r"\{\{(\w+)(\.\*)?\}\}")
# SQL type of each variable. Unset variables default to the current UTC time at query time.
_VARIABLE_TYPES = {"as_of": "date", "load_ts": "timestamp_ntz"}
_UTC_NOW = "convert_timezone('UTC', localtimestamp())"


def render_view_sql(name: str, sources: Sources, variables: Mapping[str, Any]) -> str:
    """Render a view's template into a single SQL statement that references only raw tables."""

    def expand_placeholder(placeholder: re.Match) -> str:
        ref_name = placeholder[1]
        if ref_name in _VARIABLE_TYPES:
            value = (
                f"'{variables[ref_name].isoformat()}'"
                if variables.get(ref_name)
                else _UTC_NOW
            )
            return f"CAST({value} AS {_VARIABLE_TYPES[ref_name]})"
        if (files(__name__) / f"{ref_name}.sql").is_file():
            return f"({render_view_sql(ref_name, sources, variables)})"
        return (
            f"({sources.sql(ref_name, with_undeclared_columns=bool(placeholder[2]))})"
        )

    return _PLACEHOLDER.sub(
        expand_placeholder,
        (files(__name__) / f"{name}.sql").read_text(encoding="utf-8"),
    )
