"""Reference SQL definitions of the jobs' expected results.

Each ``<job>.sql`` file sits next to the job's code and defines its result in DuckDB SQL, without
regard for scalability. Tests compare job output against it. ``{{name}}`` includes another file.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def find_definition_files() -> dict[str, Path]:
    """Return the path of every SQL definition, keyed by name."""
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/*.sql"))}


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` with the named definition as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_definition(match[1])})", sql)


def load_definition(name: str) -> str:
    """Return a self-contained SQL statement that computes ``name`` from the raw tables."""
    return expand_includes(find_definition_files()[name].read_text(encoding="utf-8"))
