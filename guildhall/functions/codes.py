"""Column expressions for business rules, code mappings and keys."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter between country, state and city in the address map key.
ADDRESS_SEPARATOR = "~!~"


def case_when(rules: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching rule."""
    first, *rest = rules
    case_expr = F.when(*first)
    for condition, value in rest:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def map_codes(column: str, mapping: Mapping[Any, Any], otherwise: Any = None) -> Column:
    """Map column values by exact match; unmapped values and nulls become ``otherwise``."""
    return case_when(
        ((F.col(column) == old, new) for old, new in mapping.items()), otherwise
    )


def is_true(flag: Column | str) -> Column:
    """Return the flag, treating null as false."""
    return F.coalesce(flag, F.lit(False))


def address_hash(
    country: str = "country", state: str = "state", city: str = "city"
) -> Column:
    """Return the MD5 join key for the address map. Null parts are hashed as empty strings."""
    return F.md5(F.array_join(F.array(country, state, city), ADDRESS_SEPARATOR, ""))
