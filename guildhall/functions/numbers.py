"""Numeric parsing and arithmetic. Malformed input returns null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"

_AMOUNT_PATTERN = r"^[+-]?\d{1,30}(\.\d+)?\z"
_ID_PATTERN = r"^[+-]?\d+(\.\d+)?\z"


def _trimmed_if_matching(text: Column, pattern: str) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(pattern), trimmed)


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal string, rounding half away from zero to cents."""
    return _trimmed_if_matching(text, _AMOUNT_PATTERN).try_cast(MONEY)


def is_invalid_amount(text: Column) -> Column:
    """Check whether the text is non-blank but cannot be parsed as an amount. Never null."""
    return F.coalesce(F.trim(text) != "", F.lit(False)) & parse_amount(text).isNull()


def parse_id(text: Column) -> Column:
    """Parse a 64-bit id, rounding half away from zero.

    The value is cast through decimal because a double would lose precision on long ids.
    """
    return (
        _trimmed_if_matching(text, _ID_PATTERN)
        .try_cast("decimal(38,0)")
        .try_cast("bigint")
    )


def sum_amounts(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding down even for negative dividends."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )
