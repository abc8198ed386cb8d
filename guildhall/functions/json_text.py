"""Extract typed values from JSON strings using Spark's variant type.

A variant distinguishes a JSON null from a missing key, and a number from a string.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildhall.functions.numbers import MONEY

_NUMBER_PATTERN = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,3})? *\z"


def with_parsed_json(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse JSON into the variant column ``output_col``, so later lookups share a single parse.

    The result is null unless the input is exactly one JSON value with no duplicate keys. Spark's
    parser ignores trailing content after the first value, so the input is wrapped in an array with
    its own hash appended as a sentinel. The sentinel is at index 1 only if the input was one value.
    """
    sentinel = F.xxhash64(json_col)
    wrapped = F.concat(
        F.lit("["), F.col(json_col), F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    is_single_value = F.try_variant_get(output_col, "$[1]", "bigint") == sentinel
    return df.withColumn(output_col, F.try_parse_json(wrapped)).withColumn(
        output_col,
        F.when(is_single_value, F.try_variant_get(output_col, "$[0]", "variant")),
    )


def _has_type(document: str, path: str, type_name: str) -> Column:
    return (
        F.schema_of_variant(F.try_variant_get(document, path, "variant")) == type_name
    )


def json_has(document: str, path: str) -> Column:
    """Check whether the path exists, even if its value is JSON null."""
    return F.try_variant_get(document, path, "variant").isNotNull()


def json_string(document: str, path: str) -> Column:
    """Extract the value at the path if it is a string."""
    return F.when(
        _has_type(document, path, "STRING"), F.try_variant_get(document, path, "string")
    )


def json_id(document: str, path: str) -> Column:
    """Extract the value at the path if it is an integer or digit string that fits in a bigint."""
    is_id = _has_type(document, path, "BIGINT") | json_string(document, path).rlike(
        r"^\d+\z"
    )
    return F.when(is_id, F.try_variant_get(document, path, "bigint"))


def json_amount(document: str, path: str) -> Column:
    """Extract the number or numeric string at the path, rounded half away from zero to cents."""
    text = F.try_variant_get(document, path, "string")
    return F.when(text.rlike(_NUMBER_PATTERN), text).try_cast(MONEY)


def is_json_object(document: str) -> Column:
    """Check whether the document is a JSON object."""
    return F.try_variant_get(document, "$", "map<string,variant>").isNotNull()


def is_json_matrix(document: str, width: int) -> Column:
    """Check whether the document is an array of arrays, each with ``width`` elements."""
    matrix = F.try_variant_get(document, "$", "array<array<variant>>")
    widths_match = F.forall(matrix, lambda row: F.array_size(row).eqNullSafe(width))
    return F.coalesce(widths_match, F.lit(False))
