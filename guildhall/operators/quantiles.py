"""Exact and approximate quantiles for groups of any size."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildhall.functions.aggregates import min_if
from guildhall.operators.joins import join_null_safe
from guildhall.operators.sequences import OrderedGroups, group_total, running_total
from guildhall.storage.scratch import materialize

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000
# The sketch stores doubles, which preserve cent precision for amounts below this limit.
SKETCH_AMOUNT_LIMIT = 10**13


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute ``row_count``, ``value_count`` (excluding nulls) and the named quantiles per key.

    Quantile q of n values is the value at rank ceil(q * n). Values are first aggregated into a
    histogram, whose counts are then accumulated in buckets, so no task holds a large group.
    """
    histogram = df.groupBy(*keys, value_col).agg(
        F.count("*").alias("_rows"), F.count(value_col).alias("_values")
    )
    cumulative_counts = (
        OrderedGroups.of(materialize(histogram, "histogram"), keys, [value_col])
        .calculate(
            _up_to_here=running_total(F.col("_values")),
            _all=group_total(F.col("_values")),
        )
        .rows()
    )

    def reaches_quantile(q: Fraction) -> Column:
        return F.col("_up_to_here") * q.denominator >= F.col("_all") * q.numerator

    return cumulative_counts.groupBy(*keys).agg(
        F.sum("_rows").alias("row_count"),
        F.sum("_values").alias("value_count"),
        *(
            min_if(value_col, reaches_quantile(q)).alias(name)
            for name, q in quantiles.items()
        ),
    )


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Approximate ``compute_exact_quantiles`` using sketches. Each estimate is an input amount.

    Falls back to exact quantiles for the rare groups whose estimate exceeds the sketch's precision.
    """
    probabilities = [float(q) for q in quantiles.values()]
    estimates = F.percentile_approx(
        F.col(amount_col).cast("double"), probabilities, SKETCH_ACCURACY
    )
    is_imprecise = F.exists(
        estimates, lambda estimate: F.abs(estimate) >= SKETCH_AMOUNT_LIMIT
    )
    amount_type = df.schema[amount_col].dataType
    approx_df = df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.count(amount_col).alias("value_count"),
        *(
            estimates[i].try_cast(amount_type).alias(name)
            for i, name in enumerate(quantiles)
        ),
        is_imprecise.eqNullSafe(True).alias("_is_blurred"),
    )
    approx_df = materialize(approx_df, "quantiles")
    valid_df = approx_df.where("NOT _is_blurred").drop("_is_blurred")
    if (fallback_keys := approx_df.where("_is_blurred").select(*keys)).isEmpty():
        return valid_df
    fallback_df = join_null_safe(df, fallback_keys, keys, "left_semi")
    return valid_df.unionByName(
        compute_exact_quantiles(fallback_df, keys, amount_col, quantiles)
    )
