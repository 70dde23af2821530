"""Group-wise imputation: fill a column's nulls with a statistic of the row's group."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslens.functions.numeric import round_half_even
from saleslens.operators.joins import CheckedLookup
from saleslens.operators.median import (
    approx_group_medians,
    exact_group_medians,
    medians_from_counts,
    value_counts,
    values_at_ranks,
)
from saleslens.session import materialize


@dataclass(frozen=True)
class GroupFill:
    """Fill ``column`` from the median of its group of ``key``, then round to ``places``.

    ``target`` names the fill in the audit table of medians.
    """

    target: str
    column: str
    key: str
    places: int


def fill_values_long(df: DataFrame, fills: Sequence[GroupFill]) -> DataFrame:
    """One row per (fill, input row): ``target``, ``group_value`` (the key) and ``value``."""
    entries = [
        F.struct(
            F.lit(f.target).alias("target"),
            F.col(f.key).cast("string").alias("group_value"),
            F.col(f.column).cast("double").alias("value"),
        )
        for f in fills
    ]
    return df.select(F.inline(F.array(*entries)))


def group_medians(df: DataFrame, fills: Sequence[GroupFill], method: str = "exact") -> DataFrame:
    """Medians for every fill in one pass over ``df``.

    Returns ``target, group_value, row_count, value_count, median``; null keys form no group.
    ``method`` is 'exact' (middle pair averaged) or 'approx' (percentile_approx).
    """
    long = fill_values_long(df, fills)
    keys = ["target", "group_value"]
    if method == "exact":
        return exact_group_medians(long, keys, "value")
    if method == "approx":
        return approx_group_medians(long, keys, "value")
    raise ValueError(f"unknown median method {method!r}")


def apply_group_fills(df: DataFrame, fills: Sequence[GroupFill], medians: DataFrame) -> DataFrame:
    """Fill each column's nulls with its group's median, then round every value of it.

    ``medians`` is the output of :func:`group_medians`. It is materialised once and broadcast
    when small, so the filled table is never shuffled for the lookup.
    """
    lookup = CheckedLookup(medians.select("target", "group_value", "median"))
    out = df
    for i, f in enumerate(fills):
        key_col, median_col = f"_fill_key_{i}", f"_fill_median_{i}"
        part = lookup.side(
            lookup.table.where(F.col("target") == F.lit(f.target)).select(
                F.col("group_value").alias(key_col), F.col("median").alias(median_col)
            )
        )
        out = out.join(part, out[f.key].cast("string") == part[key_col], "left")
        filled = round_half_even(F.coalesce(F.col(f.column), F.col(median_col)), f.places)
        out = out.withColumn(f.column, filled).drop(key_col, median_col)
    return out.select(*df.columns)


def fill_errors(df: DataFrame, fills: Sequence[GroupFill]) -> DataFrame:
    """How far each fill misses: every known value is hidden in turn and filled from the others.

    Per ``target`` and ``group_value``: the values tested, the nulls that the fill replaces, and
    the mean and exact median of the absolute errors, unrounded. A group with one value tests
    none. Hiding a value moves the median by one place at most, so three values from the middle
    of a group give the fill for all of its values, and equal values are worked out once.
    """
    keys = ["target", "group_value"]
    counts = materialize(value_counts(fill_values_long(df, fills), keys, "value"))
    around = {f"_{i}": lambda n, i=i: F.call_function("div", n, F.lit(2)) + F.lit(i) for i in range(3)}
    lookup = CheckedLookup(values_at_ranks(counts, keys, "value", around).where("_n > 1"))

    value, below, middle, above = (F.col(c) for c in ("value", "_0", "_1", "_2"))
    even = F.when(value <= below, middle).otherwise(below)
    odd = F.when(value <= below, (middle + above) / 2).when(value == middle, (below + above) / 2).otherwise((below + middle) / 2)
    error = F.abs(F.when(F.col("_n") % 2 == 0, even).otherwise(odd) - value)
    tested = counts.where("value IS NOT NULL").join(lookup.side(lookup.table), keys)
    errors = materialize(tested.groupBy(*keys, error.alias("error")).agg(F.sum("_cnt").alias("_cnt")))

    means = errors.groupBy(*keys).agg((F.sum(F.col("error") * F.col("_cnt")) / F.sum("_cnt")).alias("Mean_Error"))
    medians = medians_from_counts(errors, keys, "error").withColumnRenamed("median", "Median_Error")
    known = F.sum(F.when(F.col("value").isNotNull(), F.col("_cnt")))
    groups = counts.groupBy(*keys).agg(F.when(known > 0, F.sum("_cnt") - known).alias("_filled"))
    return groups.join(medians, keys, "left").join(means, keys, "left").select(
        *keys,
        F.coalesce("value_count", F.lit(0).cast("long")).alias("Tested_Count"),
        F.coalesce("_filled", F.lit(0).cast("long")).alias("Filled_Count"),
        "Mean_Error",
        "Median_Error",
    )
