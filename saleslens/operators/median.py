"""Group medians that stay exact and distributed even when one group holds most of the rows.

``F.median`` keeps every distinct value of a group in one hash map in one task, so a single
hot group (one locality with a third of all sales) would sit in one task's memory. The exact
operator here never does that:

1. Count rows per (group, value). Map-side combine shrinks repeated values, and the shuffle is
   spread by value, so a hot group lands on many tasks.
2. Map each value to a monotone bucket: its sign, binary exponent and top mantissa bits. A
   bucket covers a relative width of 2^-12, so a group spreads over at most a few thousand
   buckets whatever its size.
3. Running counts over a group's buckets (a small table) locate the one or two buckets that
   hold the middle ranks.
4. Only the values inside those buckets are ranked by a running sum, then the middle pair is
   averaged.

The (group, value) counts are materialised once, so the input is read a single time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslens.session import materialize

_MANTISSA_BITS = 12
_EXPONENT_OFFSET = 1100  # keeps bucket ids of all positive doubles (subnormals included) above 0


def order_bucket(v: Column, mantissa_bits: int = _MANTISSA_BITS) -> Column:
    """A long that never decreases as ``v`` increases: exponent and top mantissa bits of |v|.

    Buckets of negative values mirror those of positive ones below zero; 0 has its own bucket.
    """
    a = F.abs(v)
    exponent = F.floor(F.log2(a))
    mantissa = a / F.pow(F.lit(2.0), exponent)
    top = F.floor((mantissa - F.lit(1.0)) * F.lit(float(2**mantissa_bits)))
    spacing = 2 ** (mantissa_bits + 1)
    positive = (exponent + F.lit(_EXPONENT_OFFSET)) * F.lit(spacing) + top + F.lit(1)
    return F.when(v > 0, positive).when(v < 0, -positive).otherwise(F.lit(0)).cast("long")


def _all_keys_present(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows per (keys, value), as ``_cnt``; rows with a null key form no group.

    The value may be null, which later counts only toward row_count.
    """
    rows = df.where(_all_keys_present(keys))
    return rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))


def _group_sizes(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("_cnt").alias("row_count"),
        F.sum(F.when(F.col(value).isNotNull(), F.col("_cnt")).otherwise(F.lit(0))).alias("value_count"),
    )


def exact_group_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Exact median of ``value`` per group of ``keys``; rows with a null key form no group.

    Returns ``keys..., row_count, value_count, median``: rows in the group, its non-null values,
    and the median of those values (middle pair averaged), null when there are none.
    """
    keys = list(keys)
    # The counts feed three branches. They are written once: otherwise the null filters that
    # joins infer are pushed under the aggregate, the branches stop sharing one shuffle, and the
    # input would be read and parsed once per branch.
    return medians_from_counts(materialize(value_counts(df, keys, value)), keys, value)


def values_at_ranks(
    counts: DataFrame, keys: Sequence[str], value: str, ranks: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """The values at chosen places of each group's sorted values, without sorting a whole group.

    ``counts`` is the stored output of :func:`value_counts`. ``ranks`` maps each result column to
    its rank (from 1) as an expression of the group's number of values, ``_n``, which is returned
    too. A rank outside the group gives null; groups without any value are left out.
    """
    keys = list(keys)
    present = counts.where(F.col(value).isNotNull()).withColumn("_bucket", order_bucket(F.col(value)))
    per_bucket = present.groupBy(*keys, "_bucket").agg(F.sum("_cnt").alias("_bcnt"))
    running = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    per_bucket = per_bucket.withColumn("_bcum", F.sum("_bcnt").over(running)).withColumn(
        "_n", F.sum("_bcnt").over(whole)
    )
    start = F.col("_bcum") - F.col("_bcnt")
    wanted = {name: rank(F.col("_n")) for name, rank in ranks.items()}

    def covers(rank: Column, first: Column, last: Column) -> Column:
        return (first < rank) & (rank <= last)

    holds_one = reduce(lambda a, b: a | b, [covers(rank, start, F.col("_bcum")) for rank in wanted.values()])
    targets = per_bucket.where(holds_one).select(*keys, "_bucket", start.alias("_offset"), "_n")

    candidates = present.join(targets, on=[*keys, "_bucket"], how="inner")
    within = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    candidates = candidates.withColumn("_cum", F.col("_offset") + F.sum("_cnt").over(within))
    first = F.col("_cum") - F.col("_cnt")
    return candidates.groupBy(*keys).agg(
        F.max("_n").alias("_n"),
        *[F.max(F.when(covers(rank, first, F.col("_cum")), F.col(value))).alias(name) for name, rank in wanted.items()],
    )


def medians_from_counts(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The same result from the stored output of :func:`value_counts`, or a sum of such counts."""
    keys = list(keys)
    # The ranks of the middle pair are equal when the count is odd.
    middle = {
        "_low": lambda n: F.call_function("div", n + F.lit(1), F.lit(2)),
        "_high": lambda n: F.call_function("div", n, F.lit(2)) + F.lit(1),
    }
    picked = values_at_ranks(counts, keys, value, middle)
    medians = picked.select(*keys, ((F.col("_low") + F.col("_high")) / F.lit(2.0)).alias("median"))
    sizes = _group_sizes(counts, keys, value)
    return sizes.join(medians, on=keys, how="left").select(*keys, "row_count", "value_count", "median")


def approx_group_medians(df: DataFrame, keys: Sequence[str], value: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median per group with ``percentile_approx``: bounded memory, one pass.

    The value returned lies within rank error ``1/accuracy`` of the true middle, which keeps it
    between the values at ranks ceil(0.49 m) and ceil(0.51 m) for the default accuracy.
    Same output columns as :func:`exact_group_medians`.
    """
    keys = list(keys)
    rows = df.where(_all_keys_present(keys))
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.col(value)).alias("value_count"),
        F.percentile_approx(F.col(value), 0.5, accuracy).cast("double").alias("median"),
    )
