"""Named aggregates over the curated sales table, usable at any grain.

Money and scores are cleaned to 4 decimals, so sums and means run on exact decimals and are
rounded half away from zero only at the end. Shares and rates are rounded in integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslens.functions.numeric import exact_decimal, percent_half_up, ratio_half_up, round_half_up

PRICE = "Ticket_Price_Cr"
FLAG = "Booking_Flag"


def rows() -> Column:
    """Number of rows in the group."""
    return F.count(F.lit(1))


def primary_count(flag: str = FLAG) -> Column:
    """Rows with Booking_Flag 1 (a null flag counts as 0)."""
    return F.coalesce(F.sum(F.col(flag).cast("long")), F.lit(0).cast("long"))


def exact_sum(column: str = PRICE) -> Column:
    """Exact decimal sum of a 4-decimal column; null when the group has no value."""
    return F.sum(exact_decimal(F.col(column)))


def rounded_sum(column: str = PRICE, places: int = 2) -> Column:
    """Exact sum rounded half away from zero, as a double."""
    return round_half_up(exact_sum(column), places)


def rounded_mean(column: str = PRICE, places: int = 2) -> Column:
    """Mean of the non-null values, exactly rounded half away from zero; null when none."""
    return ratio_half_up(exact_sum(column), F.count(F.col(column)), places, numerator_scale=4)


def rate_pct(places: int, flag: str = FLAG) -> Column:
    """100 x primary rows / rows, exactly rounded half away from zero."""
    return percent_half_up(primary_count(flag), rows(), places)


def with_share(df: DataFrame, count_col: str, share_col: str, places: int) -> DataFrame:
    """Append each group's share of the total of ``count_col`` (a percentage, rounded).

    The total is a window over the already aggregated rows, one row per group.
    """
    total = F.sum(F.col(count_col)).over(Window.partitionBy())
    return df.withColumn(share_col, percent_half_up(F.col(count_col), total, places))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (a top-k, planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def amenity_bucket(column: str = "Amenity_Score") -> Column:
    """The score rounded half away from zero to 1 place on its exact decimal value."""
    return round_half_up(exact_decimal(F.col(column)), 1)


def all_pairs(cells: DataFrame, left: str, right: str) -> DataFrame:
    """Every (left, right) pair of values in ``cells``, an aggregate with one row per pair found.

    Pairs that are absent get nulls in the other columns. Each left-hand value gathers its cells
    and looks up all right-hand values in them, so the aggregate is computed once. The cells
    grow with the number of distinct values, not with sales.
    """
    others = [c for c in cells.columns if c not in (left, right)]
    gathered = cells.groupBy(left).agg(F.collect_list(F.struct(right, *others)).alias("_cells"))
    rights = F.array_distinct(F.flatten(F.collect_list(f"_cells.{right}").over(Window.partitionBy())))
    grid = gathered.withColumn("_rights", rights).select(left, "_cells", F.explode("_rights").alias(right))
    found = F.get(F.filter("_cells", lambda c: c[right].eqNullSafe(F.col(right))), F.lit(0))
    return grid.select(left, right, *[found[c].alias(c) for c in others])
