"""Additive totals per group of sales, and the figures that follow from them.

A report first takes the totals of its groups and then works out rates, means and rounded sums from
them. Totals of fine groups add up to those of coarser ones, so a report gives the same result
whether it is handed the sales or totals that were taken earlier, and then reads far fewer rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslens.functions.numeric import percent_half_up, ratio_half_up, round_half_up
from saleslens.operators.measures import FLAG, PRICE, amenity_bucket, exact_sum, primary_count, rows

UNITS, PRIMARY, NRI = "_units", "_primary", "_nri"
PREMIUM, PREMIUM_PRIMARY = "_premium", "_premium_primary"
# Exact sums; the number of values behind each stands in a column of the same name with "_n".
REVENUE, SCORE, SQFT_PRICE = "_revenue", "_score", "_sqft_price"
TIER = "Amenity_Tier"
SCORE_BUCKET = "Amenity_Score_Bucket"


def _of_sales(t: DataFrame) -> list[Column]:
    premium = F.col(TIER) == "Premium"
    parts = [
        (UNITS, rows(), ()),
        (PRIMARY, primary_count(), (FLAG,)),
        (NRI, F.coalesce(F.sum(F.col("NRI_Buyer_Flag").cast("long")), F.lit(0).cast("long")), ("NRI_Buyer_Flag",)),
        (PREMIUM, F.count_if(premium), (TIER,)),
        (PREMIUM_PRIMARY, F.count_if(premium & (F.col(FLAG) == 1)), (TIER, FLAG)),
    ]
    for name, column in ((REVENUE, PRICE), (SCORE, "Amenity_Score"), (SQFT_PRICE, "Price_Per_Sqft_L")):
        parts += [(name, exact_sum(column), (column,)), (f"{name}_n", F.count(F.col(column)), (column,))]
    return [part.alias(name) for name, part, needed in parts if set(needed) <= set(t.columns)]


def _of_totals(t: DataFrame) -> list[Column]:
    sums = (REVENUE, SCORE, SQFT_PRICE)
    counts = (UNITS, PRIMARY, NRI, PREMIUM, PREMIUM_PRIMARY, *[f"{name}_n" for name in sums])
    parts = {c: F.sum(c) for c in sums} | {c: F.coalesce(F.sum(c), F.lit(0).cast("long")) for c in counts}
    return [part.alias(name) for name, part in parts.items() if name in t.columns]


def totals(t: DataFrame, by: Sequence[str] = (), *others: Column) -> DataFrame:
    """The totals of every group, from the curated sales or from totals of finer groups.

    ``others`` are further aggregates that hold for both, such as distinct counts of grouping
    columns. Totals that a report doesn't use are pruned from the plan, and those of columns that
    ``t`` lacks are left out.
    """
    return t.groupBy(*by).agg(*(_of_totals(t) if UNITS in t.columns else _of_sales(t)), *others)


def totals_by_each(t: DataFrame, groupings: dict[str, Sequence[str]]) -> DataFrame:
    """The totals of the curated sales by several groupings, in one pass over them.

    Returns all grouping columns, the totals, and ``grouping``: the name of the grouping that a row
    belongs to. No column may be in two groupings.
    """
    columns = [c for by in groupings.values() for c in by]
    if len(set(columns)) < len(columns):
        raise ValueError("a column is in two groupings")
    name = F.coalesce(*[F.when(F.grouping(by[0]) == 0, F.lit(name)) for name, by in groupings.items()])
    return t.groupingSets([[F.col(c) for c in by] for by in groupings.values()], *columns).agg(name.alias("grouping"), *_of_sales(t))


def with_score_bucket(t: DataFrame) -> DataFrame:
    """Sales with their amenity score to 1 place; totals that already have it are left as they are."""
    return t if SCORE_BUCKET in t.columns else t.withColumn(SCORE_BUCKET, amenity_bucket())


def rounded_total(name: str = REVENUE, places: int = 0) -> Column:
    """An exact sum rounded half away from zero, as a double."""
    return round_half_up(F.col(name), places)


def rounded_average(name: str = REVENUE, places: int = 2) -> Column:
    """The mean of the non-null values, exactly rounded half away from zero; null when none."""
    return ratio_half_up(F.col(name), F.col(f"{name}_n"), places, numerator_scale=4)


def average(name: str) -> Column:
    """The unrounded mean of the non-null values; null when none."""
    return F.try_divide(F.col(name).try_cast("decimal(28,4)"), F.col(f"{name}_n").cast("decimal(20,0)")).cast("double")


def primary_pct(places: int = 1) -> Column:
    """100 x primary sales / sales, exactly rounded half away from zero."""
    return percent_half_up(F.col(PRIMARY), F.col(UNITS), places)


def primary_share(primary: str = PRIMARY, units: str = UNITS) -> Column:
    """Primary sales / sales, unrounded; null (blank) when there is no primary sale."""
    return F.when(F.col(primary) > 0, F.col(primary).cast("double") / F.col(units).cast("double"))
