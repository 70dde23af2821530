"""The dashboard's measures, evaluated at any grain.

Measures are unrounded. Each takes the curated table, or totals of it by finer groups, and the
grouping columns; slicers are applied by the caller with
:func:`saleslens.operators.selection.slice_sales` before a measure, except where a measure must see
rows that a selection hides (year over year, the tier override).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslens.operators.totals import PREMIUM, PREMIUM_PRIMARY, REVENUE, SQFT_PRICE, TIER, average, primary_share, totals
from saleslens.plans.curation import with_curated
from saleslens.plans.sqltext import exact_sum_sql


def measure_conversion_rate(t: DataFrame, by: Sequence[str] = ("Micro_Market", "Quarter_Label")) -> DataFrame:
    """Primary rows / all rows per group; blank (null) when a group has no primary sale."""
    return totals(t, by).select(*by, primary_share().alias("Conversion_Rate"))


def measure_total_revenue(t: DataFrame, by: Sequence[str] = ("Builder", "Year")) -> DataFrame:
    """Sum of ticket prices in crores per group, unrounded; null when all are null."""
    return totals(t, by).select(*by, F.col(REVENUE).cast("double").alias("Total_Revenue"))


def measure_avg_price_per_sqft(
    t: DataFrame, by: Sequence[str] = ("Micro_Market", "Configuration")
) -> DataFrame:
    """Mean of the rows' price per square foot (a mean of ratios), unrounded."""
    return totals(t, by).select(*by, average(SQFT_PRICE).alias("Avg_Price_Per_Sqft"))


def quarterly_revenue(t: DataFrame, by: Sequence[str] = ("Builder",)) -> DataFrame:
    """Exact revenue per group, year and calendar quarter; undated rows are left out."""
    keys = [*by, "Year", "Quarter_Number"]
    return totals(t.where(F.col("Year").isNotNull()), keys).select(*keys, REVENUE)


def year_over_year(revenue: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join each (group, year, quarter) to the same group and quarter a year earlier.

    Matching is on calendar keys, not on position, so a missing quarter never shifts the
    comparison. Growth is null when the prior revenue is absent or 0.
    """
    by = list(by)
    keys = [*by, "Year", "Quarter_Number"]
    current = revenue.select(*keys, "_revenue").alias("cur")
    prior = revenue.select(
        *by,
        (F.col("Year") + F.lit(1)).alias("Year"),
        "Quarter_Number",
        F.col("_revenue").alias("_prior"),
    ).alias("pri")
    cond = [F.col(f"cur.{k}").eqNullSafe(F.col(f"pri.{k}")) for k in keys]
    joined = current.join(prior, on=cond, how="left").select(
        *[F.col(f"cur.{k}").alias(k) for k in keys], F.col("cur._revenue"), F.col("pri._prior")
    )
    change = (F.col("_revenue") - F.col("_prior")).cast("double")
    growth = F.when(F.col("_prior") != F.lit(0), change / F.col("_prior").cast("double"))
    return joined.select(
        *keys,
        F.col("_revenue").cast("double").alias("Revenue_Cr"),
        F.col("_prior").cast("double").alias("Prior_Year_Revenue_Cr"),
        growth.cast("double").alias("YoY_Growth"),
    )


def measure_yoy_growth(t: DataFrame, by: Sequence[str] = ("Builder",)) -> DataFrame:
    """Revenue growth per group and calendar quarter against the same quarter a year earlier."""
    return year_over_year(quarterly_revenue(t, by), by).orderBy(*by, "Year", "Quarter_Number")


def measure_high_amenity_conversion(
    t: DataFrame, by: Sequence[str] = ("Builder",), selection: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Primary share among premium-tier sales per group, whatever tier selection is active.

    ``selection`` maps columns to the chosen values. The measure's own tier condition replaces a
    choice of tiers, while other choices apply. Grouping by tier repeats the value for each tier.
    Groups with no premium sale, or no premium primary sale, get null.
    """
    for column, values in (selection or {}).items():
        if column != TIER:
            t = t.where(F.col(column).isin(list(values)))
    parts = totals(t, by).select(*by, PREMIUM, PREMIUM_PRIMARY)
    if TIER in by:
        others = Window.partitionBy(*[c for c in by if c != TIER])
        parts = parts.withColumns({c: F.sum(c).over(others) for c in (PREMIUM, PREMIUM_PRIMARY)})
    return parts.select(*by, primary_share(PREMIUM_PRIMARY, PREMIUM).alias("High_Amenity_Conversion"))


# Reference SQL (DuckDB) for each measure at its default grain, over the raw export.
MEASURE_CONVERSION_RATE_SQL = with_curated(
    "SELECT Micro_Market, Quarter_Label, CASE WHEN sum(Booking_Flag) > 0 "
    "THEN CAST(sum(Booking_Flag) AS DOUBLE) / count(*) END AS Conversion_Rate FROM curated GROUP BY ALL"
)
MEASURE_TOTAL_REVENUE_SQL = with_curated(
    f"SELECT Builder, Year, {exact_sum_sql('Ticket_Price_Cr')} AS Total_Revenue FROM curated GROUP BY ALL"
)
MEASURE_AVG_PRICE_PER_SQFT_SQL = with_curated(
    "SELECT Micro_Market, Configuration, CAST(sum(CAST(Price_Per_Sqft_L AS DECIMAL(18,4))) AS DOUBLE) "
    "/ count(Price_Per_Sqft_L) AS Avg_Price_Per_Sqft FROM curated GROUP BY ALL"
)
MEASURE_YOY_GROWTH_SQL = with_curated(
    "SELECT c.Builder, c.Year, c.Quarter_Number, CAST(c.r AS DOUBLE) AS Revenue_Cr, "
    "CAST(p.r AS DOUBLE) AS Prior_Year_Revenue_Cr, "
    "CASE WHEN p.r <> 0 THEN CAST(c.r - p.r AS DOUBLE) / CAST(p.r AS DOUBLE) END AS YoY_Growth "
    "FROM (SELECT Builder, Year, Quarter_Number, sum(CAST(Ticket_Price_Cr AS DECIMAL(18,4))) AS r "
    "      FROM curated WHERE Year IS NOT NULL GROUP BY ALL) c "
    "LEFT JOIN (SELECT Builder, Year, Quarter_Number, sum(CAST(Ticket_Price_Cr AS DECIMAL(18,4))) AS r "
    "      FROM curated WHERE Year IS NOT NULL GROUP BY ALL) p "
    "ON p.Builder IS NOT DISTINCT FROM c.Builder AND p.Quarter_Number = c.Quarter_Number AND p.Year = c.Year - 1"
)
MEASURE_HIGH_AMENITY_CONVERSION_SQL = with_curated(
    "SELECT Builder, CASE WHEN count_if(Amenity_Tier = 'Premium' AND Booking_Flag = 1) > 0 "
    "THEN CAST(count_if(Amenity_Tier = 'Premium' AND Booking_Flag = 1) AS DOUBLE) "
    "/ count_if(Amenity_Tier = 'Premium') END AS High_Amenity_Conversion FROM curated GROUP BY Builder"
)
