"""Analytical reports over the curated sales table.

Every report takes the curated table and returns a small grouped DataFrame. "Conversion" is the
share of sales that are primary bookings rather than resales; every row is a sale. Rounded
values use 2 places, half away from zero on exact decimals, unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslens.functions.numeric import exact_decimal
from saleslens.plans.curation import with_curated
from saleslens.plans.sqltext import mean_half_up_sql as _mean
from saleslens.plans.sqltext import pct_half_up_sql as _pct
from saleslens.plans.sqltext import sum_half_up_sql as _sum
from saleslens.operators.measures import (
    PRICE,
    amenity_bucket,
    primary_count,
    rate_pct,
    rounded_mean,
    rounded_sum,
    rows,
    top_k,
)


def quarterly_market_bookings(t: DataFrame) -> DataFrame:
    """Sales and primary bookings per quarter and locality, ordered by quarter label as text."""
    return (
        t.groupBy("Quarter_Label", "Micro_Market")
        .agg(rows().alias("Booking_Count"), primary_count().alias("Primary_Bookings"))
        .orderBy(F.col("Quarter_Label").asc_nulls_last(), F.col("Micro_Market").asc_nulls_last())
    )


def builder_performance(t: DataFrame) -> DataFrame:
    """Total revenue, average ticket and units per builder, largest revenue first."""
    return (
        t.groupBy("Builder")
        .agg(
            rounded_sum(PRICE, 2).alias("Total_Revenue_Cr"),
            rounded_mean(PRICE, 2).alias("Avg_Ticket_Size_Cr"),
            rows().alias("Units_Sold"),
        )
        .orderBy(F.col("Total_Revenue_Cr").desc_nulls_first(), F.col("Builder").asc_nulls_last())
    )


def amenity_bucket_conversion(t: DataFrame) -> DataFrame:
    """Primary booking rate per amenity score rounded to one decimal."""
    return (
        t.groupBy(amenity_bucket().alias("Amenity_Score_Bucket"))
        .agg(
            rows().alias("Total_Units"),
            primary_count().alias("Primary_Bookings"),
            rate_pct(2).alias("Conversion_Rate_Pct"),
        )
        .orderBy(F.col("Amenity_Score_Bucket").asc_nulls_last())
    )


def market_conversion(t: DataFrame) -> DataFrame:
    """Sales, primary bookings and primary share per locality, highest share first."""
    return (
        t.groupBy("Micro_Market")
        .agg(
            rows().alias("Total_Inquiries"),
            primary_count().alias("Booked"),
            rate_pct(2).alias("Conversion_Rate_Pct"),
        )
        .orderBy(F.col("Conversion_Rate_Pct").desc_nulls_last(), F.col("Micro_Market").asc_nulls_last())
    )


def configuration_demand(t: DataFrame) -> DataFrame:
    """Units, primary bookings and booking rate per unit type, most bookings first."""
    return (
        t.groupBy("Configuration")
        .agg(
            rows().alias("Total_Units"),
            primary_count().alias("Bookings"),
            rate_pct(2).alias("Booking_Rate_Pct"),
        )
        .orderBy(F.col("Bookings").desc_nulls_last(), F.col("Configuration").asc_nulls_last())
    )


def channel_efficiency(t: DataFrame) -> DataFrame:
    """Sales, primary bookings and primary share per sales channel, highest share first."""
    return (
        t.groupBy("Sales_Channel")
        .agg(
            rows().alias("Total_Leads"),
            primary_count().alias("Conversions"),
            rate_pct(2).alias("Conversion_Rate_Pct"),
        )
        .orderBy(F.col("Conversion_Rate_Pct").desc_nulls_last(), F.col("Sales_Channel").asc_nulls_last())
    )


def builder_quarter_revenue(t: DataFrame) -> DataFrame:
    """Revenue per builder and quarter (the revenue matrix in long form)."""
    return (
        t.groupBy("Builder", "Quarter_Label")
        .agg(rounded_sum(PRICE, 2).alias("Revenue_Cr"))
        .orderBy(F.col("Builder").asc_nulls_last(), F.col("Quarter_Label").asc_nulls_last())
    )


def possession_buyer_status(t: DataFrame) -> DataFrame:
    """Sales per possession status, buyer type and booking status."""
    return (
        t.groupBy("Possession_Status", "Buyer_Type", "Booking_Status")
        .agg(rows().alias("Count"))
        .orderBy("Possession_Status", "Buyer_Type", "Booking_Status")
    )


def market_concentration(t: DataFrame) -> DataFrame:
    """Distinct projects, units and average price per locality, most units first."""
    return (
        t.groupBy("Micro_Market")
        .agg(
            F.countDistinct("Project_Name").alias("Project_Count"),
            rows().alias("Unit_Count"),
            rounded_mean(PRICE, 2).alias("Avg_Price_Cr"),
        )
        .orderBy(F.col("Unit_Count").desc(), F.col("Micro_Market").asc_nulls_last())
    )


def approx_market_concentration(t: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """As :func:`market_concentration`, with a HyperLogLog++ distinct project count.

    The sketch keeps memory per locality fixed however many projects it has; at the default
    relative standard deviation of 1% the count stays well within 5% of the exact one.
    """
    return (
        t.groupBy("Micro_Market")
        .agg(
            F.approx_count_distinct("Project_Name", rsd=relative_sd).alias("Project_Count"),
            rows().alias("Unit_Count"),
            rounded_mean(PRICE, 2).alias("Avg_Price_Cr"),
        )
        .orderBy(F.col("Unit_Count").desc(), F.col("Micro_Market").asc_nulls_last())
    )


def top_builders(t: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` builders with the highest rounded revenue, with booking rate and units."""
    per_builder = t.groupBy("Builder").agg(
        rounded_sum(PRICE, 2).alias("Total_Revenue_Cr"),
        rate_pct(2).alias("Booking_Success_Pct"),
        rows().alias("Total_Units"),
    )
    return top_k(per_builder, k, [F.col("Total_Revenue_Cr").desc_nulls_first(), F.col("Builder").asc_nulls_last()])


def market_price_per_sqft(t: DataFrame) -> DataFrame:
    """Mean price per square foot (of row ratios) and price range per locality."""
    return (
        t.groupBy("Micro_Market")
        .agg(
            rounded_mean("Price_Per_Sqft_L", 2).alias("Avg_Price_Per_Sqft_L"),
            F.round(F.min(exact_decimal(F.col(PRICE))), 2).cast("double").alias("Min_Price_Cr"),
            F.round(F.max(exact_decimal(F.col(PRICE))), 2).cast("double").alias("Max_Price_Cr"),
        )
        .orderBy(F.col("Avg_Price_Per_Sqft_L").desc_nulls_first(), F.col("Micro_Market").asc_nulls_last())
    )


def nri_breakdown(t: DataFrame) -> DataFrame:
    """Sales and average price per buyer type and raw, unnormalised NRI answer."""
    return (
        t.groupBy("Buyer_Type", "NRI_Buyer")
        .agg(rows().alias("Count"), rounded_mean(PRICE, 2).alias("Avg_Price_Cr"))
        .orderBy(F.col("Buyer_Type").asc_nulls_last(), F.col("NRI_Buyer").asc_nulls_last())
    )


# Reference SQL (DuckDB) for each report, over the raw export; the tests compare the jobs with it.

_P = "Ticket_Price_Cr"
_FLAGS = "CAST(sum(Booking_Flag) AS BIGINT)"

QUARTERLY_MARKET_BOOKINGS_SQL = with_curated(
    f"SELECT Quarter_Label, Micro_Market, count(*) AS Booking_Count, {_FLAGS} AS Primary_Bookings "
    "FROM curated GROUP BY Quarter_Label, Micro_Market"
)
BUILDER_PERFORMANCE_SQL = with_curated(
    f"SELECT Builder, {_sum(_P, 2)} AS Total_Revenue_Cr, {_mean(_P, 2)} AS Avg_Ticket_Size_Cr, "
    "count(*) AS Units_Sold FROM curated GROUP BY Builder"
)
AMENITY_BUCKET_CONVERSION_SQL = with_curated(
    "SELECT CAST(round(CAST(Amenity_Score AS DECIMAL(18,4)), 1) AS DOUBLE) AS Amenity_Score_Bucket, "
    f"count(*) AS Total_Units, {_FLAGS} AS Primary_Bookings, "
    f"{_pct('sum(Booking_Flag)', 'count(*)', 2)} AS Conversion_Rate_Pct FROM curated GROUP BY 1"
)
MARKET_CONVERSION_SQL = with_curated(
    f"SELECT Micro_Market, count(*) AS Total_Inquiries, {_FLAGS} AS Booked, "
    f"{_pct('sum(Booking_Flag)', 'count(*)', 2)} AS Conversion_Rate_Pct FROM curated GROUP BY Micro_Market"
)
CONFIGURATION_DEMAND_SQL = with_curated(
    f"SELECT Configuration, count(*) AS Total_Units, {_FLAGS} AS Bookings, "
    f"{_pct('sum(Booking_Flag)', 'count(*)', 2)} AS Booking_Rate_Pct FROM curated GROUP BY Configuration"
)
CHANNEL_EFFICIENCY_SQL = with_curated(
    f"SELECT Sales_Channel, count(*) AS Total_Leads, {_FLAGS} AS Conversions, "
    f"{_pct('sum(Booking_Flag)', 'count(*)', 2)} AS Conversion_Rate_Pct FROM curated GROUP BY Sales_Channel"
)
BUILDER_QUARTER_REVENUE_SQL = with_curated(
    f"SELECT Builder, Quarter_Label, {_sum(_P, 2)} AS Revenue_Cr FROM curated GROUP BY Builder, Quarter_Label"
)
POSSESSION_BUYER_STATUS_SQL = with_curated(
    "SELECT Possession_Status, Buyer_Type, Booking_Status, count(*) AS Count FROM curated GROUP BY ALL"
)
MARKET_CONCENTRATION_SQL = with_curated(
    "SELECT Micro_Market, count(DISTINCT Project_Name) AS Project_Count, count(*) AS Unit_Count, "
    f"{_mean(_P, 2)} AS Avg_Price_Cr FROM curated GROUP BY Micro_Market"
)
TOP_BUILDERS_SQL = with_curated(
    f"SELECT Builder, {_sum(_P, 2)} AS Total_Revenue_Cr, "
    f"{_pct('sum(Booking_Flag)', 'count(*)', 2)} AS Booking_Success_Pct, count(*) AS Total_Units "
    "FROM curated GROUP BY Builder ORDER BY Total_Revenue_Cr DESC NULLS FIRST, Builder ASC NULLS LAST LIMIT 5"
)
MARKET_PRICE_PER_SQFT_SQL = with_curated(
    f"SELECT Micro_Market, {_mean('Price_Per_Sqft_L', 2)} AS Avg_Price_Per_Sqft_L, "
    "CAST(round(CAST(min(Ticket_Price_Cr) AS DECIMAL(18,4)), 2) AS DOUBLE) AS Min_Price_Cr, "
    "CAST(round(CAST(max(Ticket_Price_Cr) AS DECIMAL(18,4)), 2) AS DOUBLE) AS Max_Price_Cr "
    "FROM curated GROUP BY Micro_Market"
)
NRI_BREAKDOWN_SQL = with_curated(
    f"SELECT Buyer_Type, NRI_Buyer, count(*) AS Count, {_mean(_P, 2)} AS Avg_Price_Cr "
    "FROM curated GROUP BY Buyer_Type, NRI_Buyer"
)
