"""Datasets behind the sales dashboard: headline cards and the data of every chart.

Each function takes the curated table, or totals of it by at least the columns that the dataset
groups by (:mod:`saleslens.operators.totals`). Revenue is the exact sum of prices rounded to 0 places,
average price the mean of non-null prices to 2 places; percentages use 1 place unless stated.
A null group value forms its own group, and every breakdown sums back to the headline totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslens.functions.numeric import percent_half_up, round_half_up
from saleslens.operators.measures import all_pairs, top_k, with_share
from saleslens.operators.totals import (
    NRI,
    PRIMARY,
    REVENUE,
    SCORE,
    SCORE_BUCKET,
    UNITS,
    primary_pct,
    primary_share,
    rounded_average,
    rounded_total,
    totals,
    with_score_bucket,
)
from saleslens.plans.curation import with_curated
from saleslens.plans.sqltext import mean_half_up_sql as _mean
from saleslens.plans.sqltext import pct_half_up_sql as _pct
from saleslens.plans.sqltext import sum_half_up_sql as _sum
from saleslens.session import materialize


def kpi_summary(t: DataFrame) -> DataFrame:
    """One row of headline figures: units, revenue, average price, primary sales and rate,
    average amenity score and the number of builders and localities."""
    # Distinct counts repeat every row they read, so they read one row per builder and locality.
    cells = totals(t, ["Builder", "Micro_Market"])
    distinct = [F.countDistinct("Builder").alias("builders"), F.countDistinct("Micro_Market").alias("markets")]
    return totals(cells, [], *distinct).select(
        F.col(UNITS).alias("total_units"),
        rounded_total().alias("total_revenue"),
        rounded_average().alias("avg_price"),
        F.col(PRIMARY).alias("primary_sales"),
        primary_pct().alias("conv_rate"),
        rounded_average(SCORE, 1).alias("avg_amenity"),
        "builders",
        "markets",
    )


def quarterly_trend(t: DataFrame) -> DataFrame:
    """Bookings, revenue and primary share per quarter, in calendar order (undated last)."""
    quarter = ["Quarter_Label", "Year", "Quarter_Number"]
    return (
        totals(t, quarter)
        .select(
            *quarter,
            F.col(UNITS).alias("Bookings"),
            rounded_total().alias("Revenue"),
            F.col(PRIMARY).alias("PrimaryCount"),
            primary_pct().alias("Primary_Pct"),
        )
        .orderBy(F.col("Year").asc_nulls_last(), F.col("Quarter_Number").asc_nulls_last(), "Quarter_Label")
    )


def market_share(t: DataFrame) -> DataFrame:
    """Each locality's share of all sales, with primary count, rate and revenue."""
    per_market = totals(t, ["Micro_Market"]).select(
        "Micro_Market",
        F.col(UNITS).alias("Total"),
        F.col(PRIMARY).alias("PrimaryCount"),
        primary_pct().alias("ConvPct"),
        rounded_total().alias("Revenue"),
    )
    return (
        with_share(per_market, "Total", "Share_Pct", 1)
        .select("Micro_Market", "Total", "Share_Pct", "PrimaryCount", "ConvPct", "Revenue")
        .orderBy(F.col("Total").desc(), F.col("Micro_Market").asc_nulls_last())
    )


def builder_scorecard(t: DataFrame) -> DataFrame:
    """Units, revenue, average price, primary count and rate per builder, by revenue."""
    return (
        totals(t, ["Builder"])
        .orderBy(F.col(REVENUE).desc_nulls_last(), F.col("Builder").asc_nulls_last())
        .select(
            "Builder",
            F.col(UNITS).alias("Units"),
            rounded_total().alias("Revenue"),
            rounded_average().alias("AvgPrice"),
            F.col(PRIMARY).alias("PrimaryCount"),
            primary_pct().alias("ConvPct"),
        )
    )


def builder_quarter_matrix(t: DataFrame) -> DataFrame:
    """Builder rows by quarter-label columns of revenue (0 places), quarters in calendar order.

    The quarter labels become columns, so the sales are first added up per builder and quarter.
    The labels and the matrix both come from these totals.
    """
    quarter = ["Quarter_Label", "Year", "Quarter_Number"]
    cells = materialize(totals(t, ["Builder", *quarter]).select("Builder", *quarter, REVENUE))
    in_order = cells.select(*quarter).distinct().orderBy(F.col("Year").asc_nulls_last(), F.col("Quarter_Number").asc_nulls_last())
    labels = [r["Quarter_Label"] for r in in_order.collect()]
    revenue = round_half_up(F.sum(REVENUE), 0)
    return cells.groupBy("Builder").pivot("Quarter_Label", labels).agg(revenue).orderBy(F.col("Builder").asc_nulls_last())


def amenity_tier_summary(t: DataFrame) -> DataFrame:
    """Average score, units, primary count and rate (2 places) per amenity tier."""
    return (
        totals(t, ["Amenity_Tier"])
        .select(
            "Amenity_Tier",
            rounded_average(SCORE).alias("AvgScore"),
            F.col(UNITS).alias("Total"),
            F.col(PRIMARY).alias("PrimaryCount"),
            primary_pct(2).alias("ConvPct"),
        )
        .orderBy(F.col("AvgScore").desc_nulls_last(), "Amenity_Tier")
    )


def builder_amenity(t: DataFrame) -> DataFrame:
    """Average amenity score per builder (2 places)."""
    averages = totals(t, ["Builder"]).select("Builder", rounded_average(SCORE).alias("Avg_Amenity_Score"))
    return averages.orderBy(F.col("Builder").asc_nulls_last())


def market_status_split(t: DataFrame) -> DataFrame:
    """Primary and secondary (every other status) sales per locality, as counts and shares."""
    secondary = F.col(UNITS) - F.col(PRIMARY)
    return (
        totals(t, ["Micro_Market"])
        .select(
            "Micro_Market",
            F.col(PRIMARY).alias("Primary"),
            secondary.alias("Secondary"),
            primary_pct().alias("Primary_Pct"),
            percent_half_up(secondary, F.col(UNITS), 1).alias("Secondary_Pct"),
        )
        .orderBy(F.col("Micro_Market").asc_nulls_last())
    )


def top_builder_conversion(t: DataFrame, k: int = 5) -> DataFrame:
    """Primary booking rate of the ``k`` builders with the most (unrounded) revenue."""
    order = [F.col(REVENUE).desc_nulls_last(), F.col("Builder").asc_nulls_last()]
    ranked = top_k(totals(t, ["Builder"]), k, order)
    return ranked.select("Builder", rounded_total().alias("Revenue"), primary_pct().alias("ConvPct"))


def buyer_distribution(t: DataFrame) -> DataFrame:
    """Units and revenue per buyer type, most units first."""
    return (
        totals(t, ["Buyer_Type"])
        .select("Buyer_Type", F.col(UNITS).alias("Units"), rounded_total().alias("Revenue"))
        .orderBy(F.col("Units").desc(), F.col("Buyer_Type").asc_nulls_last())
    )


def configuration_summary(t: DataFrame) -> DataFrame:
    """Units and average price per unit type, most units first."""
    return (
        totals(t, ["Configuration"])
        .select("Configuration", F.col(UNITS).alias("Count"), rounded_average().alias("AvgPrice"))
        .orderBy(F.col("Count").desc(), F.col("Configuration").asc_nulls_last())
    )


def channel_status_split(t: DataFrame) -> DataFrame:
    """Sales for every (channel, booking status) pair, absent pairs 0, with the share of the channel."""
    pair = ["Sales_Channel", "Booking_Status"]
    counts = totals(t, pair).select(*pair, F.col(UNITS).alias("_count"))
    channel_rows = F.sum("Count").over(Window.partitionBy("Sales_Channel"))
    return (
        all_pairs(counts, *pair)
        .withColumn("Count", F.coalesce(F.col("_count"), F.lit(0).cast("long")))
        .withColumn("Pct_Of_Channel", percent_half_up(F.col("Count"), channel_rows, 1))
        .select(*pair, "Count", "Pct_Of_Channel")
        .orderBy(*pair)
    )


def channel_share(t: DataFrame) -> DataFrame:
    """Units and share of all sales per channel, most units first."""
    per_channel = totals(t, ["Sales_Channel"]).select("Sales_Channel", F.col(UNITS).alias("Units"))
    return with_share(per_channel, "Units", "Share_Pct", 1).orderBy(
        F.col("Units").desc(), F.col("Sales_Channel").asc_nulls_last()
    )


def channel_nri_split(t: DataFrame) -> DataFrame:
    """Non-resident and resident (everyone else) buyers per channel."""
    return (
        totals(t, ["Sales_Channel"])
        .select("Sales_Channel", F.col(NRI).alias("NRI"), (F.col(UNITS) - F.col(NRI)).alias("Resident"))
        .orderBy(F.col("Sales_Channel").asc_nulls_last())
    )


def possession_buyer_matrix(t: DataFrame) -> DataFrame:
    """Sales and revenue for every (buyer type, possession status) pair; absent pairs show 0."""
    pair = ["Buyer_Type", "Possession_Status"]
    cells = totals(t, pair).select(*pair, F.col(UNITS).alias("_count"), rounded_total().alias("_rounded"))
    absent = F.col("_count").isNull()
    return (
        all_pairs(cells, *pair)
        .withColumn("Count", F.coalesce(F.col("_count"), F.lit(0).cast("long")))
        .withColumn("Revenue", F.when(absent, F.lit(0.0)).otherwise(F.col("_rounded")))
        .select(*pair, "Count", "Revenue")
        .orderBy(*pair)
    )


def possession_status_split(t: DataFrame) -> DataFrame:
    """Primary and secondary sales per possession status."""
    return (
        totals(t, ["Possession_Status"])
        .select("Possession_Status", F.col(PRIMARY).alias("Primary"), (F.col(UNITS) - F.col(PRIMARY)).alias("Secondary"))
        .orderBy(F.col("Possession_Status").asc_nulls_last())
    )


def possession_revenue(t: DataFrame) -> DataFrame:
    """Revenue (0 places) per possession status."""
    revenue = totals(t, ["Possession_Status"]).select("Possession_Status", rounded_total().alias("Revenue"))
    return revenue.orderBy(F.col("Possession_Status").asc_nulls_last())


def amenity_scatter(t: DataFrame) -> DataFrame:
    """Primary share (unrounded), distinct projects and units per amenity score bucket."""
    # The only wide distinct count: one row per project and bucket, counted without repeating rows.
    projects = totals(with_score_bucket(t), [SCORE_BUCKET, "Project_Name"])
    return (
        totals(projects, [SCORE_BUCKET], F.count("Project_Name").alias("Project_Count"))
        .select(SCORE_BUCKET, primary_share().alias("Conversion_Rate"), "Project_Count", F.col(UNITS).alias("Units"))
        .orderBy(F.col(SCORE_BUCKET).asc_nulls_last())
    )


# Reference SQL (DuckDB) for each dataset, over the raw export; the tests compare the jobs with it.

_P = "Ticket_Price_Cr"
_FLAGS = "CAST(sum(Booking_Flag) AS BIGINT)"
_RATE1 = _pct("sum(Booking_Flag)", "count(*)", 1)

KPI_SUMMARY_SQL = with_curated(
    f"SELECT count(*) AS total_units, {_sum(_P, 0)} AS total_revenue, {_mean(_P, 2)} AS avg_price, "
    f"{_FLAGS} AS primary_sales, {_RATE1} AS conv_rate, {_mean('Amenity_Score', 1)} AS avg_amenity, "
    "count(DISTINCT Builder) AS builders, count(DISTINCT Micro_Market) AS markets FROM curated"
)
QUARTERLY_TREND_SQL = with_curated(
    f"SELECT Quarter_Label, Year, Quarter_Number, count(*) AS Bookings, {_sum(_P, 0)} AS Revenue, "
    f"{_FLAGS} AS PrimaryCount, {_RATE1} AS Primary_Pct FROM curated GROUP BY ALL"
)
MARKET_SHARE_SQL = with_curated(
    f"SELECT Micro_Market, count(*) AS Total, "
    f"{_pct('count(*)', '(SELECT count(*) FROM curated)', 1)} AS Share_Pct, {_FLAGS} AS PrimaryCount, "
    f"{_RATE1} AS ConvPct, {_sum(_P, 0)} AS Revenue FROM curated GROUP BY Micro_Market"
)
BUILDER_SCORECARD_SQL = with_curated(
    f"SELECT Builder, count(*) AS Units, {_sum(_P, 0)} AS Revenue, {_mean(_P, 2)} AS AvgPrice, "
    f"{_FLAGS} AS PrimaryCount, {_RATE1} AS ConvPct FROM curated GROUP BY Builder"
)
AMENITY_TIER_SUMMARY_SQL = with_curated(
    f"SELECT Amenity_Tier, {_mean('Amenity_Score', 2)} AS AvgScore, count(*) AS Total, {_FLAGS} AS PrimaryCount, "
    f"{_pct('sum(Booking_Flag)', 'count(*)', 2)} AS ConvPct FROM curated GROUP BY Amenity_Tier"
)
BUILDER_AMENITY_SQL = with_curated(
    f"SELECT Builder, {_mean('Amenity_Score', 2)} AS Avg_Amenity_Score FROM curated GROUP BY Builder"
)
MARKET_STATUS_SPLIT_SQL = with_curated(
    f"SELECT Micro_Market, {_FLAGS} AS \"Primary\", CAST(count(*) - sum(Booking_Flag) AS BIGINT) AS Secondary, "
    f"{_pct('sum(Booking_Flag)', 'count(*)', 1)} AS Primary_Pct, "
    f"{_pct('(count(*) - sum(Booking_Flag))', 'count(*)', 1)} AS Secondary_Pct FROM curated GROUP BY Micro_Market"
)
TOP_BUILDER_CONVERSION_SQL = with_curated(
    f"SELECT Builder, {_sum(_P, 0)} AS Revenue, {_RATE1} AS ConvPct FROM curated GROUP BY Builder "
    f"ORDER BY sum(CAST({_P} AS DECIMAL(18,4))) DESC NULLS LAST, Builder ASC NULLS LAST LIMIT 5"
)
BUYER_DISTRIBUTION_SQL = with_curated(
    f"SELECT Buyer_Type, count(*) AS Units, {_sum(_P, 0)} AS Revenue FROM curated GROUP BY Buyer_Type"
)
CONFIGURATION_SUMMARY_SQL = with_curated(
    f"SELECT Configuration, count(*) AS Count, {_mean(_P, 2)} AS AvgPrice FROM curated GROUP BY Configuration"
)
CHANNEL_STATUS_SPLIT_SQL = with_curated(
    "SELECT ch.Sales_Channel, st.Booking_Status, coalesce(c.n, 0) AS Count, "
    f"{_pct('coalesce(c.n, 0)', 'ch.rows', 1)} AS Pct_Of_Channel "
    "FROM (SELECT Sales_Channel, count(*) AS rows FROM curated GROUP BY Sales_Channel) ch "
    "CROSS JOIN (SELECT DISTINCT Booking_Status FROM curated) st "
    "LEFT JOIN (SELECT Sales_Channel, Booking_Status, count(*) AS n FROM curated GROUP BY ALL) c "
    "ON c.Sales_Channel = ch.Sales_Channel AND c.Booking_Status = st.Booking_Status"
)
CHANNEL_SHARE_SQL = with_curated(
    f"SELECT Sales_Channel, count(*) AS Units, {_pct('count(*)', '(SELECT count(*) FROM curated)', 1)} AS Share_Pct "
    "FROM curated GROUP BY Sales_Channel"
)
CHANNEL_NRI_SPLIT_SQL = with_curated(
    "SELECT Sales_Channel, CAST(sum(NRI_Buyer_Flag) AS BIGINT) AS NRI, "
    "CAST(count(*) - sum(NRI_Buyer_Flag) AS BIGINT) AS Resident FROM curated GROUP BY Sales_Channel"
)
POSSESSION_BUYER_MATRIX_SQL = with_curated(
    "SELECT b.Buyer_Type, p.Possession_Status, coalesce(c.n, 0) AS Count, "
    "CASE WHEN c.n IS NULL THEN 0.0 ELSE c.revenue END AS Revenue "
    "FROM (SELECT DISTINCT Buyer_Type FROM curated) b CROSS JOIN (SELECT DISTINCT Possession_Status FROM curated) p "
    f"LEFT JOIN (SELECT Buyer_Type, Possession_Status, count(*) AS n, {_sum(_P, 0)} AS revenue FROM curated GROUP BY ALL) c "
    "ON c.Buyer_Type = b.Buyer_Type AND c.Possession_Status = p.Possession_Status"
)
POSSESSION_STATUS_SPLIT_SQL = with_curated(
    f"SELECT Possession_Status, {_FLAGS} AS \"Primary\", CAST(count(*) - sum(Booking_Flag) AS BIGINT) AS Secondary "
    "FROM curated GROUP BY Possession_Status"
)
POSSESSION_REVENUE_SQL = with_curated(
    f"SELECT Possession_Status, {_sum(_P, 0)} AS Revenue FROM curated GROUP BY Possession_Status"
)
AMENITY_SCATTER_SQL = with_curated(
    "SELECT CAST(round(CAST(Amenity_Score AS DECIMAL(18,4)), 1) AS DOUBLE) AS Amenity_Score_Bucket, "
    "CASE WHEN sum(Booking_Flag) > 0 THEN CAST(sum(Booking_Flag) AS DOUBLE) / count(*) END AS Conversion_Rate, "
    "count(DISTINCT Project_Name) AS Project_Count, count(*) AS Units FROM curated GROUP BY 1"
)
