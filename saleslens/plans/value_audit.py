"""Listing curated values that can't be right, so that they can be corrected at their source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslens.functions.numeric import round_half_even
from saleslens.operators.joins import CheckedLookup
from saleslens.operators.median import exact_group_medians
from saleslens.plans.curation import with_curated
from saleslens.plans.sqltext import round_even_sql
from saleslens.session import store_table

# The data dictionary: all values that these columns may hold after curation.
ALLOWED_VALUES = {
    "Configuration": ("3BHK", "4BHK", "5BHK+"),
    "Booking_Status": ("Primary", "Secondary"),
    "Buyer_Type": ("Hni", "Nri", "Cxo", "Startup Founder", "Other"),
    "Sales_Channel": ("Broker", "Direct", "Nri Desk", "Online"),
    "Possession_Status": ("Launch", "Under Construction", "Ready To Move"),
}
NUMBERS = ("Amenity_Score", "Unit_Size_Sqft", "Ticket_Price_Cr")
PRICE_FACTOR = 10
# Prices have 4 decimals, and a median, the mean of two prices, has 5.
MEDIAN_PLACES = 5


def _near(price: Column, median: Column, factor: int) -> Column:
    """Whether a price is less than ``factor`` times the median and more than that part of it."""

    def exact(c: Column) -> Column:
        return round_half_even(c, MEDIAN_PLACES)

    return (exact(price) < exact(median * factor)) & (exact(price * factor) > exact(median))


def audit_sale_values(t: DataFrame, price_factor: int = PRICE_FACTOR) -> DataFrame:
    """One row per sale and column whose value breaks a rule; nulls break none.

    Categories must be in the data dictionary, scores lie between 0 and 10, and sizes and prices
    above 0. A price must also lie within ``price_factor`` times the median price of its locality
    and unit type, either way: misplaced decimal points and wrong units fall outside.
    """
    # A struct of the two, because a missing locality or unit type forms a group as well.
    place = F.struct("Micro_Market", "Configuration").alias("_place")
    sales = store_table(t.select("Project_ID", place, *ALLOWED_VALUES, *NUMBERS), "audited-sales")
    medians = exact_group_medians(sales, ["_place"], "Ticket_Price_Cr").select("_place", "median")
    lookup = CheckedLookup(medians)

    price = F.col("Ticket_Price_Cr")
    right = {c: F.col(c).isin(*values) for c, values in ALLOWED_VALUES.items()} | {
        "Amenity_Score": F.col("Amenity_Score").between(0, 10),
        "Unit_Size_Sqft": F.col("Unit_Size_Sqft") > 0,
        "Ticket_Price_Cr": (price > 0) & _near(price, F.col("median"), price_factor),
    }
    findings = [
        F.when(
            ~rule,
            F.struct(
                F.lit(c).alias("Column_Name"),
                (F.lit(None) if c in NUMBERS else F.col(c)).cast("string").alias("Text_Value"),
                (F.col(c) if c in NUMBERS else F.lit(None)).cast("double").alias("Number_Value"),
            ),
        )
        for c, rule in right.items()
    ]
    return sales.join(lookup.side(lookup.table), "_place", "left").select(
        "Project_ID", F.inline(F.array_compact(F.array(*findings)))
    )


def _findings_sql(column: str, rule: str) -> str:
    text, number = ("NULL", column) if column in NUMBERS else (column, "NULL")
    return (
        f"SELECT Project_ID, '{column}' AS Column_Name, CAST({text} AS VARCHAR) AS Text_Value, "
        f"CAST({number} AS DOUBLE) AS Number_Value FROM priced WHERE NOT ({rule})"
    )


# Reference SQL (DuckDB), over the raw export.
AUDIT_SALE_VALUES_SQL = with_curated(
    "SELECT * FROM (WITH priced AS (SELECT *, median(Ticket_Price_Cr) OVER (PARTITION BY Micro_Market, Configuration) AS m FROM curated)\n"
    + "\nUNION ALL ".join(
        [_findings_sql(c, f"{c} IN {values}") for c, values in ALLOWED_VALUES.items()]
        + [
            _findings_sql("Amenity_Score", "Amenity_Score BETWEEN 0 AND 10"),
            _findings_sql("Unit_Size_Sqft", "Unit_Size_Sqft > 0"),
            _findings_sql(
                "Ticket_Price_Cr",
                f"Ticket_Price_Cr > 0 AND Ticket_Price_Cr < {round_even_sql('m * 10', 5)} "
                f"AND {round_even_sql('Ticket_Price_Cr * 10', 5)} > {round_even_sql('m', 5)}",
            ),
        ]
    )
    + ")"
)
