"""Slicers and saved dashboard selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslens.operators.measures import PRICE, exact_sum, primary_count, rows
from saleslens.operators.selection import (
    SLICER_DIMENSIONS,
    apply_selection,
    cell_key,
    match_selections,
)
from saleslens.plans.curation import with_curated
from saleslens.plans.measures import year_over_year
from saleslens.session import materialize


def slice_sales(
    t: DataFrame,
    builders: Sequence[str] | None = None,
    markets: Sequence[str] | None = None,
    quarters: Sequence[str] | None = None,
    configurations: Sequence[str] | None = None,
) -> DataFrame:
    """Curated rows inside a slicer selection; empty lists select everything."""
    return apply_selection(t, builders, markets, quarters, configurations)


def slicer_values(t: DataFrame) -> DataFrame:
    """The distinct non-null options of the four slicers, as (dimension, value) rows.

    Each row yields one (dimension, value) entry per slicer, so a single pass and one
    map-side combined aggregate serve all four.
    """
    entries = [
        F.struct(F.lit(column).alias("dimension"), F.col(column).cast("string").alias("value"))
        for _, column in SLICER_DIMENSIONS
    ]
    return (
        t.select(F.inline(F.array(*entries)))
        .where(F.col("value").isNotNull())
        .distinct()
        .orderBy("dimension", "value")
    )


def _kpi_parts() -> list:
    """Additive parts of the headline figures, summable across cells."""
    return [
        rows().alias("_units"),
        exact_sum(PRICE).alias("_revenue"),
        primary_count().alias("_primary"),
        exact_sum("Price_Per_Sqft_L").alias("_pps_sum"),
        F.count("Price_Per_Sqft_L").alias("_pps_n"),
    ]


_PART_NAMES = ("_units", "_revenue", "_primary", "_pps_sum", "_pps_n")


def _kpi_columns() -> list:
    """Headline figures from the parts of a selection (already summed over its cells)."""
    units = F.coalesce(F.col("_units"), F.lit(0)).cast("long")
    primary = F.coalesce(F.col("_primary"), F.lit(0)).cast("long")
    pps_n = F.coalesce(F.col("_pps_n"), F.lit(0))
    pps_mean = F.try_divide(F.col("_pps_sum").try_cast("decimal(28,4)"), pps_n.cast("decimal(20,0)"))
    return [
        units.alias("units"),
        F.col("_revenue").cast("double").alias("revenue"),
        F.when(primary > 0, primary.cast("double") / units.cast("double")).alias("conversion_rate"),
        F.when(pps_n > 0, pps_mean).cast("double").alias("avg_price_per_sqft"),
    ]


def sliced_kpis(t: DataFrame, filters: DataFrame) -> DataFrame:
    """Units, revenue, conversion rate and price per square foot for every saved selection.

    Sales are first aggregated into cells, one per combination of the four slicer columns;
    selections are matched against cells by equi-joins and the matched cells summed. A
    selection with every list empty takes the overall totals. Every selection gets a row, with
    0 units when it selects nothing.
    """
    dims = [column for _, column in SLICER_DIMENSIONS]
    # The cells feed three branches that read different columns; they are written once (they
    # are small) so that the sales are aggregated in a single pass.
    cells = materialize(t.groupBy(*dims).agg(*_kpi_parts()).withColumn("_cell", cell_key(dims)))
    pairs, unconstrained = match_selections(cells, filters, SLICER_DIMENSIONS)
    matched = pairs.join(cells, on="_cell").groupBy("filter_id").agg(*[F.sum(c).alias(c) for c in _PART_NAMES])

    # The parts are additive, so the overall totals are rolled up from the cells rather than
    # computed by a second pass over the sales.
    overall = cells.agg(F.struct(*[F.sum(c).alias(c) for c in _PART_NAMES]).alias("parts")).scalar()
    whole = unconstrained.select("filter_id", *[overall[c].alias(c) for c in _PART_NAMES])

    parts = matched.unionByName(whole)
    return (
        filters.select("filter_id")
        .join(parts, on="filter_id", how="left")
        .select("filter_id", *_kpi_columns())
        .orderBy("filter_id")
    )


def sliced_yoy_growth(t: DataFrame, filters: DataFrame) -> DataFrame:
    """Quarterly revenue growth against the same quarter a year earlier, per saved selection.

    Builders, localities and unit types select rows for both years; the quarter list only
    chooses which (year, quarter) rows are reported, so the prior year is never cut away.
    Undated sales are left out.
    """
    dims3 = [d for d in SLICER_DIMENSIONS if d[0] != "quarters"]
    cell_cols = [column for _, column in dims3] + ["Year", "Quarter_Number"]
    dated = t.where(F.col("Year").isNotNull())
    cells = materialize(
        dated.groupBy(*cell_cols)
        .agg(exact_sum(PRICE).alias("_cell_revenue"))
        .withColumn("_cell", cell_key(cell_cols))
    )
    pairs, unconstrained = match_selections(cells, filters, dims3)
    matched = pairs.join(cells, on="_cell").select("filter_id", "Year", "Quarter_Number", "_cell_revenue")
    # Quarterly totals rolled up from the cells: one pass over the sales feeds both.
    totals = cells.groupBy("Year", "Quarter_Number").agg(F.sum("_cell_revenue").alias("_cell_revenue"))
    whole = _spread_to_filters(unconstrained, totals)
    revenue = (
        matched.unionByName(whole)
        .groupBy("filter_id", "Year", "Quarter_Number")
        .agg(F.sum("_cell_revenue").alias("_revenue"))
    )
    yoy = year_over_year(revenue, ["filter_id"])
    label = F.concat(F.lit("Q"), F.col("Quarter_Number").cast("string"), F.lit("-"), F.col("Year").cast("string"))
    quarter_lists = filters.select("filter_id", F.col("quarters").alias("_quarters"))
    passes = F.when(
        F.coalesce(F.size("_quarters"), F.lit(0)) > 0, F.array_contains(F.col("_quarters"), label)
    ).otherwise(F.lit(True))
    return (
        yoy.join(quarter_lists, on="filter_id")
        .where(passes)
        .select("filter_id", "Year", "Quarter_Number", "Revenue_Cr", "Prior_Year_Revenue_Cr", "YoY_Growth")
        .orderBy("filter_id", "Year", "Quarter_Number")
    )


def _spread_to_filters(filter_ids: DataFrame, totals: DataFrame) -> DataFrame:
    """Give every filter in ``filter_ids`` a copy of the overall quarterly totals.

    The totals (one row per calendar quarter) become one array by a scalar subquery and are
    exploded per filter, so there is no cross join.
    """
    packed = totals.agg(F.collect_list(F.struct("Year", "Quarter_Number", "_cell_revenue"))).scalar()
    return filter_ids.select("filter_id", F.inline(packed))


def _selected_sql(f: str, c: str, lists: tuple[tuple[str, str], ...]) -> str:
    return " AND ".join(
        f"(coalesce(len({f}.{name}), 0) = 0 OR coalesce(list_contains({f}.{name}, {c}.{col}), false))"
        for name, col in lists
    )


_FOUR = (("builders", "Builder"), ("markets", "Micro_Market"), ("quarters", "Quarter_Label"), ("configurations", "Configuration"))
_THREE = (("builders", "Builder"), ("markets", "Micro_Market"), ("configurations", "Configuration"))

# Reference SQL (DuckDB), over the raw export and the saved selections.
SLICE_SALES_SQL = with_curated("SELECT * FROM curated")
SLICER_VALUES_SQL = with_curated(
    " UNION ".join(
        f"SELECT '{c}' AS dimension, {c} AS value FROM curated WHERE {c} IS NOT NULL"
        for c in ("Builder", "Micro_Market", "Quarter_Label", "Configuration")
    )
)
SLICED_KPIS_SQL = with_curated(
    "SELECT f.filter_id, count(c.Booking_Flag) AS units, "
    "CAST(sum(CAST(c.Ticket_Price_Cr AS DECIMAL(18,4))) AS DOUBLE) AS revenue, "
    "CASE WHEN sum(c.Booking_Flag) > 0 THEN CAST(sum(c.Booking_Flag) AS DOUBLE) / count(c.Booking_Flag) END "
    "AS conversion_rate, "
    "CAST(sum(CAST(c.Price_Per_Sqft_L AS DECIMAL(18,4))) AS DOUBLE) / nullif(count(c.Price_Per_Sqft_L), 0) "
    "AS avg_price_per_sqft "
    f"FROM report_filters f LEFT JOIN curated c ON {_selected_sql('f', 'c', _FOUR)} GROUP BY f.filter_id"
)
SLICED_YOY_GROWTH_SQL = with_curated(
    "SELECT cur.filter_id, cur.Year, cur.Quarter_Number, CAST(cur.r AS DOUBLE) AS Revenue_Cr, "
    "CAST(pri.r AS DOUBLE) AS Prior_Year_Revenue_Cr, "
    "CASE WHEN pri.r <> 0 THEN CAST(cur.r - pri.r AS DOUBLE) / CAST(pri.r AS DOUBLE) END AS YoY_Growth "
    "FROM (SELECT f.filter_id, c.Year, c.Quarter_Number, sum(CAST(c.Ticket_Price_Cr AS DECIMAL(18,4))) AS r "
    f"      FROM report_filters f JOIN curated c ON {_selected_sql('f', 'c', _THREE)} AND c.Year IS NOT NULL "
    "      GROUP BY ALL) cur "
    "LEFT JOIN (SELECT f.filter_id, c.Year, c.Quarter_Number, sum(CAST(c.Ticket_Price_Cr AS DECIMAL(18,4))) AS r "
    f"      FROM report_filters f JOIN curated c ON {_selected_sql('f', 'c', _THREE)} AND c.Year IS NOT NULL "
    "      GROUP BY ALL) pri "
    "ON pri.filter_id = cur.filter_id AND pri.Quarter_Number = cur.Quarter_Number AND pri.Year = cur.Year - 1 "
    "JOIN report_filters q ON q.filter_id = cur.filter_id "
    "WHERE coalesce(len(q.quarters), 0) = 0 "
    "OR list_contains(q.quarters, 'Q' || CAST(cur.Quarter_Number AS VARCHAR) || '-' || CAST(cur.Year AS VARCHAR))"
)
