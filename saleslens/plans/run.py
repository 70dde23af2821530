"""Runnable jobs: each reads the tables in a folder and returns its result as a DataFrame.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the tables as
``<name>.parquet`` (``housing_sales_raw``, ``sale_feed_files``, ``report_filters``). Results are
lazy; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from saleslens.operators.fill import GroupFill
from saleslens.plans import (
    curation,
    dashboard,
    feed,
    filters,
    history,
    insights,
    keyed_load,
    measures,
    price_estimate,
    quality,
    refresh,
    reports,
    spellings,
    value_audit,
)
from saleslens.plans.curation import ALL_FILLS, AMENITY_FILL, PRICE_FILL, SIZE_FILL
from saleslens.session import shared_output_dir
from saleslens.sources import catalog, clustered, csv_files
from saleslens.sources.tables import read_feed_files, read_raw_sales, read_report_filters


def curated(
    spark: SparkSession, tables_dir: str, median_method: str = "exact", fills: Sequence[GroupFill] = ALL_FILLS
) -> DataFrame:
    """The curated sales table built from the raw export in ``tables_dir``.

    Reports name the ``fills`` they need, so that no other median is computed.
    """
    return curation.curate_sales(read_raw_sales(spark, tables_dir), median_method, fills)


def _standardized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curation.standardize_raw(read_raw_sales(spark, tables_dir))


# Curation and its steps.
def curate_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated(spark, tables_dir)


def approx_median_curation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated(spark, tables_dir, median_method="approx")


def clean_ticket_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curation.clean_ticket_price(_standardized(spark, tables_dir))


def normalize_text_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curation.normalize_text_fields(clean_ticket_price(spark, tables_dir))


def handle_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curation.handle_nulls(normalize_text_fields(spark, tables_dir))


def engineer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curation.engineer_features(handle_nulls(spark, tables_dir))


def imputation_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curation.imputation_medians(read_raw_sales(spark, tables_dir))


def imputation_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curation.imputation_backtest(read_raw_sales(spark, tables_dir))


def recover_sale_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curation.recover_sale_dates(read_raw_sales(spark, tables_dir))


# Reports.
def quarterly_market_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.quarterly_market_bookings(curated(spark, tables_dir, fills=()))


def builder_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.builder_performance(curated(spark, tables_dir, fills=[PRICE_FILL]))


def amenity_bucket_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.amenity_bucket_conversion(curated(spark, tables_dir, fills=[AMENITY_FILL]))


def market_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.market_conversion(curated(spark, tables_dir, fills=()))


def configuration_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.configuration_demand(curated(spark, tables_dir, fills=()))


def channel_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.channel_efficiency(curated(spark, tables_dir, fills=()))


def builder_quarter_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.builder_quarter_revenue(curated(spark, tables_dir, fills=[PRICE_FILL]))


def possession_buyer_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.possession_buyer_status(curated(spark, tables_dir, fills=()))


def market_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.market_concentration(curated(spark, tables_dir, fills=[PRICE_FILL]))


def approx_market_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_market_concentration(curated(spark, tables_dir, fills=[PRICE_FILL]))


def top_builders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_builders(curated(spark, tables_dir, fills=[PRICE_FILL]))


def market_price_per_sqft(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.market_price_per_sqft(curated(spark, tables_dir, fills=[PRICE_FILL, SIZE_FILL]))


def nri_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.nri_breakdown(curated(spark, tables_dir, fills=[PRICE_FILL]))


# Dashboard datasets.
def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.kpi_summary(curated(spark, tables_dir, fills=[PRICE_FILL, AMENITY_FILL]))


def quarterly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.quarterly_trend(curated(spark, tables_dir, fills=[PRICE_FILL]))


def market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.market_share(curated(spark, tables_dir, fills=[PRICE_FILL]))


def builder_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.builder_scorecard(curated(spark, tables_dir, fills=[PRICE_FILL]))


def builder_quarter_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.builder_quarter_matrix(curated(spark, tables_dir, fills=[PRICE_FILL]))


def amenity_tier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.amenity_tier_summary(curated(spark, tables_dir, fills=[AMENITY_FILL]))


def builder_amenity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.builder_amenity(curated(spark, tables_dir, fills=[AMENITY_FILL]))


def market_status_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.market_status_split(curated(spark, tables_dir, fills=()))


def top_builder_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.top_builder_conversion(curated(spark, tables_dir, fills=[PRICE_FILL]))


def buyer_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.buyer_distribution(curated(spark, tables_dir, fills=[PRICE_FILL]))


def configuration_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.configuration_summary(curated(spark, tables_dir, fills=[PRICE_FILL]))


def channel_status_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.channel_status_split(curated(spark, tables_dir, fills=()))


def channel_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.channel_share(curated(spark, tables_dir, fills=()))


def channel_nri_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.channel_nri_split(curated(spark, tables_dir, fills=()))


def possession_buyer_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.possession_buyer_matrix(curated(spark, tables_dir, fills=[PRICE_FILL]))


def possession_status_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.possession_status_split(curated(spark, tables_dir, fills=()))


def possession_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.possession_revenue(curated(spark, tables_dir, fills=[PRICE_FILL]))


def amenity_scatter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.amenity_scatter(curated(spark, tables_dir, fills=[AMENITY_FILL]))


# Measures.
def measure_conversion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.measure_conversion_rate(curated(spark, tables_dir, fills=()))


def measure_total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.measure_total_revenue(curated(spark, tables_dir, fills=[PRICE_FILL]))


def measure_avg_price_per_sqft(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.measure_avg_price_per_sqft(curated(spark, tables_dir, fills=[PRICE_FILL, SIZE_FILL]))


def measure_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.measure_yoy_growth(curated(spark, tables_dir, fills=[PRICE_FILL]))


def measure_high_amenity_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.measure_high_amenity_conversion(curated(spark, tables_dir, fills=[AMENITY_FILL]))


# Analyses.
def builder_price_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.builder_price_benchmark(curated(spark, tables_dir, fills=[PRICE_FILL, SIZE_FILL]))


def booking_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.booking_drivers(curated(spark, tables_dir, fills=[PRICE_FILL, AMENITY_FILL]))


def buyer_personas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.buyer_personas(curated(spark, tables_dir, fills=[PRICE_FILL, AMENITY_FILL]))


def estimate_sale_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_estimate.estimate_sale_prices(read_raw_sales(spark, tables_dir))


# Slicers and saved selections.
def slice_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """With no selection a slice is the whole curated table."""
    return filters.slice_sales(curated(spark, tables_dir))


def slicer_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.slicer_values(curated(spark, tables_dir, fills=()))


def sliced_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.sliced_kpis(curated(spark, tables_dir, fills=[PRICE_FILL, SIZE_FILL]), read_report_filters(spark, tables_dir))


def sliced_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.sliced_yoy_growth(curated(spark, tables_dir, fills=[PRICE_FILL]), read_report_filters(spark, tables_dir))


# Quality checks.
def total_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.total_records(curated(spark, tables_dir, fills=()))


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.status_counts(curated(spark, tables_dir, fills=()))


def builder_avg_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.builder_avg_price(curated(spark, tables_dir, fills=[PRICE_FILL]))


def status_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.status_share(curated(spark, tables_dir, fills=()))


def builder_price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.builder_price_check(curated(spark, tables_dir, fills=[PRICE_FILL]))


def key_null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.key_null_check(curated(spark, tables_dir))


def top_markets_by_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.top_markets_by_conversion(curated(spark, tables_dir, fills=()))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls remaining after the fills, over the 18 raw-named columns."""
    return quality.null_profile(handle_nulls(spark, tables_dir))


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dataset_summary(curated(spark, tables_dir))


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.constraint_violations(curated(spark, tables_dir, fills=()))


def audit_sale_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_audit.audit_sale_values(curated(spark, tables_dir))


def post_load_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.post_load_checks(curated(spark, tables_dir))


# The CSV sale feed.
def read_sale_feed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.read_sale_feed_csv(read_feed_files(spark, tables_dir))


def validate_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.validate_feed_files(read_feed_files(spark, tables_dir))


def upsert_feed_into_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed, replace the stored curated table and read it back."""
    raw, files = read_raw_sales(spark, tables_dir), read_feed_files(spark, tables_dir)
    return feed.refresh_curated_table(raw, files, _new_table_name("curated_sales"))


def sale_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.sale_version_history(read_raw_sales(spark, tables_dir), read_feed_files(spark, tables_dir))


def restated_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.restated_revenue(read_raw_sales(spark, tables_dir), read_feed_files(spark, tables_dir))


# Sinks: each writes to a new folder or table and returns what was stored, read back.
def write_curated_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = shared_output_dir(spark, "curated-csv")
    csv_files.write_curated_csv(curated(spark, tables_dir), path)
    return csv_files.read_curated_csv(spark, path)


def write_clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = shared_output_dir(spark, "curated-clustered")
    clustered.write_clustered(curated(spark, tables_dir), path)
    return clustered.read_clustered(spark, path)


def _new_table_name(prefix: str) -> str:
    import uuid

    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def load_curated_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace-load the curated rows into a new catalog table and read it back."""
    table = _new_table_name("curated_sales")
    catalog.load_table(curated(spark, tables_dir), table, mode="replace")
    return catalog.read_table(spark, table)


def read_curated_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated table as loaded into the catalog, read back whole."""
    return load_curated_table(spark, tables_dir)


def load_keyed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the rows that keep the table rules into a new table, and quarantine the others."""
    table = _new_table_name("keyed_sales")
    return keyed_load.load_keyed_table(curated(spark, tables_dir), table, f"{table}_quarantine")


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild all dashboard datasets and measures into a new folder; list what was written."""
    return refresh.dashboard_refresh(curated(spark, tables_dir), shared_output_dir(spark, "dashboard"))


# Reference SQL (DuckDB) for the jobs above whose result is fixed by another statement.
CURATE_SALES_SQL = curation.CURATED_SALES_SQL
WRITE_CLUSTERED_SQL = curation.CURATED_SALES_SQL
LOAD_CURATED_TABLE_SQL = curation.CURATED_SALES_SQL
READ_CURATED_TABLE_SQL = curation.CURATED_SALES_SQL
WRITE_CURATED_CSV_SQL = curation.with_curated(
    "SELECT * REPLACE (strftime(Purchase_Quarter, '%Y-%m-%d') AS Purchase_Quarter) FROM curated"
)


def likely_misspellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spellings.likely_misspellings(curated(spark, tables_dir, fills=()))
