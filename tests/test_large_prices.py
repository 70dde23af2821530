"""One absurd typed price must not stop the reports."""

import pytest

from saleslens.plans import run
from saleslens.plans.curation import AMENITY_FILL, PRICE_FILL
from tests.conftest import data_dir

PRICE_JOBS = (
    "builder_avg_price builder_performance builder_price_check builder_quarter_revenue buyer_distribution "
    "configuration_summary kpi_summary market_concentration market_price_per_sqft market_share "
    "measure_avg_price_per_sqft measure_total_revenue measure_yoy_growth nri_breakdown possession_buyer_matrix "
    "possession_revenue post_load_checks quarterly_trend sliced_kpis sliced_yoy_growth top_builder_conversion top_builders"
).split()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("large-prices")
    source = data_dir("sf0.001")
    raw = spark.read.parquet(f"{source}/housing_sales_raw.parquet").limit(60)
    huge = raw.limit(1).selectExpr(*[f"'919876543210123456' AS {c}" if c == "Ticket_Price_Cr" else c for c in raw.columns])
    raw.union(huge).coalesce(1).write.parquet(f"{folder}/housing_sales_raw.parquet")
    spark.read.parquet(f"{source}/report_filters.parquet").limit(20).write.parquet(f"{folder}/report_filters.parquet")
    return str(folder)


@pytest.mark.parametrize("job", PRICE_JOBS)
def test_price_reports_survive_a_huge_price(spark, tables, job):
    assert getattr(run, job)(spark, tables).count() > 0


def test_huge_price_is_in_the_revenue(spark, tables):
    assert run.top_builders(spark, tables).first()["Total_Revenue_Cr"] == pytest.approx(919876543210123456, rel=1e-9)


def test_columns_without_their_fill_are_left_out(spark, tables):
    assert "Price_Segment" not in run.curated(spark, tables, fills=[AMENITY_FILL]).columns
    priced = run.curated(spark, tables, fills=[PRICE_FILL])
    whole = run.curated(spark, tables).select(*priced.columns)
    assert "Price_Per_Sqft_L" not in priced.columns and priced.exceptAll(whole).count() == 0
