"""Orders that the reports promise and laws that tie the datasets together."""

from pyspark.sql import functions as F

from saleslens.plans import dashboard, filters, quality, reports, run


def test_quarter_labels_sort_as_text(spark, sf001):
    labels = [r.Quarter_Label for r in reports.quarterly_market_bookings(run.curated(spark, sf001)).collect()]
    assert labels == sorted(labels)
    assert labels.index("Q1-2025") < labels.index("Q2-2023")


def test_trend_is_chronological_with_undated_last(spark, odd):
    rows = dashboard.quarterly_trend(run.curated(spark, odd)).collect()
    keys = [(r.Year, r.Quarter_Number) for r in rows if r.Year is not None]
    assert keys == sorted(keys)
    assert rows[-1].Quarter_Label == "Q<NA>-<NA>"


def test_top_builders_order_and_size(spark, sf001):
    t = run.curated(spark, sf001)
    top = reports.top_builders(t).collect()
    allb = reports.builder_performance(t).collect()
    assert len(top) == 5
    assert [r.Builder for r in top] == [r.Builder for r in allb[:5]]
    revenues = [r.Total_Revenue_Cr for r in top]
    assert revenues == sorted(revenues, reverse=True)


def test_breakdowns_sum_to_headline(spark, odd):
    t = run.curated(spark, odd)
    kpi = dashboard.kpi_summary(t).collect()[0]
    for df, col in (
        (dashboard.market_share(t), "Total"),
        (dashboard.builder_scorecard(t), "Units"),
        (dashboard.buyer_distribution(t), "Units"),
        (dashboard.configuration_summary(t), "Count"),
        (dashboard.channel_share(t), "Units"),
        (dashboard.amenity_tier_summary(t), "Total"),
        (dashboard.quarterly_trend(t), "Bookings"),
    ):
        assert df.agg(F.sum(col)).collect()[0][0] == kpi.total_units
    split = dashboard.market_status_split(t).agg(F.sum("Primary"), F.sum("Secondary")).collect()[0]
    assert split[0] == kpi.primary_sales and split[0] + split[1] == kpi.total_units


def test_curation_keeps_every_row(spark, odd):
    from saleslens.sources.tables import read_raw_sales

    assert run.curated(spark, odd).count() == read_raw_sales(spark, odd).count()


def test_slicing_then_aggregating_matches_unsliced_groups(spark, sf001):
    t = run.curated(spark, sf001)
    full = {r.Builder: r.Units_Sold for r in reports.builder_performance(t).collect()}
    picked = sorted(full)[:3]
    sliced = filters.slice_sales(t, builders=picked + [picked[0], "No Such Builder"])
    got = {r.Builder: r.Units_Sold for r in reports.builder_performance(sliced).collect()}
    assert got == {b: full[b] for b in picked}
    narrower = filters.slice_sales(t, builders=picked, quarters=["Q1-2024"])
    assert narrower.count() <= sliced.count()
    assert filters.slice_sales(t).count() == t.count()


def test_constraint_report_always_has_null_rows(spark, odd):
    rows = quality.constraint_violations(run.curated(spark, odd)).collect()
    kinds = [r.violation for r in rows]
    assert kinds.count("null_id") == kinds.count("null_market") == kinds.count("null_builder") == 1
    assert any(k == "duplicate_id" for k in kinds)


def test_revenue_matrix_holds_the_long_form(spark, odd):
    t = run.curated(spark, odd).select("Builder", "Quarter_Label", "Year", "Quarter_Number", "Ticket_Price_Cr").persist()
    exact = F.round(F.sum(F.col("Ticket_Price_Cr").cast("decimal(24,4)")), 0).cast("double")
    long = {(r[0], r[1]): r[2] for r in t.groupBy("Builder", "Quarter_Label").agg(exact).collect()}
    wide = dashboard.builder_quarter_matrix(t).collect()
    got = {(r.Builder, q): v for r in wide for q, v in r.asDict().items() if q != "Builder" and v is not None}
    assert got == {k: v for k, v in long.items() if v is not None}
    t.unpersist()
