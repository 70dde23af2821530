"""Quality checks on edge inputs: an empty table still reports every null check."""

from pyspark.sql import functions as F

from saleslens.plans import dashboard, measures, quality, run
from tests.test_sinks_and_plans import _raw_scans_in_final_plan


def test_constraint_violations_on_an_empty_table_report_zero_nulls(spark, odd):
    empty = run.curated(spark, odd).where(F.lit(False))
    got = sorted((r.violation, r.Project_ID, r.row_count) for r in quality.constraint_violations(empty).collect())
    assert got == [("null_builder", None, 0), ("null_id", None, 0), ("null_market", None, 0)]


def test_constraint_violations_read_the_sales_once(spark, odd):
    assert _raw_scans_in_final_plan(run.constraint_violations(spark, odd)) == 1


def test_all_five_checks_report_on_an_empty_table(spark, odd):
    got = quality.post_load_checks(run.curated(spark, odd).where(F.lit(False))).collect()
    assert {r.check for r in got} == {"total_rows", "status_share", "builder_price", "null_check", "market_conversion"}
    assert {(r.group_key, r.value) for r in got} == {(None, 0.0)}


def test_tier_choice_leaves_the_high_amenity_measure_unchanged(spark, odd):
    t = run.curated(spark, odd)
    whole = dict(measures.measure_high_amenity_conversion(t).collect())
    chosen = measures.measure_high_amenity_conversion(t, selection={"Amenity_Tier": ["Basic"]})
    assert dict(chosen.collect()) == whole
    by_tier = measures.measure_high_amenity_conversion(t, by=("Builder", "Amenity_Tier")).collect()
    assert {(r.Builder, r.High_Amenity_Conversion) for r in by_tier} == set(whole.items())


def test_pair_reports_read_the_sales_once(spark, odd):
    t = run.curated(spark, odd, fills=())
    assert _raw_scans_in_final_plan(dashboard.channel_status_split(t)) == 1
