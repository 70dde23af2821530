"""Dashboard refresh: rebuild every dashboard dataset and measure after a load."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslens.operators.totals import SCORE_BUCKET, totals_by_each, with_score_bucket
from saleslens.plans import dashboard, measures

# The eighteen chart datasets and five measures, in dashboard order.
DATASETS: tuple[tuple[str, Callable[[DataFrame], DataFrame]], ...] = (
    ("kpi_summary", dashboard.kpi_summary),
    ("quarterly_trend", dashboard.quarterly_trend),
    ("market_share", dashboard.market_share),
    ("builder_scorecard", dashboard.builder_scorecard),
    ("builder_quarter_matrix", dashboard.builder_quarter_matrix),
    ("amenity_tier_summary", dashboard.amenity_tier_summary),
    ("builder_amenity", dashboard.builder_amenity),
    ("market_status_split", dashboard.market_status_split),
    ("top_builder_conversion", dashboard.top_builder_conversion),
    ("buyer_distribution", dashboard.buyer_distribution),
    ("configuration_summary", dashboard.configuration_summary),
    ("channel_status_split", dashboard.channel_status_split),
    ("channel_share", dashboard.channel_share),
    ("channel_nri_split", dashboard.channel_nri_split),
    ("possession_buyer_matrix", dashboard.possession_buyer_matrix),
    ("possession_status_split", dashboard.possession_status_split),
    ("possession_revenue", dashboard.possession_revenue),
    ("amenity_scatter", dashboard.amenity_scatter),
    ("measure_conversion_rate", measures.measure_conversion_rate),
    ("measure_total_revenue", measures.measure_total_revenue),
    ("measure_avg_price_per_sqft", measures.measure_avg_price_per_sqft),
    ("measure_yoy_growth", measures.measure_yoy_growth),
    ("measure_high_amenity_conversion", measures.measure_high_amenity_conversion),
)


# What the sales are added up by. Every dataset needs columns of one grouping only.
GROUPINGS: dict[str, tuple[str, ...]] = {
    "place": ("Builder", "Micro_Market", "Configuration", "Quarter_Label", "Year", "Quarter_Number"),
    "buyer": ("Sales_Channel", "Booking_Status", "Buyer_Type", "Possession_Status"),
    "amenity": ("Amenity_Tier", SCORE_BUCKET, "Project_Name"),
}
BY_BUYER = {
    "buyer_distribution",
    "channel_status_split",
    "channel_share",
    "channel_nri_split",
    "possession_buyer_matrix",
    "possession_status_split",
    "possession_revenue",
}
BY_AMENITY = {"amenity_tier_summary", "amenity_scatter"}


def dashboard_refresh(t: DataFrame, output_dir: str) -> DataFrame:
    """Write every dashboard dataset and measure under ``output_dir/<name>`` and list them.

    The sales are read once. They are added up by three groupings, written under
    ``output_dir/totals``, and each dataset is worked out from the totals of one grouping. Returns
    one row per dataset: ``dataset``, ``rows`` and ``path``.
    """
    spark, totals_path = t.sparkSession, os.path.join(output_dir, "totals")
    totals_by_each(with_score_bucket(t), GROUPINGS).write.mode("overwrite").partitionBy("grouping").parquet(totals_path)
    stored = spark.read.parquet(totals_path)
    listing = None
    for name, build in DATASETS:
        grouping = "buyer" if name in BY_BUYER else "amenity" if name in BY_AMENITY else "place"
        path = os.path.join(output_dir, name)
        build(stored.where(F.col("grouping") == grouping)).write.mode("overwrite").parquet(path)
        entry = spark.read.parquet(path).agg(
            F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("rows"), F.lit(path).alias("path")
        )
        listing = entry if listing is None else listing.unionByName(entry)
    return listing
