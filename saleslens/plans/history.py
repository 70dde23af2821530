"""What the sale feed has changed: every version of each sale, and restated revenues."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslens.operators.measures import PRICE, exact_sum, rows
from saleslens.plans.curation import PRICE_FILL, curate_sales, curate_standardized, standardize_raw
from saleslens.plans.feed import ARRIVAL_ORDER, mergeable_files, merged_raw_rows
from saleslens.session import store_table
from saleslens.sources.feed_csv import read_feed_records
from saleslens.sources.schema import RAW_NAMES

VERSION_COLUMNS = (*RAW_NAMES, "version", "valid_from", "valid_to", "file_name")


def sale_version_history(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Every version of each sale with the time span in which it was current.

    Rows of the raw export are version 0, repeats included. The feed records of an ID follow in
    arrival order; one that repeats the record just before it is no new version. ``valid_to``
    is null for the current version. Rows without an ID are never replaced, and feed records
    without one are left out. The current versions are the merged raw rows of the feed merge.
    """
    records = read_feed_records(mergeable_files(files)).where(F.col("Property_ID").isNotNull())
    arrival = Window.partitionBy("Property_ID").orderBy(*ARRIVAL_ORDER)
    values = F.struct(*RAW_NAMES)
    changed = (
        records.withColumn("_before", F.lag(values).over(arrival))
        .where(F.col("_before").isNull() | ~values.eqNullSafe(F.col("_before")))
        .drop("_before")
    )
    corrections = changed.select(
        *RAW_NAMES,
        F.row_number().over(arrival).cast("long").alias("version"),
        F.col("received_at").cast("timestamp").alias("valid_from"),
        F.lead("received_at").over(arrival).cast("timestamp").alias("valid_to"),
        "file_name",
    )
    corrections = store_table(corrections, "sale-corrections")

    never = F.lit(None).cast("timestamp")
    exported = standardize_raw(raw).select(
        *RAW_NAMES, F.lit(0).cast("long").alias("version"), never.alias("valid_from"), F.lit(None).cast("string").alias("file_name")
    )
    first = corrections.where("version = 1").select("Property_ID", F.col("valid_from").alias("valid_to"))
    # Rows without an ID bypass the join, so they never meet in the one task of a null key.
    keyed = exported.where("Property_ID IS NOT NULL").join(first, "Property_ID", "left")
    unkeyed = exported.where("Property_ID IS NULL").withColumn("valid_to", never)
    return keyed.unionByName(unkeyed).unionByName(corrections).select(*VERSION_COLUMNS)


def restated_revenue(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Units and revenue per builder and quarter before and after the feed, changed or not.

    Revenue is rounded to 2 places, and the change is that of the rounded figures, a missing
    one counting as 0. Prices filled by a median may change without any correction.
    """
    merged = store_table(merged_raw_rows(raw, files), "merged-sales")
    both = {"Before": curate_sales(raw, fills=[PRICE_FILL]), "After": curate_standardized(merged, fills=[PRICE_FILL])}
    parts = [
        t.groupBy("Builder", "Quarter_Label").agg(
            rows().alias("_units"), F.round(exact_sum(PRICE), 2).alias("_revenue"), F.lit(when).alias("_when")
        )
        for when, t in both.items()
    ]

    def figure(column: str, when: str):
        return F.max(F.when(F.col("_when") == when, F.col(column)))

    pairs = parts[0].unionByName(parts[1]).groupBy("Builder", "Quarter_Label").agg(
        *[F.coalesce(figure("_units", w), F.lit(0).cast("long")).alias(f"Units_{w}") for w in both],
        *[figure("_revenue", w).alias(f"_{w}") for w in both],
    )
    zero = F.lit(0).cast("decimal(38,2)")
    return pairs.select(
        "Builder",
        "Quarter_Label",
        "Units_Before",
        "Units_After",
        F.col("_Before").cast("double").alias("Revenue_Before_Cr"),
        F.col("_After").cast("double").alias("Revenue_After_Cr"),
        (F.coalesce("_After", zero) - F.coalesce("_Before", zero)).cast("double").alias("Revenue_Change_Cr"),
    )
