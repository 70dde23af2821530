"""Merging the CSV sale feed into the sales data.

Feed records are new sales or corrections keyed by Property_ID. For each ID the newest record
wins (by arrival time, then file name, then record number); a correction replaces every raw row
that carried its ID. The curated table is then rebuilt from the merged raw rows, so medians are
recomputed over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslens.plans.curation import curate_standardized, standardize_raw
from saleslens.session import store_table
from saleslens.sources import catalog
from saleslens.sources.feed_csv import drop_redeliveries, feed_file_checks, read_feed_records
from saleslens.sources.schema import RAW_NAMES

ARRIVAL_ORDER = ("received_at", "file_name", "record_no")


def read_sale_feed_csv(files: DataFrame) -> DataFrame:
    """Every record of every delivered file (re-deliveries included) as typed raw columns."""
    return read_feed_records(files)


def validate_feed_files(files: DataFrame) -> DataFrame:
    """Header and record checks per delivered file, with byte-identical re-deliveries flagged."""
    return feed_file_checks(files)


def mergeable_files(files: DataFrame) -> DataFrame:
    """Files that may enter the merge: first copies only, and only files whose header has all
    18 raw columns (a file missing a column is held back rather than blanking that column)."""
    complete = feed_file_checks(files).where(F.size("missing_columns") == 0).select("file_name")
    return drop_redeliveries(files).join(complete, on="file_name", how="left_semi")


def latest_records(records: DataFrame) -> DataFrame:
    """The newest record per non-null Property_ID, as standardized raw rows.

    ``max_by`` over the arrival order is a partial aggregate, so an ID sent many times is
    reduced on the map side before any shuffle.
    """
    newest = (
        records.where(F.col("Property_ID").isNotNull())
        .groupBy("Property_ID")
        .agg(F.max_by(F.struct(*RAW_NAMES), F.struct(*ARRIVAL_ORDER)).alias("_r"))
    )
    return newest.select(*[F.col(f"_r.{n}").alias(n) for n in RAW_NAMES])


def merge_raw_rows(standardized_raw: DataFrame, latest: DataFrame) -> DataFrame:
    """Raw rows whose ID is null or absent from the feed (repeats kept), plus the latest feed
    record of every fed ID. Rows with a null ID bypass the join, so they never pile up in the
    single partition a null key would hash to."""
    keyed = standardized_raw.where(F.col("Property_ID").isNotNull())
    unkeyed = standardized_raw.where(F.col("Property_ID").isNull())
    kept = keyed.join(latest.select("Property_ID"), on="Property_ID", how="left_anti")
    return kept.select(*RAW_NAMES).unionByName(unkeyed.select(*RAW_NAMES)).unionByName(latest.select(*RAW_NAMES))


def merged_raw_rows(raw: DataFrame, files: DataFrame) -> DataFrame:
    """The raw sales after applying every mergeable feed file, as standardized raw rows."""
    records = read_feed_records(mergeable_files(files))
    return merge_raw_rows(standardize_raw(raw), latest_records(records))


def upsert_feed_into_curated(raw: DataFrame, files: DataFrame, median_method: str = "exact") -> DataFrame:
    """The curated table rebuilt from the raw sales merged with the feed.

    Running it again over the same files gives the same table, and byte-identical re-deliveries
    change nothing. The merged raw rows are written once to the shared folder, because the
    curation reads them twice (medians, then fills) and the feed parsing should run once.
    """
    merged = store_table(merged_raw_rows(raw, files), "merged-sales")
    return curate_standardized(merged, median_method)


def refresh_curated_table(raw: DataFrame, files: DataFrame, table: str) -> DataFrame:
    """Replace the stored curated table with the merged result, and read it back."""
    catalog.load_table(upsert_feed_into_curated(raw, files), table, mode="replace")
    return catalog.read_table(raw.sparkSession, table)
