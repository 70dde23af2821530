"""A Parquet layout of the curated table clustered for dashboard filters.

Files are split into folders by Quarter_Label (so a quarter filter lists one folder), and rows
are range-partitioned and sorted by builder, locality, booking flag, unit type and channel
within a quarter, so Parquet min/max statistics let filters on those columns skip row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslens.sources.schema import CURATED_NAMES, CURATED_SCHEMA, conform

SPLIT_COLUMN = "Quarter_Label"
SORT_COLUMNS = ("Builder", "Micro_Market", "Booking_Flag", "Configuration", "Sales_Channel")


def write_clustered(t: DataFrame, path: str, partitions: int | None = None, max_records_per_file: int = 5_000_000) -> None:
    """Write the curated table split by quarter and sorted by the five filter columns.

    Range partitioning on (quarter, filter columns) gives balanced tasks even when one quarter
    or builder holds most rows, unlike hashing on the quarter alone; each task then writes
    sorted runs into the folders of the quarters it covers. Project_ID comes last in the order,
    so that rows equal on all filter columns can still be split over tasks.
    """
    order = (SPLIT_COLUMN, *SORT_COLUMNS, "Project_ID")
    spark = t.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = conform(t, CURATED_SCHEMA).repartitionByRange(n, *order).sortWithinPartitions(*order)
    (
        ordered.write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(SPLIT_COLUMN)
        .parquet(path)
    )


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    """The clustered layout read back with the curated columns in order.

    A filter on Quarter_Label prunes folders; filters on the sort columns are pushed down.
    """
    return spark.read.schema(CURATED_SCHEMA).parquet(path).select(*CURATED_NAMES)
