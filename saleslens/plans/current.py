"""The curated sales table kept current: an update costs what it changes, not what is stored.

Three tables are kept, each with a version per update:

- The sales with parsed prices and canonical text but without fills, in hash buckets by
  Property_ID. Corrections rewrite only the buckets of their IDs.
- How many sales of each group have which price, size and amenity score. An update adds the rows it
  brings and subtracts those it replaces, in the buckets of their groups.
- The medians of the groups. Only groups whose counts have changed are worked out again.

Missing values are filled when the table is read, so a median that moves rewrites no sale.

An update may hold several files. It also stores which rows each file brought and replaced, so the table
can be read as it was after any of them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from saleslens.operators.fill import fill_values_long
from saleslens.operators.median import medians_from_counts, value_counts
from saleslens.plans.curation import KEYED_FILLS, RAW_MARKET, finish_rows, prepare_rows, standardize_raw
from saleslens.plans.feed import ARRIVAL_ORDER
from saleslens.session import store_table
from saleslens.sources.buckets import BucketedTable
from saleslens.sources.schema import RAW_NAMES, RAW_SCHEMA

ARRIVAL_TYPES = dict(zip(ARRIVAL_ORDER, (TimestampType(), StringType(), LongType()), strict=True))
SALE_COLUMNS = (*RAW_NAMES, RAW_MARKET, *ARRIVAL_ORDER)
SALES = StructType(
    [StructField(f.name, DoubleType() if f.name == "Ticket_Price_Cr" else f.dataType) for f in RAW_SCHEMA.fields]
    + [StructField(RAW_MARKET, StringType())]
    + [StructField(name, kind) for name, kind in ARRIVAL_TYPES.items()]
)
FILE = ("received_at", "file_name")
CHANGES = StructType(
    SALES.fields
    + [
        StructField("is_new", BooleanType()),
        StructField("replaced_by", StructType([StructField(name, ARRIVAL_TYPES[name]) for name in FILE])),
    ]
)
GROUP = ("target", "group_value")
COUNTS = "target string, group_value string, value double, _cnt bigint"
MEDIANS = "target string, group_value string, row_count bigint, value_count bigint, median double"


def newest_of_each_file(records: DataFrame) -> DataFrame:
    """Of each Property_ID, the last row in each file. Rows without an ID are left out."""
    last = F.max_by(F.struct(*records.columns), "record_no").alias("_last")
    return records.where(F.col("Property_ID").isNotNull()).groupBy("Property_ID", *FILE).agg(last).select("_last.*")


def successions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The rows that are current at some time while the files of ``incoming`` are applied in turn.

    ``is_new`` marks those that a file brings. ``replaced_by`` is the file (arrival time and name) that
    ends a row, null if the row stays. A record older than the stored one of its sale is left out.
    """
    rows = stored.withColumn("is_new", F.lit(False)).unionByName(incoming.withColumn("is_new", F.lit(True)))
    # Rows of the raw export never stand against a record, whatever its time.
    from_feed = F.col("is_new") | F.col("received_at").isNotNull()
    newest_first = Window.partitionBy("Property_ID").orderBy(from_feed.desc(), *map(F.desc, ARRIVAL_ORDER), "is_new")
    newer = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("replaced_by", F.last(F.when(F.col("is_new"), F.struct(*FILE)), ignorenulls=True).over(newer))
        .withColumn("_outdated", F.col("is_new") & F.coalesce(F.max(~F.col("is_new")).over(newer), F.lit(False)))
        .where(~F.col("_outdated"))
        .drop("_outdated")
    )


def group_counts(sales: DataFrame) -> DataFrame:
    """How many of the sales have each value, per group that a fill takes its median from."""
    return value_counts(fill_values_long(sales, list(KEYED_FILLS.values())), GROUP, "value")


class CurrentSales:
    """The stored sales under ``path``. Version 0 is the raw export; each update makes the next one."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.changes_path = os.path.join(path, "changes")
        self.sales = BucketedTable(spark, os.path.join(path, "sales"), SALES, ("Property_ID",), buckets)
        self.counts = BucketedTable(spark, os.path.join(path, "value_counts"), COUNTS, GROUP, buckets)
        self.group_medians = BucketedTable(spark, os.path.join(path, "medians"), MEDIANS, GROUP, 1)

    def start(self, raw: DataFrame) -> None:
        """Store the raw export as version 0. Its rows lose to any record of the feed."""
        arrival = [F.lit(None).cast(kind).alias(name) for name, kind in ARRIVAL_TYPES.items()]
        self.sales.write(prepare_rows(standardize_raw(raw)).select(*RAW_NAMES, RAW_MARKET, *arrival), 0)
        self.counts.write(group_counts(self.sales.read(0)), 0)
        self.group_medians.write(medians_from_counts(self.counts.read(0), GROUP, "value"), 0)

    def apply(self, records: DataFrame, version: int) -> tuple[DataFrame, DataFrame]:
        """Merge feed records (typed raw columns and arrival order) into the version before ``version``.

        The newest record of each Property_ID replaces all rows with that ID. Records without an ID
        are left out. Applying the same records again changes nothing. Returns the rows that the
        update replaced and those that took their place.
        """
        incoming = store_table(newest_of_each_file(prepare_rows(records).select(*SALE_COLUMNS)), "incoming-sales")
        touched = self.sales.touched(incoming)
        stored = self.sales.read(version - 1, touched).select(*SALE_COLUMNS)
        ids = incoming.select("Property_ID")
        fed = stored.join(ids, "Property_ID", "left_semi").select(*SALE_COLUMNS)
        successions(fed, incoming).write.mode("overwrite").parquet(self._changes_folder(version))
        changes = self.changes(version)
        kept = stored.join(ids, "Property_ID", "left_anti").select(*SALE_COLUMNS)
        current = changes.where("replaced_by IS NULL").select(*SALE_COLUMNS)
        self.sales.write(kept.unionByName(current), version, touched)
        removed = changes.where("NOT is_new AND replaced_by IS NOT NULL").select(*SALE_COLUMNS)
        added = changes.where("is_new AND replaced_by IS NULL").select(*SALE_COLUMNS)
        self._count(removed, added, version)
        return removed, added

    def _changes_folder(self, version: int) -> str:
        return os.path.join(self.changes_path, f"version={version}")

    def changes(self, version: int) -> DataFrame:
        """What each file of an update brought and replaced, as ``successions`` gives it."""
        return self.spark.read.schema(CHANGES).parquet(self._changes_folder(version))

    def _count(self, removed: DataFrame, added: DataFrame, version: int) -> None:
        gone = group_counts(removed).withColumn("_cnt", -F.col("_cnt"))
        change = group_counts(added).unionByName(gone).groupBy(*GROUP, "value").agg(F.sum("_cnt").alias("_cnt"))
        change = store_table(change.where("_cnt != 0"), "changed-counts")
        groups = change.select(*GROUP).distinct()
        touched = self.counts.touched(groups)
        counts = self.counts.read(version - 1, touched).unionByName(change)
        self.counts.write(counts.groupBy(*GROUP, "value").agg(F.sum("_cnt").alias("_cnt")).where("_cnt > 0"), version, touched)
        changed = self.counts.read(version, touched).join(groups, list(GROUP), "left_semi")
        others = self.group_medians.read(version - 1).join(groups, list(GROUP), "left_anti")
        medians = medians_from_counts(changed, GROUP, "value").unionByName(others)
        self.group_medians.write(medians, version, [0])

    def latest_version(self) -> int:
        """The newest version that all three tables have."""
        return self.group_medians.latest_version()

    def curated(self, version: int | None = None, after: Column | None = None) -> DataFrame:
        """The curated table of a version, the latest by default.

        With ``after``, a struct of arrival time and name, it is the table as it was after that file of
        the version's update.
        """
        version = self.latest_version() if version is None else version
        if after is None:
            return finish_rows(self.sales.read(version).drop(*ARRIVAL_ORDER), self.group_medians.read(version))
        changes = self.changes(version)
        arrived = ~F.col("is_new") | (F.struct(*FILE) <= after)
        standing = F.col("replaced_by").isNull() | (F.col("replaced_by") > after)
        others = self.sales.read(version).join(changes.select("Property_ID"), "Property_ID", "left_anti")
        sales = others.select(*SALE_COLUMNS).unionByName(changes.where(arrived & standing).select(*SALE_COLUMNS))
        return finish_rows(sales.drop(*ARRIVAL_ORDER), medians_from_counts(group_counts(sales), GROUP, "value"))

    def drop_replaced(self, version: int) -> None:
        """Delete what this object wrote and neither ``version`` nor the one before it uses."""
        for table in (self.sales, self.counts, self.group_medians):
            table.drop_replaced(version)
