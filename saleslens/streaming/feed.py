"""Continuous processing of the CSV sale feed with Structured Streaming.

Deliveries arrive as Parquet files in a drop folder, each holding rows of the feed-file table
(file_name, delivery_id, received_at, byte_size, content). A file stream reads them in arrival
order and every micro-batch goes through ``foreachBatch``:

* **landing**: new files are parsed into raw records, except files byte-identical to a file
  landed earlier (or earlier in the same batch); records and a manifest of landed files are
  appended;
* **checks**: the header and record figures of every file are stored beside its records;
* **sales**: the stored sales (raw export plus the newest record per Property_ID) are updated in
  buckets, last writer wins by arrival order. The curated table is read from them;
* **quarterly counts**: bookings per (quarter, locality) are updated by the difference that each
  file makes (rows replaced count -1, new rows +1), never by a full recount.

Every output of batch ``n`` is written under ``batch_id=n`` with overwrite, and batch ``n``
reads only what batch ``n - 1`` committed. Structured Streaming re-runs an unfinished batch with
the same id and the same files after a restart, so a replay rewrites exactly what it wrote
before: nothing is lost or applied twice.

A file that arrives alone is applied alone. Files that wait together, as after a stop, are applied
together up to a number of bytes, so catching up takes a time that follows their size, not their
number. What each of them changes is stored too, so the curated table and the counts can be read as
they were after every file.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from saleslens.functions.calendar import parse_date, quarter_label
from saleslens.functions.categories import booking_flag
from saleslens.plans.current import FILE, CurrentSales
from saleslens.sources.buckets import hadoop_path
from saleslens.sources.feed_csv import content_digest, feed_file_checks, read_feed_records
from saleslens.sources.schema import RAW_NAMES

FEED_FILE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("delivery_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("byte_size", LongType()),
        StructField("content", StringType()),
    ]
)
LANDED_COLUMNS = ("file_name", "received_at", "record_no", *RAW_NAMES, "delivery_id")
FILE_KEYS = ("delivery_id", "received_at")
CHECK_COLUMNS = ("file_name", *FILE_KEYS, "records", "missing_columns", "extra_columns", "short_records", "duplicate_of")
# Waiting files that one batch takes, as stored.
BYTES_PER_BATCH = 1 << 30
COUNT_KEYS = ("Quarter_Label", "Micro_Market")
COUNTS = ("Booking_Count", "Primary_Bookings")


@dataclass(frozen=True)
class FeedOutputs:
    """Folders of the stored outputs; each holds ``batch_id=<n>`` sub-folders."""

    root: str

    @property
    def records(self) -> str:
        return os.path.join(self.root, "landed_records")

    @property
    def manifest(self) -> str:
        return os.path.join(self.root, "landed_files")

    @property
    def checks(self) -> str:
        return os.path.join(self.root, "file_checks")

    @property
    def state(self) -> str:
        return os.path.join(self.root, "current_sales")

    @property
    def counts(self) -> str:
        return os.path.join(self.root, "quarterly_counts")

    @property
    def count_changes(self) -> str:
        return os.path.join(self.root, "quarterly_count_changes")


def _version(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={batch_id}")


def _exists(spark: SparkSession, path: str) -> bool:
    found, fs = hadoop_path(spark, path)
    return fs.exists(found)


def booking_cells(sales: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(Quarter_Label, Micro_Market, Booking_Flag) of stored sales, computed as curation does.

    None of the three depends on a filled median, so counts never need the full curation.
    """
    sale_date = parse_date(F.col("Purchase_Quarter"))
    return sales.select(
        *keep,
        quarter_label(F.quarter(sale_date), F.year(sale_date)).alias("Quarter_Label"),
        "Micro_Market",
        booking_flag(F.col("Transaction_Type")).alias("Booking_Flag"),
    )


def count_bookings(rows: DataFrame, sign: int = 1, per: tuple[str, ...] = ()) -> DataFrame:
    return booking_cells(rows, per).groupBy(*per, *COUNT_KEYS).agg(
        (F.count(F.lit(1)) * F.lit(sign)).alias("Booking_Count"),
        (F.coalesce(F.sum("Booking_Flag").cast("long"), F.lit(0).cast("long")) * F.lit(sign)).alias("Primary_Bookings"),
    )


def count_changes(changes: DataFrame) -> DataFrame:
    """By how much each file (arrival time and name) changes the counts, given the rows it brought and replaced."""
    brought = changes.where("is_new").withColumn("file", F.struct(*FILE))
    replaced = changes.where("replaced_by IS NOT NULL").withColumn("file", F.col("replaced_by"))
    return count_bookings(brought, 1, ("file",)).unionByName(count_bookings(replaced, -1, ("file",)))


def add_counts(*parts: DataFrame) -> DataFrame:
    """The sum of counts and changes. Groups without bookings disappear."""
    every = reduce(DataFrame.unionByName, [part.select(*COUNT_KEYS, *COUNTS) for part in parts])
    return every.groupBy(*COUNT_KEYS).agg(*[F.sum(c).alias(c) for c in COUNTS]).where("Booking_Count > 0")


def _previous(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """What the batch before wrote. Starting afresh without it would lose all earlier files."""
    last = _version(path, batch_id - 1)
    if not _exists(spark, last):
        raise ValueError(f"{last} is missing; to keep another output, start the stream with new output and checkpoint folders")
    return spark.read.parquet(last)


class FeedProcessor:
    """The ``foreachBatch`` function: applies one micro-batch of delivered files.

    ``raw`` is the raw export the sales start from. The landing is always kept; ``keep_sales`` also
    keeps the sales current, and ``keep_counts`` the quarterly counts too.
    """

    def __init__(self, raw: DataFrame, outputs: FeedOutputs, keep_sales: bool = False, keep_counts: bool = False):
        self.raw = raw
        self.out = outputs
        self.keep_sales = keep_sales or keep_counts
        self.keep_counts = keep_counts
        self.sales: CurrentSales | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = self._landed_before(spark, batch_id)
        checks = _version(self.out.checks, batch_id)
        self._check_files(batch, earlier).write.mode("overwrite").parquet(checks)
        files = self._new_first_copies(batch, earlier)
        landed = _version(self.out.records, batch_id)
        records = read_feed_records(files, keep=("file_name", "received_at", "delivery_id"))
        records.select(*LANDED_COLUMNS).write.mode("overwrite").parquet(landed)
        files.select("file_name", "received_at", "delivery_id", "_digest").write.mode("overwrite").parquet(
            _version(self.out.manifest, batch_id)
        )
        if not self.keep_sales:
            return
        # Files without all columns are landed but held back from the merge.
        complete = spark.read.parquet(checks).where(F.size("missing_columns") == 0).select("file_name")
        self._update_sales(spark.read.parquet(landed).join(complete, on="file_name", how="left_semi"), batch_id)

    def _update_sales(self, records: DataFrame, batch_id: int) -> None:
        """Batch ``n`` makes version ``n + 1`` of the sales. A batch that runs again makes it again."""
        spark = records.sparkSession
        self.sales = self.sales or CurrentSales(spark, self.out.state)
        if batch_id == 0:
            self.sales.start(self.raw)
        self.sales.apply(records, batch_id + 1)
        if self.keep_counts:
            base = _previous(spark, self.out.counts, batch_id) if batch_id else count_bookings(self.sales.sales.read(0))
            self._update_counts(base, batch_id)
        self.sales.drop_replaced(batch_id + 1)

    def _landed_before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """File name and digest of each content landed by earlier batches."""
        if batch_id == 0 or not _exists(spark, self.out.manifest):
            return None
        return spark.read.parquet(self.out.manifest).where(F.col("batch_id") < batch_id).select("_digest", "file_name")

    @staticmethod
    def _check_files(batch: DataFrame, earlier: DataFrame | None) -> DataFrame:
        """Checks per delivered file. A copy names the file that landed first."""
        checks = feed_file_checks(batch.withColumn("_own", content_digest(F.col("content"))), keep=(*FILE_KEYS, "_own"))
        if earlier is not None:
            landed = earlier.select(F.col("_digest").alias("_own"), F.col("file_name").alias("_landed"))
            repeats = F.coalesce("_landed", "duplicate_of")
            checks = checks.join(landed, "_own", "left").withColumn("duplicate_of", repeats)
        return checks.select(*CHECK_COLUMNS)

    @staticmethod
    def _new_first_copies(batch: DataFrame, earlier: DataFrame | None) -> DataFrame:
        """Files of the batch that are the first delivery of their content."""
        files = batch.withColumn("_digest", content_digest(F.col("content")))
        firsts = files.groupBy("_digest").agg(F.min_by("file_name", F.struct("received_at", "file_name")).alias("_first"))
        files = files.join(firsts, on="_digest").where(F.col("file_name") == F.col("_first")).drop("_first")
        return files if earlier is None else files.join(earlier, on="_digest", how="left_anti")

    def _update_counts(self, base: DataFrame, batch_id: int) -> None:
        changes = _version(self.out.count_changes, batch_id)
        count_changes(self.sales.changes(batch_id + 1)).write.mode("overwrite").parquet(changes)
        counts = add_counts(base, base.sparkSession.read.parquet(changes))
        counts.write.mode("overwrite").parquet(_version(self.out.counts, batch_id))


def deliveries(spark: SparkSession, drop_dir: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """The stream of delivered files in a drop folder, oldest first.

    A batch takes the waiting files up to ``bytes_per_batch``, and at least one.

    Files may arrive with any date: by default Spark skips those a week older than the newest.
    """
    return (
        spark.readStream.schema(FEED_FILE_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("latestFirst", "false")
        .option("maxFileAge", "36500d")
        .parquet(drop_dir)
    )


def start_feed_stream(
    spark: SparkSession,
    drop_dir: str,
    raw: DataFrame,
    output_dir: str,
    checkpoint_location: str,
    keep_counts: bool = False,
    keep_curated: bool = False,
    bytes_per_batch: int = BYTES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the feed stream; with ``available_now`` it stops once every present file is applied."""
    processor = FeedProcessor(raw, FeedOutputs(output_dir), keep_curated, keep_counts)
    writer = deliveries(spark, drop_dir, bytes_per_batch).writeStream.foreachBatch(processor).option(
        "checkpointLocation", checkpoint_location
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _latest_version(spark: SparkSession, path: str) -> DataFrame:
    stored = spark.read.parquet(path)
    last = stored.agg(F.max("batch_id")).scalar()
    return stored.where(F.col("batch_id") == last).drop("batch_id")


def _arrival(spark: SparkSession, output_dir: str, file_name: str) -> tuple[int, Column]:
    """The batch that took a file, and the file's arrival time and name as a struct."""
    files = spark.read.parquet(FeedOutputs(output_dir).checks).where(F.col("file_name") == file_name)
    found = files.select("batch_id", F.unix_micros("received_at")).first()
    if found is None:
        raise ValueError(f"{file_name} has not landed")
    return found[0], F.struct(F.timestamp_micros(F.lit(found[1])).alias("received_at"), F.lit(file_name).alias("file_name"))


def landed_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every record landed so far, one row per (file_name, record_no)."""
    return spark.read.parquet(FeedOutputs(output_dir).records).select(*LANDED_COLUMNS)


def landed_file_checks(spark: SparkSession, output_dir: str) -> DataFrame:
    """The header and record figures of every file delivered so far, copies included."""
    return spark.read.parquet(FeedOutputs(output_dir).checks).select(*CHECK_COLUMNS)


def current_counts(spark: SparkSession, output_dir: str, after: str | None = None) -> DataFrame:
    """The latest quarterly booking counts per (quarter, locality), or those after the file named ``after``."""
    out = FeedOutputs(output_dir)
    if after is None:
        return _latest_version(spark, out.counts).select(*COUNT_KEYS, *COUNTS)
    batch_id, arrival = _arrival(spark, output_dir, after)
    later = spark.read.parquet(_version(out.count_changes, batch_id)).where(F.col("file") > arrival)
    undone = later.select(*COUNT_KEYS, *[(-F.col(c)).alias(c) for c in COUNTS])
    return add_counts(spark.read.parquet(_version(out.counts, batch_id)), undone)


def current_curated(spark: SparkSession, output_dir: str, after: str | None = None) -> DataFrame:
    """The curated table as of the last file, or as it was after the file named ``after``.

    Files of the last two batches can be named.
    """
    sales = CurrentSales(spark, FeedOutputs(output_dir).state)
    if after is None:
        return sales.curated()
    batch_id, arrival = _arrival(spark, output_dir, after)
    return sales.curated(batch_id + 1, arrival)
