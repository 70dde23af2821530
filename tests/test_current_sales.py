"""The curated table kept current against full rebuilds, and the bucketed table under it."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from saleslens.plans import feed
from saleslens.plans.curation import curate_standardized, imputation_medians
from saleslens.plans.current import CurrentSales
from saleslens.sources.buckets import BucketedTable
from saleslens.sources.feed_csv import read_feed_records
from saleslens.sources.schema import RAW_NAMES
from saleslens.sources.tables import read_feed_files, read_raw_sales
from tests.conftest import data_dir
from tests.helpers import rows_of


def same(a, b):
    assert a.columns == b.columns
    assert rows_of(map(tuple, a.collect())) == rows_of(map(tuple, b.collect()))


def files_under(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.startswith("part-")}


def test_updates_equal_full_rebuilds(spark, tmp_path):
    raw, files = (read(spark, data_dir("sf0.001")) for read in (read_raw_sales, read_feed_files))
    names = [r[0] for r in feed.mergeable_files(files).orderBy("received_at", "file_name").select("file_name").collect()]
    # The last file comes first, so later ones must not undo its corrections.
    names = names[-1:] + names[:-1]
    current = CurrentSales(spark, str(tmp_path), buckets=8)
    current.start(raw)
    same(current.curated(), feed.upsert_feed_into_curated(raw, files.limit(0)))
    for version, name in enumerate(names, 1):
        part = files.where(F.col("file_name") == name)
        current.apply(read_feed_records(part, keep=("file_name", "received_at")), version)
        if version in (1, len(names)):
            merged = feed.merged_raw_rows(raw, files.where(F.col("file_name").isin(names[:version])))
            same(current.curated(), curate_standardized(merged))
    same(current.group_medians.read(), imputation_medians(merged))


def test_one_correction_rewrites_one_bucket(spark, tmp_path):
    raw = read_raw_sales(spark, data_dir("sf0.001"))
    current = CurrentSales(spark, str(tmp_path), buckets=16)
    current.start(raw)
    before, stored = files_under(tmp_path / "sales" / "rows"), current.curated(0)
    sale = raw.where("Property_ID IS NOT NULL AND Micro_Market IS NOT NULL").first()
    changed = sale.asDict() | {"Ticket_Price_Cr": "₹77.5 Cr", "received_at": datetime.datetime(2025, 1, 1), "file_name": "x", "record_no": 1}
    record = spark.createDataFrame([tuple(changed.values())], raw.schema.add("received_at", "timestamp").add("file_name", "string").add("record_no", "long"))
    removed, added = current.apply(record, 1)
    assert removed.count() >= 1 and [r["Ticket_Price_Cr"] for r in added.collect()] == [77.5]
    new = files_under(tmp_path / "sales" / "rows") - before
    assert len({os.path.dirname(f) for f in new}) == 1
    price = current.curated().where(F.col("Project_ID") == sale["Property_ID"]).select("Ticket_Price_Cr").collect()
    assert [r[0] for r in price] == [77.5]
    # The version before can still be read, until the next one.
    assert stored.where(F.col("Project_ID") == sale["Property_ID"]).first()["Ticket_Price_Cr"] != 77.5
    current.apply(record, 2)
    same(current.curated(2), current.curated(1))
    current.drop_replaced(2)
    same(current.curated(2), current.curated(1))
    assert before - files_under(tmp_path / "sales" / "rows")


def test_a_broken_update_leaves_the_version_before(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), "id bigint, name string", ("id",), 4)
    rows = spark.range(40).select("id", F.col("id").cast("string").alias("name"))
    table.write(rows, 0)
    with pytest.raises(Exception, match="no good"):
        broken = rows.withColumn("name", F.when(F.col("id") == 7, F.raise_error(F.lit("no good"))).otherwise("x"))
        table.write(broken, 1, [0, 1, 2, 3])
    assert table.latest_version() == 0
    same(table.read(), rows)
    # Emptied buckets and rows without a key.
    table.write(rows.where("id < 0"), 1, table.touched(rows.where("id = 7")))
    assert 0 < table.read().count() < 40
    lone = spark.createDataFrame([(None, str(i)) for i in range(50)], "id bigint, name string")
    table.write(lone, 2)
    assert len(table.manifest(2)) == 4
    same(table.read(), lone)
    with pytest.raises(ValueError, match="missing"):
        BucketedTable(spark, str(tmp_path / "none"), "id bigint", ("id",)).read()


def test_records_without_id_are_left_out(spark, tmp_path):
    raw = read_raw_sales(spark, data_dir("odd"))
    current = CurrentSales(spark, str(tmp_path), buckets=2)
    current.start(raw)
    arrival = [F.current_timestamp().alias("received_at"), F.lit("x").alias("file_name"), F.lit(1).cast("long").alias("record_no")]
    current.apply(raw.where("Property_ID IS NULL").select(*RAW_NAMES, *arrival), 1)
    same(current.curated(1), current.curated(0))
