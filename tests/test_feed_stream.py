"""The feed stream against the batch merge, with files that arrive late or incomplete."""

import datetime
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from saleslens.plans import feed, reports
from saleslens.plans.curation import curate_standardized
from saleslens.sources.feed_csv import drop_redeliveries, feed_file_checks
from saleslens.sources.tables import read_feed_files, read_raw_sales
from saleslens.streaming import feed as stream
from tests.conftest import data_dir
from tests.helpers import rows_of

DAY = 86_400


def drop(files, name, folder, days_old):
    """Deliver some feed files as one Parquet file with the given age."""
    staged = f"{folder}-{name}"
    files.coalesce(1).write.parquet(staged)
    part = next(f for f in os.listdir(staged) if f.startswith("part-"))
    os.makedirs(folder, exist_ok=True)
    shutil.copy(f"{staged}/{part}", f"{folder}/{name}.parquet")
    os.utime(f"{folder}/{name}.parquet", (time.time() - days_old * DAY,) * 2)


@pytest.fixture
def deliveries(spark):
    """The feed files in arrival order; the last one lacks a column."""
    files = read_feed_files(spark, data_dir("sf0.001"))
    names = [r["file_name"] for r in files.orderBy("received_at", "file_name").collect()]
    renamed = F.regexp_replace("content", "Micro_Market", "Area")
    content = F.when(F.col("file_name") == names[-1], renamed).otherwise(F.col("content"))
    return files.withColumn("content", content), names


def test_late_and_incomplete_files_equal_the_batch_merge(spark, deliveries, tmp_path):
    files, names = deliveries
    raw = read_raw_sales(spark, data_dir("sf0.001"))
    folders = [f"{tmp_path}/{name}" for name in ("drop", "out", "checkpoint")]
    drop(files.where(F.col("file_name") == names[0]), "first", folders[0], 0)
    stream.start_feed_stream(spark, folders[0], raw, *folders[1:], keep_counts=True).awaitTermination()
    drop(files.where(F.col("file_name").isin(names[1:])), "late", folders[0], 15)
    stream.start_feed_stream(spark, folders[0], raw, *folders[1:], keep_counts=True).awaitTermination()
    landed = stream.landed_records(spark, folders[1])
    first_copies = {r["file_name"] for r in drop_redeliveries(files).collect()}
    assert {r["file_name"] for r in landed.select("file_name").distinct().collect()} == first_copies
    expected = reports.quarterly_market_bookings(feed.upsert_feed_into_curated(raw, files))
    got = stream.current_counts(spark, folders[1]).select(*expected.columns)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_counts_switched_on_later_fail_instead_of_losing_files(spark, deliveries, tmp_path):
    files, names = deliveries
    raw = read_raw_sales(spark, data_dir("sf0.001"))
    folders = [f"{tmp_path}/{name}" for name in ("drop", "out", "checkpoint")]
    drop(files.where(F.col("file_name") == names[0]), "first", folders[0], 1)
    stream.start_feed_stream(spark, folders[0], raw, *folders[1:]).awaitTermination()
    # Landing alone keeps no merged table.
    assert not os.path.exists(stream.FeedOutputs(folders[1]).state)
    drop(files.where(F.col("file_name") == names[1]), "second", folders[0], 0)
    with pytest.raises(Exception, match="is missing"):
        stream.start_feed_stream(spark, folders[0], raw, *folders[1:], keep_counts=True).awaitTermination()


def test_curated_table_and_checks_equal_their_batch_forms(spark, deliveries, tmp_path):
    files, names = deliveries
    raw = read_raw_sales(spark, data_dir("sf0.001"))
    folders = [f"{tmp_path}/{name}" for name in ("drop", "out", "checkpoint")]
    for part, chosen in (("first", names[:2]), ("rest", names[2:])):
        drop(files.where(F.col("file_name").isin(chosen)), part, folders[0], 0)
        stream.start_feed_stream(spark, folders[0], raw, *folders[1:], keep_curated=True).awaitTermination()
    expected = feed.upsert_feed_into_curated(raw, files)
    assert rows_of(map(tuple, stream.current_curated(spark, folders[1]).collect())) == rows_of(map(tuple, expected.collect()))
    expected = feed_file_checks(files, keep=("delivery_id", "received_at"))
    got = stream.landed_file_checks(spark, folders[1]).select(*expected.columns)
    assert rows_of(map(tuple, got.collect())) == rows_of(map(tuple, expected.collect()))


def test_waiting_files_are_applied_together(spark, deliveries, tmp_path):
    files, names = deliveries
    folders = [f"{tmp_path}/{name}" for name in ("drop", "out", "checkpoint")]
    for age, name in enumerate(reversed(names)):
        drop(files.where(F.col("file_name") == name), f"file-{age}", folders[0], age)
    raw = read_raw_sales(spark, data_dir("sf0.001"))
    stream.start_feed_stream(spark, folders[0], raw, *folders[1:]).awaitTermination()
    assert [f for f in os.listdir(stream.FeedOutputs(folders[1]).checks) if f.startswith("batch_id=")] == ["batch_id=0"]
    one_by_one = [folders[0], f"{tmp_path}/out-1", f"{tmp_path}/checkpoint-1"]
    stream.start_feed_stream(spark, one_by_one[0], raw, *one_by_one[1:], bytes_per_batch=1).awaitTermination()
    assert len([f for f in os.listdir(stream.FeedOutputs(one_by_one[1]).checks) if f.startswith("batch_id=")]) == len(names)
    for read in (stream.landed_records, stream.landed_file_checks):
        together, apart = (read(spark, out).collect() for out in (folders[1], one_by_one[1]))
        assert rows_of(map(tuple, together)) == rows_of(map(tuple, apart))


def corrections(spark, raw):
    """Made-up files that correct the same sales again and again, in the order in which they land."""
    ids = [r[0] for r in raw.where("Property_ID IS NOT NULL").select("Property_ID").distinct().orderBy("Property_ID").limit(2).collect()]
    header = ",".join(raw.columns)

    def content(*sales):
        lines = [f"{i},{area},P,B,1500,3BHK,{price},Primary,NRI,{date},5,6,Launch,Online,yes,7,30,ok" for i, area, price, date in sales]
        return "\n".join([header, *lines, ""])

    files = [
        ("f2", 2, content((ids[0], "Hebbal", "2 Cr", "2024-03-31"), ("new", "Hebbal", "3 Cr", "2024-03-31"))),
        ("f1", 1, content((ids[0], "Late", "8 Cr", "2024-03-31"), (ids[1], "Late", "9 Cr", "2024-06-30"))),
        ("f3", 3, content((ids[0], "Yelahanka", "", "2024-06-30"), ("new", "Hebbal", "4 Cr", "2024-06-30"), ("new", "Hebbal", "5 Cr", "2024-06-30"))),
        ("f4", 4, content((ids[0], "Hebbal", "6 Cr", "2024-09-30"), (ids[1], "Hebbal", "7 Cr", "2024-06-30"))),
    ]
    rows = [(name, day, datetime.datetime(2024, 10, day), len(text), text) for name, day, text in files]
    return spark.createDataFrame(rows, stream.FEED_FILE_SCHEMA), [name for name, *_ in files]


def test_waiting_files_leave_a_curated_table_after_each(spark, tmp_path):
    raw = read_raw_sales(spark, data_dir("sf0.001"))
    files, names = corrections(spark, raw)
    folders = [f"{tmp_path}/{name}" for name in ("drop", "out", "checkpoint")]
    for part, chosen in (("first", names[:1]), ("rest", names[1:])):
        drop(files.where(F.col("file_name").isin(chosen)), part, folders[0], 0)
        stream.start_feed_stream(spark, folders[0], raw, *folders[1:], keep_curated=True).awaitTermination()
    for count, name in enumerate(names, 1):
        expected = feed.upsert_feed_into_curated(raw, files.where(F.col("file_name").isin(names[:count])))
        got = stream.current_curated(spark, folders[1], after=name)
        assert rows_of(map(tuple, got.collect())) == rows_of(map(tuple, expected.collect())), name
    with pytest.raises(ValueError, match="has not landed"):
        stream.current_curated(spark, folders[1], after="none")


def test_waiting_files_leave_counts_after_each(spark, tmp_path):
    raw = read_raw_sales(spark, data_dir("sf0.001"))
    files, names = corrections(spark, raw)
    folders = [f"{tmp_path}/{name}" for name in ("drop", "out", "checkpoint")]
    for part, chosen in (("first", names[:1]), ("rest", names[1:])):
        drop(files.where(F.col("file_name").isin(chosen)), part, folders[0], 0)
        stream.start_feed_stream(spark, folders[0], raw, *folders[1:], keep_counts=True).awaitTermination()
    for count, name in enumerate(names, 1):
        merged = feed.merged_raw_rows(raw, files.where(F.col("file_name").isin(names[:count])))
        expected = reports.quarterly_market_bookings(curate_standardized(merged))
        got = stream.current_counts(spark, folders[1], after=name).select(*expected.columns)
        assert rows_of(map(tuple, got.collect())) == rows_of(map(tuple, expected.collect())), name
