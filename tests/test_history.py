"""Sale versions and restated revenue against plain Python, and the laws that tie them to the merge."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from saleslens.plans import feed, history, reports, run
from saleslens.sources.feed_csv import read_feed_records
from saleslens.sources.schema import RAW_NAMES
from saleslens.sources.tables import read_feed_files, read_raw_sales


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_versions_equal_a_plain_replay(spark, request, folder):
    tables = request.getfixturevalue(folder)
    raw, files = read_raw_sales(spark, tables), read_feed_files(spark, tables)
    records = read_feed_records(feed.mergeable_files(files)).collect()
    versions = defaultdict(list)
    for r in sorted(records, key=lambda r: (r.received_at, r.file_name, r.record_no)):
        values = tuple(r[c] for c in RAW_NAMES)
        if r.Property_ID is not None and (not versions[r.Property_ID] or versions[r.Property_ID][-1][0] != values):
            versions[r.Property_ID].append((values, r.received_at, r.file_name))
    expected = Counter()
    for fed in versions.values():
        ends = [at for _, at, _ in fed[1:]] + [None]
        for n, ((values, at, name), end) in enumerate(zip(fed, ends, strict=True), 1):
            expected[(*values, n, at, end, name)] += 1
    got = history.sale_version_history(raw, files)
    assert Counter(map(tuple, got.where("version > 0").collect())) == expected
    assert got.where("version = 0").count() == raw.count()
    current = got.where("valid_to IS NULL").select(*RAW_NAMES)
    merged = feed.merged_raw_rows(raw, files)
    assert current.exceptAll(merged).count() == 0 and merged.exceptAll(current).count() == 0


def test_restated_revenue_matches_reports_before_and_after(spark, sf001):
    got = {(r.Builder, r.Quarter_Label): r for r in run.restated_revenue(spark, sf001).collect()}
    after = feed.upsert_feed_into_curated(read_raw_sales(spark, sf001), read_feed_files(spark, sf001))
    for sales, when in ((run.curated(spark, sf001), "Before"), (after, "After")):
        units = {(r.Builder, r.Quarter_Label): r["count"] for r in sales.groupBy("Builder", "Quarter_Label").count().collect()}
        assert units == {k: r[f"Units_{when}"] for k, r in got.items() if r[f"Units_{when}"]}
        for r in reports.builder_quarter_revenue(sales).collect():
            assert got[r[0], r[1]][f"Revenue_{when}_Cr"] == r[2]
    for r in got.values():
        change = (r.Revenue_After_Cr or 0) - (r.Revenue_Before_Cr or 0)
        assert r.Revenue_Change_Cr == pytest.approx(change, abs=1e-6)


def test_without_feed_nothing_is_restated(spark, odd):
    raw, none = read_raw_sales(spark, odd), read_feed_files(spark, odd).where(F.lit(False))
    assert history.restated_revenue(raw, none).where("Units_Before != Units_After OR Revenue_Change_Cr != 0").count() == 0
