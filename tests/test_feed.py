"""The CSV feed parser against Python's csv module, and the merge against a brute-force merge."""

import csv
import datetime
import io

from saleslens.plans import feed, reports
from saleslens.sources.feed_csv import drop_redeliveries, feed_file_checks, read_feed_records
from saleslens.sources.schema import RAW_NAMES
from saleslens.sources.tables import read_feed_files, read_raw_sales

TOKENS = {"", "NA", "N/A", "n/a", "NULL", "null", "None", "nan", "NaN", "-nan", "-NaN", "#N/A", "#NA", "<NA>"}
NUMERIC = {"Unit_Size_Sqft", "Connectivity_Score", "Amenity_Score", "Locality_Infra_Score", "Avg_Traffic_Time_Min"}


def brute_records(file_rows):
    out = {}
    for name, content in file_rows:
        body = content[1:] if content.startswith("﻿") else content
        recs = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
        header = recs[0]
        for i, rec in enumerate(recs[1:], start=1):
            row = {}
            for n in RAW_NAMES:
                v = rec[header.index(n)] if n in header and header.index(n) < len(rec) else None
                row[n] = None if v in TOKENS else v
            out[(name, i)] = row
    return out


def same_value(got, text, column):
    if column not in NUMERIC:
        return got == text
    if text is None:
        return got is None
    try:
        return got == (int(text) if column == "Avg_Traffic_Time_Min" else float(text))
    except ValueError:
        return got is None


def check_parser(spark, files):
    got = {(r.file_name, r.record_no): r for r in read_feed_records(files).collect()}
    expected = brute_records([(r.file_name, r.content) for r in files.collect()])
    assert set(got) == set(expected)
    for key, row in expected.items():
        for n in RAW_NAMES:
            assert same_value(got[key][n], row[n], n), (key, n, got[key][n], row[n])


def test_parser_matches_csv_module_on_feed_files(spark, sf001):
    check_parser(spark, read_feed_files(spark, sf001))


def test_parser_on_made_up_tricky_files(spark):
    # Made-up files for the test: reordered and extra headers, BOM, CRLF, quoted commas, quotes
    # and line breaks, null tokens, a blank line and a last record cut short.
    header = ["Buyer_Comments", "Source_System"] + [n for n in RAW_NAMES if n != "Buyer_Comments"]
    rows = [
        ['He said ""wow"", twice', "crm"] + ["P00-1", " Fort ", "A, B", "L&T", "2500.5", "3 bhk", "₹9.82 Cr", "Primary", "HNI",
                                            "2024-06-30", "5", "NaN", "Launch", "Direct", "yes", "1", "45"],
        ["line one\r\nline two", "crm"] + ["P00-2", "", "x", "NA", "abc", "4BHK", "POA", "Resale", "NRI",
                                           "30/06/2024", "", "7.5", "#N/A", "Online", " Yes", "2", "12.5"],
    ]

    def quoted(v):
        return '"' + v.replace('"', '""') + '"' if any(ch in v for ch in ',"\r\n') else v

    def render(fields):
        return ",".join(quoted(v) if '""' not in v else '"' + v + '"' for v in fields)

    text = "﻿" + ",".join(header) + "\r\n" + "\r\n".join(render(r) for r in rows) + "\r\n\r\nP00-3,only,three"
    files = spark.createDataFrame(
        [("drop/a.csv", datetime.datetime(2024, 1, 1), 1, text)], "file_name string, received_at timestamp, delivery_id long, content string"
    )
    check_parser(spark, files)
    parsed = {r.record_no: r for r in read_feed_records(files).collect()}
    assert parsed[1].Buyer_Comments == 'He said "wow", twice' and parsed[1].Micro_Market == " Fort "
    assert parsed[2].Buyer_Comments == "line one\r\nline two" and parsed[2].Avg_Traffic_Time_Min is None
    checks = feed_file_checks(files).collect()[0]
    assert checks.records == 3 and checks.extra_columns == ["Source_System"] and checks.short_records == 1


def test_redeliveries_are_flagged_once(spark, sf001):
    files = read_feed_files(spark, sf001)
    checks = feed_file_checks(files).collect()
    firsts = {r.file_name for r in drop_redeliveries(files).collect()}
    for r in checks:
        assert (r.duplicate_of is None) == (r.file_name in firsts)


def test_merge_matches_brute_force(spark, sf001):
    from saleslens.plans.curation import standardize_raw

    files = read_feed_files(spark, sf001)
    kept = drop_redeliveries(files).collect()
    latest = {}
    for r in sorted(kept, key=lambda r: (r.received_at, r.file_name)):
        for (name, no), row in sorted(brute_records([(r.file_name, r.content)]).items(), key=lambda kv: kv[0][1]):
            if row["Property_ID"] is not None:
                latest[row["Property_ID"]] = row
    raw = [r.asDict() for r in standardize_raw(read_raw_sales(spark, sf001)).collect()]
    expected_ids = [r["Property_ID"] for r in raw if r["Property_ID"] is None or r["Property_ID"] not in latest]
    expected_ids += list(latest)
    merged = feed.merged_raw_rows(read_raw_sales(spark, sf001), files)
    got_ids = [r.Property_ID for r in merged.select("Property_ID").collect()]
    assert sorted(got_ids, key=str) == sorted(expected_ids, key=str)
    by_id = {r.Property_ID: r for r in merged.where("Property_ID IS NOT NULL").collect()}
    for pid, row in list(latest.items())[:200]:
        assert by_id[pid].Transaction_Type == row["Transaction_Type"]
        assert by_id[pid].Ticket_Price_Cr == row["Ticket_Price_Cr"]


def test_merge_is_idempotent(spark, sf001):
    raw, files = read_raw_sales(spark, sf001), read_feed_files(spark, sf001)
    once = reports.quarterly_market_bookings(feed.upsert_feed_into_curated(raw, files))
    twice = reports.quarterly_market_bookings(feed.upsert_feed_into_curated(raw, files.unionByName(files)))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_empty_files_and_numbers_with_a_suffix(spark):
    # Made-up deliveries: an empty file, and sizes typed with a letter behind them.
    header = ",".join(RAW_NAMES)
    rows = "\n".join(",".join(size if n == "Unit_Size_Sqft" else "1" for n in RAW_NAMES) for size in ("2500d", "7.5f", " 2500.5 "))
    at = datetime.datetime(2024, 1, 1)
    files = spark.createDataFrame(
        [("empty.csv", 1, at, 0, ""), ("typed.csv", 2, at, 9, f"{header}\n{rows}\n")],
        "file_name string, delivery_id long, received_at timestamp, byte_size long, content string",
    )
    checks = {r["file_name"]: r for r in feed_file_checks(files).collect()}
    assert checks["empty.csv"]["records"] == 0 and checks["empty.csv"]["missing_columns"] == list(RAW_NAMES)
    assert checks["typed.csv"]["records"] == 3 and not checks["typed.csv"]["missing_columns"]
    sizes = [r["Unit_Size_Sqft"] for r in read_feed_records(files).orderBy("record_no").collect()]
    assert sizes == [None, None, 2500.5]
