"""The one-command job and reading raw CSV exports."""

import csv

from saleslens.__main__ import main
from saleslens.plans import curation
from saleslens.sources import catalog, clustered, csv_files
from saleslens.sources.schema import RAW_NAMES
from saleslens.sources.tables import read_raw_sales
from tests.conftest import data_dir
from tests.test_sinks_and_plans import same


def write_csv(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f).writerows([header, *rows])


def test_columns_bind_by_the_header_of_each_file(spark, tmp_path):
    # Made-up sales; the second file has its columns in reverse order.
    sale = {name: None for name in RAW_NAMES} | {"Property_ID": "P01-0000001", "Micro_Market": "Fort"}
    write_csv(tmp_path / "a.csv", RAW_NAMES, [[sale[n] for n in RAW_NAMES]])
    write_csv(tmp_path / "b.csv", RAW_NAMES[::-1], [[sale[n] for n in RAW_NAMES[::-1]]])
    for multi_line in (True, False):
        got = csv_files.read_raw_csv(spark, str(tmp_path), multi_line)
        assert [(r.Property_ID, r.Micro_Market) for r in got.collect()] == [("P01-0000001", "Fort")] * 2


def test_command_stores_and_checks_the_curated_table(spark, tmp_path, capfd):
    raw = read_raw_sales(spark, data_dir("sf0.001"))
    write_csv(tmp_path / "raw.csv", raw.columns, [list(r) for r in raw.collect()])
    backup, layout, table = str(tmp_path / "backup"), str(tmp_path / "clustered"), "command_test_sales"
    main(["--input", str(tmp_path / "raw.csv"), "--csv-out", backup, "--clustered-out", layout, "--table", table])
    expected = curation.curate_sales(raw)
    assert same(catalog.read_table(spark, table), expected)
    assert same(clustered.read_clustered(spark, layout), expected)
    assert same(csv_files.read_curated_csv(spark, backup), csv_files.as_text_table(expected))
    dated = catalog.read_table(spark, table, query="Year = 2024", columns=["Builder", "Ticket_Price_Cr * 100 AS lakhs"])
    assert dated.columns == ["Builder", "lakhs"] and dated.count() == expected.where("Year = 2024").count()
    assert "market_conversion" in capfd.readouterr().out
    spark.sql(f"DROP TABLE {table}")
