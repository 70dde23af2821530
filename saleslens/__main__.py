"""Command line: run the whole batch job from a raw CSV export."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from saleslens.plans import curation, quality
from saleslens.session import local_session
from saleslens.sources import catalog, clustered, csv_files


def print_all(df: DataFrame) -> None:
    """Print every row of a report; reports grow with builders and localities, not with sales."""
    df.show(max(df.count(), 1), truncate=False)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="saleslens", description="Curate, store and check the sales table.")
    parser.add_argument("--input", required=True, help="raw sale export (CSV file or folder)")
    parser.add_argument("--single-line", action="store_true", help="no value holds a line break, which saves a shuffle")
    parser.add_argument("--csv-out", required=True, help="folder for the curated CSV backup")
    parser.add_argument("--clustered-out", required=True, help="folder for the clustered Parquet layout")
    parser.add_argument("--table", default="curated_sales", help="catalog table to replace")
    parser.add_argument("--jdbc-url", help="database that also gets the table, such as jdbc:postgresql://host/db")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    if args.master.startswith("local"):
        spark = local_session()
    else:
        spark = SparkSession.builder.master(args.master).appName("saleslens").getOrCreate()
    raw = csv_files.read_raw_csv(spark, args.input, multi_line=not args.single_line)
    catalog.load_table(curation.curate_sales(raw), args.table, mode="replace")
    # Everything else starts from the loaded table, so the export is parsed and curated once.
    loaded = catalog.read_table(spark, args.table)
    csv_files.write_curated_csv(loaded, args.csv_out)
    clustered.write_clustered(loaded, args.clustered_out)
    if args.jdbc_url:
        catalog.load_jdbc(loaded, args.jdbc_url, args.table)
    for report in (quality.post_load_checks, quality.dataset_summary, quality.null_profile):
        print_all(report(loaded))


if __name__ == "__main__":
    main()
