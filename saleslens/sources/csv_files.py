"""The curated table as CSV: the job's text backup copy."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.functions.calendar import format_iso_date
from saleslens.sources.schema import CURATED_TEXT_SCHEMA, RAW_SCHEMA, conform
from saleslens.sources.split_csv import read_split_csv

# Writer and reader options that make a CSV round trip exact: values keep leading and trailing
# spaces, quotes are doubled, quoted fields may hold line breaks, a null is an empty field and
# an empty string is written as "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}
READ_OPTIONS = {**{k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"}, "multiLine": "true", "mode": "PERMISSIVE"}


def as_text_table(t: DataFrame) -> DataFrame:
    """The curated table with the sale date as 'YYYY-MM-DD' text."""
    return t.withColumn("Purchase_Quarter", format_iso_date(F.col("Purchase_Quarter")))


def write_curated_csv(t: DataFrame, path: str, rows_per_file: int = 250_000) -> None:
    """Write the curated table as CSV with a header and no index, replacing earlier output.

    The output is a folder of part files, written in parallel. Since one task reads a whole file
    back, none holds more than ``rows_per_file`` rows.
    """
    writer = as_text_table(t).write.mode("overwrite").options(**CSV_OPTIONS)
    writer.option("maxRecordsPerFile", rows_per_file).csv(path)


def read_curated_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a curated CSV copy back with the declared column types (the date stays text).

    ``multiLine`` lets quoted values hold line breaks; each file is then read by one task.
    """
    return spark.read.schema(CURATED_TEXT_SCHEMA).options(**READ_OPTIONS).csv(path)


def read_raw_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a raw sale export (a CSV file or folder), binding columns by each file's header.

    Every value is read as text and cast by name to the declared raw schema, so header order
    does not matter and a value that does not fit becomes null. A missing path is an error.
    Files are split over tasks, also if values hold line breaks. Where none does, leaving out
    ``multi_line`` saves a shuffle.
    """
    if multi_line:
        frames = read_split_csv(spark, path) or [spark.createDataFrame([], RAW_SCHEMA)]
        return reduce(DataFrame.unionByName, [conform(rows, RAW_SCHEMA) for rows in frames])
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", False)
    same_header = defaultdict(list)
    for file in reader.csv(path).inputFiles():
        same_header[tuple(reader.csv(file).columns)].append(file)
    return reduce(DataFrame.unionByName, [conform(reader.csv(files), RAW_SCHEMA) for files in same_header.values()])
