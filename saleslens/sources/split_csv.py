"""Reading large CSV files in parallel although quoted values may hold line breaks.

Spark can split a text file over tasks by lines, but whether a line begins a record depends on all
quotes before it. A record that spans lines begins and ends with a line that has an odd number of
quotes, and the lines between have an even number. So it is enough to count the odd lines per
piece of the file, add these counts up over the pieces, and go on counting within each piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FIELD_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "multiLine": "true",
    "maxCharsPerColumn": "-1",
}


# A piece is at most this many lines of a block, so no task gets a large share of a file. It is a
# power of two, so that it divides the first line number of every task.
PIECE_LINES = 1 << 16
# A byte-order mark before the header, and the rest of a CRLF after it.
FILE_EDGES = "^\ufeff|\r$"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files with their place: file, block and a number that grows within the block."""
    text = spark.read.option("lineSep", "\n").text(path)
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))
    return text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        "value",
        (quotes % 2).alias("odd"),
    )


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a CSV file or folder as text, each with the header line of its file.

    Quotes within a value must be doubled and the value quoted. Line ends may be LF or CRLF, and a
    byte-order mark is dropped. Empty lines between records are skipped. A missing path is an error.
    """
    lines = _lines(spark, path).withColumn("piece", F.floor(F.col("line") / PIECE_LINES))
    pieces = lines.groupBy("file", "block", "piece").agg(F.sum("odd").alias("odd"), F.min_by("value", "line").alias("first"))
    earlier = Window.partitionBy("file").orderBy("block", "piece")
    header = F.first("first").over(earlier)
    before = F.coalesce(F.sum("odd").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pieces = pieces.select(
        F.col("file").alias("of_file"),
        F.col("block").alias("of_block"),
        F.col("piece").alias("of_piece"),
        F.regexp_replace(header, FILE_EDGES, "").alias("header"),
        before.alias("before"),
        (F.row_number().over(earlier) == 1).alias("leads"),
    )
    within = Window.partitionBy("file", "block", "piece").orderBy("line")
    so_far = F.coalesce(F.sum("odd").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = lines.withColumns({"so_far": so_far, "place": F.row_number().over(within)})
    same_piece = [F.col(c) == F.col(f"of_{c}") for c in ("file", "block", "piece")]
    placed = counted.join(pieces, same_piece).where("NOT (leads AND place = 1)").withColumn("n", F.col("before") + F.col("so_far"))
    inside = (F.col("n") % 2 == 1) | (F.col("odd") == 1)
    # Only records of several lines are brought together.
    parts = placed.where(inside).groupBy("file", "header", F.floor(F.col("n") / 2)).agg(
        F.sort_array(F.collect_list(F.struct("block", "line", "value"))).alias("parts")
    )
    joined = parts.select("header", F.array_join(F.transform("parts", lambda part: part["value"]), "\n").alias("value"))
    records = placed.where(~inside).select("header", "value").unionByName(joined)
    return records.select("header", F.regexp_replace("value", "\r$", "").alias("record")).where("record != ''")


def header_names(header: str) -> list[str]:
    return [name[1:-1].replace('""', '"') if name[:1] == '"' else name for name in header.split(",")]


def read_split_csv(spark: SparkSession, path: str) -> list[DataFrame]:
    """The records of a CSV file or folder as text columns: one frame per distinct header.

    Null is an empty field. Column names may not hold commas.
    """
    records = csv_records(spark, path)
    headers = [r[0] for r in _headers(spark, path).collect()]
    frames = []
    for header in headers:
        names = header_names(header)
        schema = ", ".join(f"c{i} string" for i in range(len(names)))
        fields = F.from_csv("record", schema, FIELD_OPTIONS).alias("fields")
        mine = records.where(F.col("header") == header).select(fields)
        frames.append(mine.select(*[F.col(f"fields.c{i}").alias(name) for i, name in enumerate(names)]))
    return frames


def _headers(spark: SparkSession, path: str) -> DataFrame:
    """The distinct header lines, read from the start of every file in one job."""
    starts = _lines(spark, path).where("block = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
    return starts.select(F.regexp_replace("header", FILE_EDGES, "")).distinct()
