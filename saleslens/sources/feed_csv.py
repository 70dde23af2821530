"""The CSV sale feed: delivered files, each stored whole as one row, parsed inside the JVM.

A file's text is split into records and fields with Java regular expressions
(``regexp_extract_all``), so parsing runs as ordinary column expressions on the executors that
hold the file rows; no Python runs per record. The grammar is RFC 4180 with the usual leniency:

* a leading byte-order mark is ignored; records end with LF or CRLF; blank lines are skipped;
* a field is either double-quoted (holding commas, line breaks and doubled quotes, which stand
  for one quote) or runs to the next comma or line end, keeping any quote inside it as is;
* a quoted field left open at the end of the file runs to the end of the file;
* the first record is the header, and columns are bound by header name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from saleslens.functions.numeric import plain_number
from saleslens.functions.text import null_if_token
from saleslens.sources.schema import RAW_NAMES, RAW_SCHEMA

# One field: quoted (doubled quotes inside, anything up to the next delimiter after the closing
# quote, or open to the end of the text), or unquoted. Possessive quantifiers keep the regex
# engine from backtracking or recursing over long notes.
_FIELD = r'"(?:[^"]++|"")*+(?:"[^,\r\n]*+|\z)|[^,\r\n]*+'
# Each record is preceded by a line break (one is prepended to the file), so every match
# consumes at least that break and blank lines come out as empty records.
_RECORD = rf"\r?\n((?:{_FIELD})(?:,(?:{_FIELD}))*+)"
# Each field is preceded by a comma (one is prepended to the record).
_FIELD_AFTER_COMMA = rf",({_FIELD})"
_QUOTED_BODY = r'^"((?:[^"]++|"")*+)'
_AFTER_CLOSING_QUOTE = r'^"(?:[^"]++|"")*+"(.*)$'
_BYTE_ORDER_MARK = "﻿"


def split_records(content: Column) -> Column:
    """The file's records as an array of raw record texts, blank lines dropped."""
    text = F.concat(F.lit("\n"), F.regexp_replace(content, F.lit("^" + _BYTE_ORDER_MARK), F.lit("")))
    records = F.regexp_extract_all(text, F.lit(_RECORD), 1)
    return F.filter(records, lambda r: r != F.lit(""))


def unquote(field: Column) -> Column:
    """A field's value: quotes removed and doubled quotes halved for a quoted field."""
    body = F.replace(F.regexp_extract(field, _QUOTED_BODY, 1), F.lit('""'), F.lit('"'))
    tail = F.regexp_extract(field, _AFTER_CLOSING_QUOTE, 1)
    return F.when(field.startswith('"'), F.concat(body, tail)).otherwise(field)


def split_fields(record: Column) -> Column:
    """A record's field values, in order."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA), 1)
    return F.transform(fields, unquote)


def field_by_name(header: Column, fields: Column, name: str) -> Column:
    """The field under header ``name`` (first such column), null when absent or cut short."""
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))


def _typed(value: Column, data_type) -> Column:
    value = null_if_token(value)
    if isinstance(data_type, DoubleType):
        return plain_number(F.trim(value))
    if isinstance(data_type, IntegerType):
        return value.try_cast(data_type)
    return value


def parsed_files(files: DataFrame) -> DataFrame:
    """Per delivered file: its header names and the texts of its data records; an empty file has
    neither."""
    records = split_records(F.col("content"))
    first = F.try_element_at(records, F.lit(1))
    return files.select(
        "*",
        F.coalesce(F.when(first.isNotNull(), split_fields(first)), F.array().cast("array<string>")).alias("_header"),
        F.slice(records, 2, F.greatest(F.size(records) - F.lit(1), F.lit(0))).alias("_records"),
    )


def read_feed_records(files: DataFrame, keep: tuple[str, ...] = ("file_name", "received_at")) -> DataFrame:
    """One row per data record: the ``keep`` columns of its file, ``record_no`` (1 for the first
    record after the header) and the 18 raw columns bound by header name.

    Null tokens become null; sizes and scores are doubles and minutes an int, null when the
    field is not such a number; other fields are kept exactly.
    """
    per_file = parsed_files(files)
    exploded = per_file.select(
        *keep, "_header", F.posexplode(F.col("_records")).alias("_pos", "_record")
    ).withColumn("_fields", split_fields(F.col("_record")))
    cols = [
        _typed(field_by_name(F.col("_header"), F.col("_fields"), f.name), f.dataType).alias(f.name)
        for f in RAW_SCHEMA.fields
    ]
    return exploded.select(*keep, (F.col("_pos") + F.lit(1)).cast("long").alias("record_no"), *cols)


def feed_file_checks(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per delivered file: records, raw columns missing from the header, extra header names,
    records with fewer fields than the header, and the earlier byte-identical copy it repeats.
    ``keep`` names further columns of ``files`` to return.
    """
    per_file = parsed_files(files)
    raw_names = F.array(*[F.lit(n) for n in RAW_NAMES])
    header = F.col("_header")
    checked = per_file.select(
        "file_name",
        *keep,
        content_digest(F.col("content")).alias("_content"),
        F.size("_records").cast("long").alias("records"),
        F.filter(raw_names, lambda n: ~F.array_contains(header, n)).alias("missing_columns"),
        F.filter(header, lambda h: ~F.array_contains(raw_names, h)).alias("extra_columns"),
        F.size(F.filter(F.col("_records"), lambda r: F.size(split_fields(r)) < F.size(header)))
        .cast("long")
        .alias("short_records"),
    )
    firsts = first_copies(files)
    return (
        checked.join(firsts, F.col("_content") == F.col("_digest"), "left")
        .select(
            "file_name",
            *keep,
            "records",
            "missing_columns",
            "extra_columns",
            "short_records",
            F.when(F.col("_first_file") != F.col("file_name"), F.col("_first_file")).alias("duplicate_of"),
        )
    )


def content_digest(content: Column) -> Column:
    """SHA-256 of the file text with its length: equal digests mean byte-identical files."""
    return F.concat_ws(":", F.sha2(content, 256), F.octet_length(content).cast("string"))


def first_copies(files: DataFrame) -> DataFrame:
    """For each distinct file content, the file that delivered it first (by arrival, then name).

    A partial aggregate per digest, so many copies of one file never meet in one task.
    """
    return (
        files.withColumn("_digest", content_digest(F.col("content")))
        .groupBy("_digest")
        .agg(F.min_by("file_name", F.struct("received_at", "file_name")).alias("_first_file"))
    )


def drop_redeliveries(files: DataFrame) -> DataFrame:
    """Files minus byte-identical re-deliveries: only the first copy of each content stays."""
    firsts = first_copies(files).select("_first_file")
    return files.join(firsts, files["file_name"] == firsts["_first_file"], "left_semi")

