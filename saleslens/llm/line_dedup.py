"""Removing lines that many documents share, against levelled sorted runs of line fingerprints.

The seen lines live in *runs*: Parquet folders of (fingerprint, number of documents), sorted by
fingerprint, with the lines already known to be frequent in a part of their own. A new batch of
documents is anti-joined with those parts, so a frequent line is never counted again, and the
lines that are left become one run at level 0. When a level holds ``fanout`` runs they are merged
into one run of the next level, so a store of N batches has O(log N) runs and every fingerprint is
rewritten O(log N) times.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.llm.storage import stored
from saleslens.session import shared_output_dir
from saleslens.sources.tables import read_table

SPACE = " \t\n\u000b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FINGERPRINT = "struct<a:bigint,b:bigint>"


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_fingerprint(line: Column, min_chars: int) -> Column:
    """The 128-bit fingerprint of a line, null if the line is too short to count.

    Lines are compared without surrounding white space and without regard to ASCII case.
    """
    key = F.btrim(F.translate(line, UPPER, UPPER.lower()), F.lit(SPACE))
    halves = F.struct(F.xxhash64(F.lit(1), key).alias("a"), F.xxhash64(F.lit(2), key).alias("b"))
    return F.when(F.char_length(key) >= min_chars, halves)


@dataclass
class LineRuns:
    """A store of seen lines: sorted runs by level.

    A line is frequent once ``min_docs`` documents hold it. ``runs`` lists (level, path) of the live
    runs; pass both to a later session's ``LineRuns`` to go on with the same store. Merged runs are
    left in place for readers that still use them.
    """

    spark: SparkSession
    folder: str
    fanout: int = 4
    runs: list[tuple[int, str]] = field(default_factory=list)
    min_docs: int = 10

    def _write(self, totals: DataFrame, level: int) -> None:
        path = f"{self.folder}/level={level}/run-{uuid.uuid4().hex}"
        parted = totals.withColumn("frequent", F.col("docs") >= self.min_docs)
        parted.sortWithinPartitions("frequent", "line").write.partitionBy("frequent").parquet(path)
        self.runs.append((level, path))

    def _read(self, runs: list[tuple[int, str]]) -> DataFrame:
        schema = f"line {FINGERPRINT}, docs bigint, frequent boolean"
        parts = [self.spark.read.schema(schema).parquet(path) for _, path in runs]
        return reduce(DataFrame.union, parts or [self.spark.createDataFrame([], schema)])

    def _totals(self, runs: list[tuple[int, str]]) -> DataFrame:
        return self._read(runs).groupBy("line").agg(F.sum("docs").alias("docs"))

    def add(self, prints: DataFrame) -> None:
        """Add a batch (a column ``lines`` of fingerprints per document) as a run, then compact.

        The count of a line stops when it is known to be frequent; until then it is exact.
        """
        # Sorted to find repeats within a document: array_distinct compares all pairs of structs.
        ordered = prints.select(F.sort_array("lines").alias("lines"))
        firsts = F.filter("lines", lambda line, i: ~line.eqNullSafe(F.get(F.col("lines"), i - 1)))
        seen = ordered.select(F.explode(firsts).alias("line")).where("line IS NOT NULL")
        # Counted first, so that a line of many documents is one row in the join.
        counts = seen.groupBy("line").agg(F.count(F.lit(1)).alias("docs"))
        self._write(counts.join(self._read(self.runs).where("frequent"), "line", "left_anti"), 0)
        level = 0
        while len(full := [run for run in self.runs if run[0] == level]) >= self.fanout:
            self._write(self._totals(full), level + 1)
            self.runs = [run for run in self.runs if run not in full]
            level += 1

    def frequent(self) -> DataFrame:
        """Fingerprints of lines found in at least ``min_docs`` documents over all runs."""
        return self._totals(self.runs).where(F.col("docs") >= self.min_docs).select("line")


def drop_repeated_lines(docs: DataFrame, runs: LineRuns, min_chars: int = 1, batches: int = 4) -> DataFrame:
    """Drop every line that occurs in at least ``runs.min_docs`` documents, from all of ``docs``.

    Takes a frame with ``text``, adds its documents to ``runs`` in ``batches`` and returns all
    input columns, with ``text`` holding the kept lines joined by newlines, plus ``line_stats``
    (``n_lines`` before dropping and ``n_dropped``). Lines already in ``runs`` count too.

    A null or empty text is one empty line, and empty lines are never dropped while ``min_chars``
    is at least 1. Each row is a document of its own, repeated rows included. An empty table
    returns no rows. An existing ``line_stats`` is replaced; all other columns pass through.
    """
    docs = docs.drop("line_stats")
    row = F.xxhash64("text")
    prints = stored(
        docs.select(
            row.alias("key"),
            F.transform(text_lines(F.col("text")), lambda line: line_fingerprint(line, min_chars)).alias("lines"),
        ),
        "line-prints",
    )
    for batch in range(batches):
        runs.add(prints.where(F.pmod("key", F.lit(batches)) == batch))
    # Written first, so that Spark knows their size: it sends them to all tasks while they are few,
    # and otherwise splits the documents that share a very common line.
    frequent = stored(runs.frequent(), "frequent-lines")
    hits = (
        prints.select("key", F.posexplode("lines").alias("place", "line"))
        .where("line IS NOT NULL")
        .join(frequent, "line", "left_semi")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("place")).alias("dropped"))
    )
    joined = docs.select(F.struct("*").alias("doc"), row.alias("key")).join(hits, "key", "left")
    split = joined.select("doc", "dropped", text_lines(F.col("doc.text")).alias("lines"))
    # What stays are the stretches between dropped lines, so the work is linear in the text.
    ends = F.concat(F.array(F.lit(-1)), "dropped", F.array(F.size("lines")))
    split = split.select("*", F.size("lines").cast("bigint").alias("n_lines"), ends.alias("ends"))

    def stretch(end: Column, i: Column) -> Column:
        length = F.get(F.col("ends"), i + 1) - end - 1
        return F.slice("lines", end + 2, F.coalesce(length, F.lit(0)))

    kept = F.array_join(F.flatten(F.transform("ends", stretch)), "\n")
    text = F.when(F.col("dropped").isNull(), F.coalesce("doc.text", F.lit(""))).otherwise(kept)
    fields = [text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]
    n_dropped = F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("bigint")
    stats = F.struct("n_lines", n_dropped.alias("n_dropped"))
    return split.select(*fields, stats.alias("line_stats"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines before dropping, lines dropped, and the digest of the kept text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    runs = LineRuns(spark, shared_output_dir(spark, "line-runs"))
    cleaned = drop_repeated_lines(docs, runs)
    return cleaned.select("doc_id", "line_stats.*", F.sha2("text", 256).alias("kept_sha256"))
