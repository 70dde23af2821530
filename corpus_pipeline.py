"""From raw documents to a training mix: filter, clean, deduplicate, decontaminate and mix.

Each stage takes the documents that the one before has kept and returns the same columns. The last
adds how many words of each document the mix takes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.llm.decontamination import decontaminate
from saleslens.llm.line_dedup import LineRuns, drop_repeated_lines
from saleslens.llm.mixing import mix_sources
from saleslens.llm.ngram_join import link_documents
from saleslens.llm.quality import keep_good_documents
from saleslens.llm.storage import stored
from saleslens.session import shared_output_dir
from saleslens.sources.tables import read_table


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects. Null texts are judged as empty ones."""
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share; ``n_chars`` follows the text. All rows stay."""
    others = F.struct(F.lit(0), *[c for c in docs.columns if c != "text"])
    rows = docs.select("text", others.alias("doc"))
    cleaned = drop_repeated_lines(rows, LineRuns(spark, shared_output_dir(spark, "line-runs")))
    shorter = F.when(F.col("line_stats.n_dropped") > 0, F.char_length("text").cast("long")).otherwise(F.col("doc.n_chars"))
    changed = {"text": F.col("text"), "n_chars": shorter.alias("n_chars")}
    return cleaned.select(*[changed.get(c, F.col("doc")[c].alias(c)) for c in docs.columns])


def numbered_rows(docs: DataFrame, purpose: str) -> DataFrame:
    """The rows as ``doc``, each with a ``key`` of its own, whether its doc_id is unique or not."""
    row = F.monotonically_increasing_id().alias("key")
    # Row numbers hold only once they are written.
    return stored(docs.select(F.struct("*").alias("doc"), row), purpose)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word n-grams.

    Every row is a document of its own, also if its doc_id is null or repeated. Texts without words
    are no copies of each other.
    """
    numbered = numbered_rows(docs, "near-duplicate-rows")
    linked = link_documents(numbered.select(F.col("key").alias("doc_id"), "doc.text"))
    extra = linked.where("doc_id != component").select(F.col("doc_id").alias("key"))
    return numbered.join(extra, "key", "left_anti").select("doc.*")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark. Texts without words hold none."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents in the mix, with their ``size`` in words and how many are ``taken``.

    Every row is a document of its own, also if its doc_id is null or repeated. Columns that are
    named like the new ones are replaced.
    """
    numbered = numbered_rows(docs.drop("size", "taken"), "mix-rows")
    mix = mix_sources(numbered.select("doc.doc_id", "doc.text", "doc.source", "key"), key="key")
    return numbered.join(mix.where("taken > 0").select("key", "size", "taken"), "key").select("doc.*", "size", "taken")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_filter", quality_filter),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Each result is written and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
