"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

The mix is a number of blocks of ``block_words`` words. Blocks go to sources by the highest
quotients target / (2k + 1), then within each source to its shards in the same way, so every
(source, shard) cell has an integer quota. Each cell lays its documents out in a seeded order and
takes its quota of blocks from the start, going round again when the quota exceeds the cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslens.llm.storage import stored
from saleslens.sources.tables import read_table

WORD = "[^\\x20\\x09-\\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, max_repeats: float) -> DataFrame:
    """Add ``target`` to one row per source with ``source`` and ``source_size``.

    Weights repeat over the sources in code point order, null last. Targets sum to ``share`` of
    all words. None exceeds ``max_repeats`` times its source; what is cut off is shared out
    again by weight among the rest. In order of cap / weight the capped sources come first, so
    running sums tell where the caps end.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weighed = sources.withColumn("place", F.row_number().over(ordered)).select(
        "*",
        F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") - 1) % len(weights)).alias("weight"),
        (F.col("source_size") * float(max_repeats)).alias("cap"),
    )
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0.0)
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), zero)) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), zero)
    )
    free = weighed.withColumn("level", level).withColumn("capped", F.col("level") * F.col("weight") >= F.col("cap"))
    # The level of the first source below its cap holds for all that follow it.
    first_free = F.min(F.when(~F.col("capped"), F.struct(F.col("cap") / F.col("weight"), "place", "level")))
    common = first_free.over(everything)["level"]
    target = F.when(F.col("capped"), F.col("cap")).otherwise(common * F.col("weight"))
    return free.withColumn("target", target).drop("place", "weight", "cap", "level", "capped")


def apportion(cells: DataFrame, votes: str, seats: str, order: list[Column], within: list[str]) -> DataFrame:
    """Add ``quota``: the integer share of ``seats`` that each row gets for its ``votes``.

    Sainte-Laguë over each group ``within``: seats go to the highest quotients votes / (2k + 1),
    ties to the row first in ``order``. Seats whose quotient surely wins are counted at once.
    Only the last few, at most about two per row, are ranked.
    """
    group = Window.partitionBy(*within)
    n, total, wanted = F.count(F.lit(1)).over(group), F.sum(votes).over(group), F.col(seats)
    share = F.try_divide(F.col(votes), total)
    sure = F.when(total > 0, F.greatest(F.floor(share * (wanted - n / 2 - 1) + 0.5), F.lit(0))).otherwise(0)
    most = F.when(total > 0, F.floor(share * (wanted + n / 2 + 1) + 0.5) + 1).otherwise(0)
    bounds = cells.withColumn("_sure", sure.cast("bigint")).withColumn("_most", most.cast("bigint"))
    bounds = bounds.withColumn("_left", wanted - F.sum("_sure").over(group))
    tries = F.when(F.col("_most") > F.col("_sure"), F.sequence(F.col("_sure"), F.col("_most") - 1))
    ranked = bounds.withColumn("_seat", F.explode_outer(tries)).withColumn(
        "_rank",
        F.row_number().over(
            Window.partitionBy(*within).orderBy((F.col(votes) / (2 * F.col("_seat") + 1)).desc_nulls_last(), *order, "_seat")
        ),
    )
    won = F.sum((F.col("_seat").isNotNull() & (F.col("_rank") <= F.col("_left"))).cast("bigint"))
    return ranked.groupBy(*cells.columns).agg((F.first("_sure") + won).alias("quota"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: int = 2,
    block_words: int = 16,
    docs_per_shard: int = 1000,
    seed: int = 17,
    key: str | None = None,
) -> DataFrame:
    """Choose how many words of every document a weighted mix of the sources takes.

    Takes ``doc_id``, ``text`` and ``source``; returns doc_id, source, size (words in the text),
    source_size, target (words wanted from the source) and taken (words taken, repeats counted,
    at most ``max_repeats`` times the size). A document on the edge of a quota is taken in part.
    The result depends only on the rows and the seed. The column named by ``key``, such as a row
    number, is returned as ``key``, to tell rows apart that have the same doc_id or none.

    Null or empty texts have size 0 and are taken 0 times. A null source is a source of its own.
    Repeated rows count each time. An empty table, or one without words, has targets of 0.
    """
    carried = ["key"] if key else []
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("bigint").alias("size"),
            F.xxhash64("text").alias("print"),
            *[F.col(key).alias(c) for c in carried],
        ),
        "mix-sizes",
    )
    spark = docs.sparkSession
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_docs"))
    targets = source_targets(sources, weights, share, max_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("bigint")
    sources = apportion(targets.withColumn("blocks", blocks), "target", "blocks", [F.col("source").asc_nulls_last()], [])
    # The plan has one row per source; the written copy is read by both joins below.
    plan = stored(
        sources.select(
            "source", "source_size", "target", "quota", F.ceil(F.col("source_docs") / docs_per_shard).alias("shards")
        ),
        "mix-sources",
    )
    same = sized["source"].eqNullSafe(plan["source"])
    # Documents without an id are dealt by their text; for the others the null changes no hash.
    nameless = F.when(F.col("doc_id").isNull(), F.col("print"))
    place = F.xxhash64(F.lit(seed), "doc_id", "size", nameless)
    dealt = sized.join(plan, same).select(
        "doc_id",
        sized["source"],
        "size",
        "source_size",
        "target",
        "quota",
        "print",
        *carried,
        place.alias("place"),
        F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", nameless), "shards").alias("shard"),
    )
    shards = dealt.groupBy("source", "shard", "quota").agg(F.sum("size").alias("shard_size"))
    shards = apportion(shards.withColumnRenamed("quota", "blocks"), "shard_size", "blocks", [F.col("shard")], ["source"])
    shards = stored(shards.select(F.col("source").alias("of"), F.col("shard").alias("part"), "shard_size", "quota"), "mix-shards")
    cell = Window.partitionBy("source", "shard").orderBy("place", "doc_id", "size", "print")
    start = F.coalesce(F.sum("size").over(cell.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    laid = dealt.drop("quota").withColumn("start", start)
    laid = laid.join(shards, laid["source"].eqNullSafe(shards["of"]) & (laid["shard"] == shards["part"]))
    words = F.col("quota") * block_words
    turns = [
        F.greatest(F.lit(0), F.least("size", words - turn * F.col("shard_size") - F.col("start")))
        for turn in range(max_repeats)
    ]
    taken = sum(turns[1:], turns[0]).cast("bigint")
    return laid.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), *carried)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the default mix takes of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source")
