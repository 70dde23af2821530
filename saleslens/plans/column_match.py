"""Telling by its values which raw column a column of a feed file holds, whatever its header says.

Each raw column is known by two sketches of its values in the sales: how often each text occurs, and how
often each *shape* does, where letters and digits are all alike. A feed column is scored against each
raw column by how likely its values are there. The pairs of a file that lose least against a
column's best choice are taken first. A column that suits none stays without a proposal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslens.functions.text import null_if_token
from saleslens.session import store_table
from saleslens.sources.feed_csv import parsed_files, split_fields
from saleslens.sources.schema import RAW_NAMES, RAW_SCHEMA, conform

# A text that is new for a column but has a usual shape counts this much of the shape's share.
NEW_TEXT = 0.01
NOTHING_ALIKE = 1e-7
# How far, on average over its values, a column may fall short of what the raw column's own values score.
TOLERANCE = 2.5


def _looks(value: Column) -> list[Column]:
    """The text of a value without regard to case, outer spaces and a closing ".0", and its shape."""
    text = F.regexp_replace(F.lower(F.trim(value)), r"\.0$", "")
    letters = F.regexp_replace(F.regexp_replace(text, r"[\p{L}\p{M}]+", "a"), "[0-9]", "9")
    shape = F.when(F.char_length(text) > 40, "long").otherwise(letters)
    return [F.when(F.char_length(text) <= 40, text).alias("text"), shape.alias("shape")]


def _raw_values(raw: DataFrame, sample_rows: int) -> DataFrame:
    """The values of at most about ``sample_rows`` sales: column, text, shape and their number."""
    rows = conform(raw, RAW_SCHEMA)
    rows = rows.sample(min(1.0, sample_rows / max(rows.count(), 1)), seed=3)
    entries = F.array(*[F.struct(F.lit(c).alias("column"), null_if_token(F.col(c).cast("string")).alias("value")) for c in RAW_NAMES])
    values = rows.select(F.inline(entries)).where("value IS NOT NULL").select("column", *_looks(F.col("value")))
    return store_table(values.groupBy("column", "text", "shape").agg(F.count(F.lit(1)).alias("n")), "column-values")


def _shares(values: DataFrame, look: str) -> DataFrame:
    """For each text or shape, its share of the values of every raw column that has it."""
    total = values.groupBy("column").agg(F.sum("n").alias("total"))
    counts = values.where(F.col(look).isNotNull()).groupBy("column", look).agg(F.sum("n").alias("n")).join(total, "column")
    # A text seen once says no more than its shape.
    counts = counts.where("n > 1") if look == "text" else counts
    share = F.struct("column", (F.col("n") / F.col("total")).alias("share"))
    return counts.groupBy(look).agg(F.map_from_entries(F.collect_list(share)).alias(f"{look}_shares"))


def _scored(values: DataFrame, keys: list[str], shares: dict[str, DataFrame]) -> DataFrame:
    """For each column of values, its mean log likelihood under every raw column."""
    found = values
    for look, table in shares.items():
        found = found.join(table, look, "left")

    def likelihood(column: str) -> Column:
        text, shape = (F.coalesce(F.col(f"{look}_shares")[column], F.lit(0.0)) for look in ("text", "shape"))
        return F.log(text + NEW_TEXT * shape + NOTHING_ALIKE)

    means = [(F.sum(F.col("n") * likelihood(c)) / F.sum("n")).alias(c) for c in RAW_NAMES]
    return found.groupBy(*keys).agg(*means)


def _usual_scores(values: DataFrame, shape_shares: DataFrame) -> DataFrame:
    """What each raw column's own values score, each judged by the others."""
    total = values.groupBy("column").agg(F.sum("n").alias("total"))
    others = F.when(F.col("text").isNotNull(), (F.col("n") - 1) / F.col("total")).otherwise(F.lit(0.0))
    likelihood = F.log(others + NEW_TEXT * F.col("shape_shares")[F.col("column")] + NOTHING_ALIKE)
    found = values.join(total, "column").join(shape_shares, "shape")
    return found.groupBy(F.col("column").alias("raw")).agg((F.sum(F.col("n") * likelihood) / F.sum("n")).alias("usual"))


def _taken_in_turn(pairs: Column) -> Column:
    """Of pairs in order, those whose position and column are both still free."""
    nothing = F.array().cast("array<struct<loss:double,cost:double,position:int,column:string>>")

    def take(chosen: Column, pair: Column) -> Column:
        used = F.exists(chosen, lambda c: (c["position"] == pair["position"]) | (c["column"] == pair["column"]))
        return F.when(used, chosen).otherwise(F.concat(chosen, F.array(pair)))

    return F.aggregate(pairs, nothing, take)


def match_feed_columns(raw: DataFrame, files: DataFrame, sample_rows: int = 200_000) -> DataFrame:
    """Which raw column each column of each feed file holds: file_name, position (from 1) and
    Proposed_Column, null if none fits or the column has no values.

    Headers are not looked at. No raw column is proposed twice in a file, and files with the same
    content get the same proposals. The raw columns are learned from about ``sample_rows`` sales.
    """
    known = _raw_values(raw, sample_rows)
    shares = {look: store_table(_shares(known, look), f"{look}-shares") for look in ("text", "shape")}
    usual = _usual_scores(known, shares["shape"])

    parsed = parsed_files(files)
    fields = parsed.select("file_name", F.explode("_records").alias("record")).select("file_name", F.posexplode(split_fields(F.col("record"))))
    values = fields.select("file_name", (F.col("pos") + 1).alias("position"), null_if_token(F.col("col")).alias("value")).where("value IS NOT NULL")
    values = values.select("file_name", "position", *_looks(F.col("value"))).groupBy("file_name", "position", "text", "shape").agg(F.count(F.lit(1)).alias("n"))
    scores = _scored(values, ["file_name", "position"], shares)
    # A pair's loss is how much better another raw column would suit.
    best = F.greatest(*RAW_NAMES)
    entries = F.array(*[F.struct(F.lit(c).alias("raw"), F.col(c).alias("score"), F.round(best - F.col(c), 6).alias("loss")) for c in RAW_NAMES])
    pairs = scores.select("file_name", "position", F.inline(entries)).join(usual, "raw").where(F.col("score") >= F.col("usual") - TOLERANCE)
    ordered = F.sort_array(F.collect_list(F.struct("loss", F.round(-F.col("score"), 6).alias("cost"), "position", F.col("raw").alias("column"))))
    chosen = pairs.groupBy("file_name").agg(_taken_in_turn(ordered).alias("chosen")).select("file_name", F.inline("chosen"))
    columns = parsed.select("file_name", F.posexplode("_header")).select("file_name", (F.col("pos") + 1).alias("position"))
    return columns.join(chosen, ["file_name", "position"], "left").select("file_name", "position", F.col("column").alias("Proposed_Column"))
