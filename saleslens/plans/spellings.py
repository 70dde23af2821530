"""Finding rare spellings of localities and builders that are probably mistyped.

Curation unites spellings that differ in case and outer spaces. A mistyped letter still makes a group of
its own, which splits the true one in every report. Such a name is rare and close to a frequent one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAME_COLUMNS = ("Micro_Market", "Builder")


def _piece(i: Column | int, length: Column, pieces: int) -> Column:
    """Where piece ``i`` of a name starts, from 0."""
    return F.floor(F.lit(i) * length / F.lit(pieces)).cast("int")


def _keys(name: Column, own: bool, distance: int) -> Column:
    """Keys of which two names have one in common if at most ``distance`` edits lie between them.

    A name is cut into one piece more than there are edits, so one piece stays whole, though it may
    have moved by as many places. The likely form keeps its pieces (``own``); a rare name looks for
    them at all places and for all lengths that the form may have.
    """
    pieces, size = distance + 1, F.char_length(name)
    moves = [0] if own else range(-distance, distance + 1)
    keys = []
    for more in moves:
        length = size + F.lit(more)
        for i in range(pieces):
            start, end = _piece(i, length, pieces), _piece(i + 1, length, pieces)
            for move in moves:
                inside = (length >= 0) & (start + F.lit(move) >= 0) & (end + F.lit(move) <= size)
                text = F.substr(name, start + F.lit(move + 1), end - start)
                keys.append(F.when(inside, F.struct(length.alias("length"), F.lit(i).alias("piece"), text.alias("text"))))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def likely_misspellings(t: DataFrame, max_distance: int = 2, min_ratio: int = 10) -> DataFrame:
    """Each locality and builder name that is probably a misspelling, with its likely form.

    That is the nearest name of the same column at most ``max_distance`` insertions, deletions and
    replacements of single characters away, with at least ``min_ratio`` times as many sales; of
    equally near ones the most frequent. No sale is changed. The names are counted first, so all that
    follows grows with the number of different names, not with the sales.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("Column_Name"), F.col(c).alias("name")) for c in NAME_COLUMNS])
    names = t.select(F.inline(pairs)).where("name IS NOT NULL").groupBy("Column_Name", "name").agg(F.count(F.lit(1)).alias("rows"))
    forms = names.where(F.col("rows") >= min_ratio).select(
        "Column_Name", F.col("name").alias("form"), F.col("rows").alias("form_rows"), F.explode(_keys(F.col("name"), True, max_distance)).alias("key")
    )
    near = names.select("*", F.explode(_keys(F.col("name"), False, max_distance)).alias("key")).join(forms, ["Column_Name", "key"])
    near = near.where((F.col("form_rows") >= min_ratio * F.col("rows")) & (F.col("name") != F.col("form")))
    near = near.withColumn("distance", F.levenshtein("name", "form", max_distance)).where("distance >= 0")
    best = F.min(F.struct("distance", (-F.col("form_rows")).alias("fewest"), "form")).alias("best")
    return near.groupBy("Column_Name", "name", "rows").agg(best).select(
        "Column_Name",
        F.col("name").alias("Spelling"),
        F.col("best.form").alias("Likely_Form"),
        F.col("best.distance").alias("Distance"),
        F.col("rows").alias("Spelling_Rows"),
        (-F.col("best.fewest")).alias("Likely_Form_Rows"),
    )
