"""Labelled training rows for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number of a document, from a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def training_rows(docs: DataFrame, labels: DataFrame, label: str, learn: Column, max_rows: int) -> DataFrame:
    """Texts with their 0/1 ``label``: doc_id, text, label.

    Takes the labelled rows for which ``learn`` holds. If there are more than ``max_rows``, a
    pseudo-random choice of about that many, so the chosen ids are small enough to broadcast.
    """
    known = labels.where(learn).where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("double").alias("label"))
    total = max(known.count(), 1)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
