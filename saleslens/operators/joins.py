"""Joins against small derived tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslens.session import materialize

# A derived lookup table is broadcast only when it has at most this many rows.
BROADCAST_ROW_LIMIT = 1_000_000


class CheckedLookup:
    """A derived lookup table, materialised once, with a measured row count.

    The table is written to the session's checkpoint folder, so its row count is an exact
    bound. :meth:`side` marks a projection of it for broadcast only when that bound is at most
    ``row_limit``; beyond it the join shuffles, and adaptive execution splits skewed keys.
    """

    def __init__(self, table: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT):
        self.table = materialize(table)
        self.rows = self.table.count()
        self.small = self.rows <= row_limit

    def side(self, part: DataFrame) -> DataFrame:
        """``part`` (derived from :attr:`table`) as the build side of a join."""
        return F.broadcast(part) if self.small else part
