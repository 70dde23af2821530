"""Dashboard slicers: a selection of values on each of four dimensions.

A selection matches a row when, on every dimension with a non-empty list, the row's value is in
the list. An empty or null list selects everything; a null row value matches no non-empty list.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Slicer dimension: (list column of a saved selection, column of the curated table).
SLICER_DIMENSIONS = (
    ("builders", "Builder"),
    ("markets", "Micro_Market"),
    ("quarters", "Quarter_Label"),
    ("configurations", "Configuration"),
)


def selection_predicate(selection: dict[str, Iterable[str] | None]) -> Column:
    """Predicate for a selection given as ``{list name: values}``; missing names select all."""
    cond = F.lit(True)
    for list_name, column in SLICER_DIMENSIONS:
        values = selection.get(list_name)
        values = sorted(set(values)) if values else []
        if values:
            cond = cond & F.col(column).isin(values)
    return cond


def apply_selection(
    t: DataFrame,
    builders: Sequence[str] | None = None,
    markets: Sequence[str] | None = None,
    quarters: Sequence[str] | None = None,
    configurations: Sequence[str] | None = None,
) -> DataFrame:
    """Rows of ``t`` that satisfy the selection; with no lists, all rows."""
    return t.where(
        selection_predicate(
            {"builders": builders, "markets": markets, "quarters": quarters, "configurations": configurations}
        )
    )


def constrained_dimensions(selections: DataFrame, dimensions: Sequence[tuple[str, str]]) -> Column:
    """Number of dimensions on which a saved selection has a non-empty list."""
    counts = [
        F.when(F.coalesce(F.size(F.col(list_name)), F.lit(0)) > 0, F.lit(1)).otherwise(F.lit(0))
        for list_name, _ in dimensions
    ]
    total = counts[0]
    for c in counts[1:]:
        total = total + c
    return total


def match_selections(
    cells: DataFrame, selections: DataFrame, dimensions: Sequence[tuple[str, str]]
) -> tuple[DataFrame, DataFrame]:
    """Pair saved selections with the aggregated cells they select, using equi-joins only.

    ``cells`` holds one row per distinct combination of the dimension columns (aggregated, so
    it grows with the number of combinations, not with sales) and a string key ``_cell``.
    ``selections`` has ``filter_id`` and the list columns. Each list is exploded into
    (filter_id, dimension, value) rows and joined to the cells' own (dimension, value) pairs; a
    cell matches when it matches every non-empty list of the selection.

    Returns ``(pairs, unconstrained)``: (filter_id, _cell) for selections with at least one
    non-empty list, and the filter_ids whose lists are all empty, which select every row and
    are best answered from the table's overall totals.
    """
    need = selections.select("filter_id", constrained_dimensions(selections, dimensions).alias("_need"))
    wanted = None
    for i, (list_name, _) in enumerate(dimensions):
        part = selections.select(
            "filter_id",
            F.lit(i).alias("_dim"),
            F.explode(F.array_distinct(F.col(list_name))).alias("_value"),
        )
        wanted = part if wanted is None else wanted.unionByName(part)
    cell_values = cells.select(
        "_cell",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("_dim"), F.col(column).cast("string").alias("_value"))
                    for i, (_, column) in enumerate(dimensions)
                ]
            )
        ),
    ).where(F.col("_value").isNotNull())
    hits = (
        wanted.where(F.col("_value").isNotNull())
        .join(cell_values, on=["_dim", "_value"], how="inner")
        .groupBy("filter_id", "_cell")
        .agg(F.countDistinct("_dim").alias("_hits"))
    )
    pairs = (
        hits.join(need, on="filter_id")
        .where(F.col("_hits") == F.col("_need"))
        .select("filter_id", "_cell")
    )
    unconstrained = need.where(F.col("_need") == 0).select("filter_id")
    return pairs, unconstrained


def cell_key(columns: Sequence[str]) -> Column:
    """A string key for a combination of dimension values, nulls included."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
