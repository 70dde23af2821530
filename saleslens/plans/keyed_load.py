"""Loading the curated sales under the declared table rules, with a quarantine for the rest.

The rules: Project_ID is the primary key, and locality and builder are required.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslens.plans.curation import with_curated
from saleslens.session import store_table
from saleslens.sources import catalog
from saleslens.sources.schema import CURATED_NAMES

def _digest() -> Column:
    """A hash of all columns. Rows with one Project_ID that differ in it differ; nulls count by their place."""
    return F.xxhash64(*CURATED_NAMES, *[F.col(name).isNull() for name in CURATED_NAMES])


def split_by_rules(t: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The loadable rows and the quarantined rows, each with its ``broken_rules``.

    Rows that differ but share a Project_ID are all quarantined, since nothing tells which is
    right. Of rows that repeat and break no rule, one is loaded. Which IDs occur more than once
    is found from the IDs and a hash of each row, so that whole rows are not grouped.
    """
    sales = store_table(t.select(*CURATED_NAMES, F.monotonically_increasing_id().alias("_row")), "numbered-sales")
    keyed, unkeyed = sales.where("Project_ID IS NOT NULL"), sales.where("Project_ID IS NULL")
    shared = (
        keyed.select("Project_ID", "_row", _digest().alias("_digest"))
        .groupBy("Project_ID")
        .agg(F.min("_row").alias("_first"), F.max("_row").alias("_last"), F.min("_digest").alias("_low"), F.max("_digest").alias("_high"))
        .where("_first < _last")
        .select("Project_ID", "_first", (F.col("_low") < F.col("_high")).alias("_conflict"))
    )
    none = {"_first": F.lit(None).cast("long"), "_conflict": F.lit(None).cast("boolean")}
    rows = keyed.join(shared, "Project_ID", "left").unionByName(unkeyed.withColumns(none))
    broken = F.array_compact(
        F.array(
            F.when(F.col("_conflict"), F.lit("conflicting_id")),
            F.when(F.col("Builder").isNull(), F.lit("null_builder")),
            F.when(F.col("Project_ID").isNull(), F.lit("null_id")),
            F.when(F.col("Micro_Market").isNull(), F.lit("null_market")),
        )
    )
    repeat = (F.size(broken) == 0) & (F.col("_row") > F.col("_first"))
    rules = F.when(repeat, F.array(F.lit("repeat"))).otherwise(broken)
    rows = store_table(rows.select(*CURATED_NAMES, rules.alias("broken_rules")), "checked-sales")
    return rows.where(F.size("broken_rules") == 0), rows.where(F.size("broken_rules") > 0)


def load_keyed_table(t: DataFrame, table: str, quarantine_table: str) -> DataFrame:
    """Replace ``table`` with the loadable rows and ``quarantine_table`` with the others.

    Returns all rows as stored, with the rules each one breaks (none for a loaded row).
    """
    spark = t.sparkSession
    loaded, quarantined = split_by_rules(t)
    catalog.load_table(loaded, table)
    quarantined.write.mode("overwrite").format("parquet").saveAsTable(quarantine_table)
    no_rules = F.array().cast("array<string>")
    return catalog.read_table(spark, table).withColumn("broken_rules", no_rules).unionByName(spark.table(quarantine_table))


# Reference SQL (DuckDB), over the raw export.
_ALL = ", ".join(CURATED_NAMES)
LOAD_KEYED_TABLE_SQL = with_curated(
    f"""SELECT * EXCLUDE (rn, rules), CASE WHEN len(rules) = 0 AND rn > 1 THEN ['repeat'] ELSE rules END AS broken_rules
FROM (
  SELECT c.*, row_number() OVER (PARTITION BY {_ALL}) AS rn,
    list_filter([CASE WHEN d.n > 1 THEN 'conflicting_id' END, CASE WHEN Builder IS NULL THEN 'null_builder' END,
      CASE WHEN Project_ID IS NULL THEN 'null_id' END, CASE WHEN Micro_Market IS NULL THEN 'null_market' END],
      lambda x: x IS NOT NULL) AS rules
  FROM curated c
  LEFT JOIN (SELECT Project_ID AS id, count(*) AS n FROM (SELECT DISTINCT * FROM curated) GROUP BY ALL) d ON d.id = c.Project_ID
)"""
)
