"""Loading the curated table into a catalog table or a database over JDBC, and reading it back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from saleslens.sources.schema import CURATED_SCHEMA, conform

# Rows per INSERT batch when loading over JDBC.
JDBC_BATCH_SIZE = 5000
_MODES = {"replace": "overwrite", "append": "append"}


def load_table(t: DataFrame, table: str, mode: str = "replace", fmt: str = "parquet") -> None:
    """Load the curated rows into catalog table ``table``; ``mode`` is 'replace' or 'append'.

    The table is created with the 26 typed columns when absent. Nothing is deduplicated; a
    write error fails the job.
    """
    conform(t, CURATED_SCHEMA).write.mode(_MODES[mode]).format(fmt).saveAsTable(table)


def read_table(
    spark: SparkSession, table: str, query: str | None = None, columns: Sequence[str] | None = None
) -> DataFrame:
    """The loaded table, whole; ``query`` is an optional SQL filter (a WHERE condition), and
    ``columns`` are optional SQL expressions to select."""
    df = spark.table(table)
    df = df.where(query) if query else df
    return df.selectExpr(*columns) if columns else df


def load_jdbc(
    t: DataFrame, url: str, table: str, mode: str = "replace", properties: dict[str, str] | None = None
) -> None:
    """Load the curated rows into a database table over JDBC, in batches of 5,000 rows.

    Each partition opens one connection; ``numPartitions`` in ``properties`` caps them.
    """
    opts = {"batchsize": str(JDBC_BATCH_SIZE), **(properties or {})}
    conform(t, CURATED_SCHEMA).write.mode(_MODES[mode]).jdbc(url, table, properties=opts)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    predicates: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table (or a ``(SELECT ...) alias`` query) back over JDBC.

    One task reads it all unless ``predicates`` are given: each is a WHERE condition that one
    task reads, such as one per quarter. Together they must cover every row once.
    """
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})
