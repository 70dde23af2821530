"""Intermediate tables shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from saleslens.session import shared_output_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in the cluster's shared folder and read it back.

    The lineage ends at the written files, so a lost executor costs only its running tasks, and
    later readers fetch only the columns they use.
    """
    path = shared_output_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
