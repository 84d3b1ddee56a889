"""Intermediate tables, kept where every executor can read them again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardledger.plans.storage import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once to the shared working folder and read it back.

    This cuts lineage: a lost executor costs a re-read, not a recomputation, and
    several consumers share one computation.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
