"""Stored results: one Parquet folder per named result under a base folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def result_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"


def write_result(
    df: DataFrame, base: str, name: str, order_by: list[Column] | None = None, single_file: bool = False
) -> str:
    """Overwrite ``base/name`` with ``df``.

    With ``order_by`` the rows are written in that order: a distributed range
    sort, so part files follow one another in order, or -- with
    ``single_file`` -- one sorted file for small results.  Failures raise.
    """
    path = result_path(base, name)
    out = df
    if single_file:
        out = out.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    elif order_by:
        out = out.orderBy(*order_by)
    out.write.mode("overwrite").parquet(path)
    return path


def read_result(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Load a stored result by name; a missing or unreadable result raises."""
    return spark.read.parquet(result_path(base, name))
