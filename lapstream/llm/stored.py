"""Intermediate results written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lapstream.session import new_run_dir


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written as Parquet and read again.

    Like a checkpoint, this cuts the lineage and survives lost executors. Unlike after a checkpoint, the optimizer
    knows the true size; after many joins its estimate would otherwise grow beyond all bounds in a loop.
    """
    path = new_run_dir(rows.sparkSession, "stored")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
