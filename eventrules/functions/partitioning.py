"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Deal the rows over at least ``min_partitions`` tasks (default: the cluster's parallelism).

    Decoding and detection are CPU-bound per event, so all cores should share them.  The number of splits of a scan
    doesn't tell whether they do: a file is cut by its bytes, but each of its row groups is read by one task, and the
    other splits stay empty.  Only an input of at least that many files passes through without a shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= target:
        return df
    return df.repartition(max(target, df.rdd.getNumPartitions()))
