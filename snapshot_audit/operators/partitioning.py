"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_small_input(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over all cores when its scan yields fewer partitions.

    A Parquet table written as one large row group scans as a single task, and
    everything fused with the scan (JSON parsing, regular expressions) then
    runs on one core. Large inputs are split by files and row groups into far
    more partitions than cores, so for them this is a no-op and adds no
    shuffle. The partition count comes from planning the scan; no job runs.
    Streaming inputs are left as they are.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
