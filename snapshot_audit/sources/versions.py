"""Stored tables that only grow: each write goes to a new folder and nothing is overwritten.

Spark marks a folder when its write is complete. Readers look only at marked
folders, so a write that was cut off leaves no trace in any result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` and whose write is complete, in order of their names."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    store = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getParent().toString() for f in store.globStatus(marks) or [])


def next_version(folder: str, number: int) -> str:
    """A new folder under ``folder`` whose name sorts by ``number``."""
    return f"{folder}/{number:08d}-{uuid.uuid4().hex}"
