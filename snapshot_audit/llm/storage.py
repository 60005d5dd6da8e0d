"""Tables and files that jobs keep between steps, in the folder all machines share.

The folder is the one the cluster names in ``spark.checkpoint.dir``. Only a
local session without that setting falls back to a temporary folder; on a
cluster, a missing setting is an error.
Every run writes to fresh sub-folders, so a rerun never reads another run's
files, and files of failed task attempts are never listed in a manifest.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_folder(spark: SparkSession, name: str) -> str:
    """URI of a folder that does not exist yet, for one step of one run."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        base = "file://" + tempfile.mkdtemp(prefix="corpus-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back: later steps start from the files."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_output(uri: str):
    """Open a file for writing in any store that Arrow knows, from any machine."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path)


def open_input(uri: str):
    """Open a file for reading in any store that Arrow knows, from any machine."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_stream(path)
