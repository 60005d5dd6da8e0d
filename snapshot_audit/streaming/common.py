"""Shared pieces of the streaming jobs: state folders and idempotent batch writes.

Every streaming job here checkpoints its source offsets and appends each
micro-batch to its tables, in a folder named by the batch id. A batch that is
replayed after a stop (same id, same input) skips the tables that it had
completed, so nothing is lost or counted twice. Readers merge what the batches
hold.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_audit.session import checkpoint_dir
from snapshot_audit.sources.tables import pin_settings
from snapshot_audit.sources.versions import complete_folders


def state_root(spark: SparkSession, job: str, data_dir: str, state_dir: str | None) -> str:
    """Folder for a job's checkpoint and tables.

    An explicit ``state_dir`` wins. Otherwise a stable folder under the
    cluster's shared checkpoint folder, named after the job and its input,
    so a restarted job resumes where it stopped. In local mode without a
    checkpoint folder, a fresh temporary folder (no resume across runs).
    """
    if state_dir:
        return state_dir.rstrip("/")
    shared = checkpoint_dir(spark)
    tag = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:12]
    if shared:
        return f"{shared.rstrip('/')}/snapshot-audit/{job}/{tag}"
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix=f"snapshot-audit-{job}-")
    raise ValueError("set spark.checkpoint.dir (a shared folder) or pass state_dir")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch of the table ``path``, unless an earlier attempt has completed it."""
    batch = f"{path}/batch_id={batch_id}"
    if not complete_folders(df.sparkSession, f"{batch}/attempt=*"):
        df.write.partitionBy(*partition_by).parquet(f"{batch}/attempt={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, path: str, schema: str, batch_id: int | str = "*") -> DataFrame:
    """The completed batches of a table (or one of them), with ``batch_id``; empty before the first."""
    full = f"{schema}, batch_id bigint, attempt string"
    done = complete_folders(spark, f"{path}/batch_id={batch_id}/attempt=*")
    rows = spark.read.schema(full).option("basePath", path).parquet(*done) if done else spark.createDataFrame([], full)
    return rows.drop("attempt")


def latest_results(results: DataFrame, keys: list[str]) -> DataFrame:
    """All rows of the latest batch that holds each key."""
    latest = results.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return results.join(latest, [*keys, "batch_id"], "left_semi").drop("batch_id")


def run_to_end(query) -> None:
    """Wait for an availableNow query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_input(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a Parquet table stored as a folder or as a single file.

    The file source watches folders; a table kept as one file is read
    through its folder with a file-name filter. Files count however old they
    are compared with the newest one: the source would otherwise skip those that
    arrive more than a week late.
    """
    pin_settings(spark)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
