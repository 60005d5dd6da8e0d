"""Session settings the audit jobs rely on, and lineage cutting."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC so that day, week and hour buckets and the
# report text of timestamps are the same on every cluster, the last value for a
# key that a JSON object repeats, and adaptive query execution so that shuffle partitions are coalesced and skewed joins split
# at run time.
AUDIT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "snapshot-audit", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the audit settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**AUDIT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
    return value or None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Iterative jobs (graph walks) call this every few rounds so that the plan
    does not grow with the number of rounds and a lost executor recomputes
    from the checkpoint instead of from the start. Without a configured
    checkpoint folder the frame is returned unchanged: the job stays correct,
    only the plan grows.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark) is None:
        return df
    return df.checkpoint(eager=True)


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once, with a plan that only reads the result.

    The rows go to the shared checkpoint folder. Without one, executors keep
    them, each part on two machines where there are several.
    """
    cut = cut_lineage(df)
    return df.localCheckpoint(True, StorageLevel.MEMORY_AND_DISK_2) if cut is df else cut
