"""Previous row within a key, without one task per key.

``lag() OVER (PARTITION BY key ORDER BY seq)`` sends every row of a key to one
task; a table whose log holds a third of all commits would then be sorted by
a single task. Here the sequence is cut into fixed-width buckets: ``lag`` runs
within (key, bucket), and the first row of each bucket takes the last row of
the nearest earlier non-empty bucket, found by a window over one row per
bucket (a bucket-width times smaller). Every step is a built-in window,
aggregate or equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_WIDTH = 4096


def with_previous(
    df: DataFrame,
    keys: list[str],
    seq: str,
    values: list[str],
    prefix: str = "previous_",
    width: int = BUCKET_WIDTH,
) -> DataFrame:
    """Add ``previous_<seq>`` and ``previous_<value>`` columns.

    The previous row of a row is the row of the same key with the largest
    smaller ``seq`` (a non-negative integer, unique within the key). Columns
    are NULL for the first row of a key.
    """
    b = F.floor(F.col(seq) / width).cast("bigint")
    rows = df.withColumn("_b", b)
    prev_struct = F.struct(F.col(seq).alias("s"), *[F.col(v).alias(f"v{i}") for i, v in enumerate(values)])
    w = Window.partitionBy(*keys, "_b").orderBy(seq)
    rows = rows.withColumn("_prev", F.lag(prev_struct).over(w))

    last_in_bucket = rows.groupBy(*keys, "_b").agg(F.max_by(prev_struct, F.col(seq)).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_b")
    bucket_prev = last_in_bucket.select(
        *keys, "_b", F.lag("_last").over(wb).alias("_bucket_prev")
    )
    joined = rows.join(bucket_prev, [*keys, "_b"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_bucket_prev"))
    out = joined.select(
        *df.columns,
        prev["s"].alias(f"{prefix}{seq}"),
        *[prev[f"v{i}"].alias(f"{prefix}{v}") for i, v in enumerate(values)],
    )
    return out
