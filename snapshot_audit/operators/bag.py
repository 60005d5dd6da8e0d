"""Bag (multiset) operators.

``bag_surplus`` is a one-way bag difference that keeps the count instead of
repeating rows: a distinct row seen m times on the left and n times on the
right comes out once with ``surplus = m - n`` when m > n. It is one
aggregation over the tagged union of both sides, so Spark combines duplicates
map-side before the shuffle; a row repeated a billion times costs one partial
aggregate per task, not a billion shuffled rows. NULL equals NULL because
grouping treats NULLs as one key; strings compare by code point.

``expand_surplus`` turns counts back into repeated rows when the rows
themselves are wanted. Spark's ``exceptAll`` builds all copies of a row in
one task and in memory; here copies are produced in chunks of bounded size
and the chunks are spread over tasks first, so a hot row does not pin one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 4096


def bag_counts(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """(columns..., left_count, right_count) for every distinct row of either side."""
    tagged = left.select(*columns, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*columns, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    return tagged.groupBy(*columns).agg(
        F.sum("_l").cast("bigint").alias("left_count"),
        F.sum("_r").cast("bigint").alias("right_count"),
    )


def bag_counts_by_side(rows: DataFrame, columns: list[str], is_left, is_right) -> DataFrame:
    """Like ``bag_counts`` for two sides held in one frame, told apart by predicates.

    One pass over ``rows``: when both sides come from the same scan, the
    scan, parse and normalisation run once instead of once per side.
    """
    tagged = rows.where(is_left | is_right).select(
        *columns,
        F.when(is_left, F.lit(1)).otherwise(F.lit(0)).alias("_l"),
        F.when(is_right, F.lit(1)).otherwise(F.lit(0)).alias("_r"),
    )
    return tagged.groupBy(*columns).agg(
        F.sum("_l").cast("bigint").alias("left_count"),
        F.sum("_r").cast("bigint").alias("right_count"),
    )


def surplus_of(counts: DataFrame, columns: list[str]) -> DataFrame:
    """(columns..., surplus) from bag counts, for rows the left holds more often."""
    return counts.where(F.col("left_count") > F.col("right_count")).select(
        *columns, (F.col("left_count") - F.col("right_count")).alias("surplus")
    )


def bag_surplus(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """(columns..., surplus) for each distinct row the left holds more often."""
    counts = bag_counts(left, right, columns)
    return counts.where(F.col("left_count") > F.col("right_count")).select(
        *columns, (F.col("left_count") - F.col("right_count")).alias("surplus")
    )


def expand_surplus(df: DataFrame, count_col: str = "surplus", chunk: int = CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times and drop the count column.

    Rows repeated at most ``chunk`` times expand where they are. Rows with
    larger counts are first cut into chunks, the chunks are spread over tasks
    by a shuffle, and only then expanded, so one hot row never produces all
    its copies in a single task. The shuffle only moves the chunk rows of the
    hot rows.
    """
    columns = [c for c in df.columns if c != count_col]
    n = F.col(count_col)

    def repeat(frame: DataFrame, times) -> DataFrame:
        return frame.select(*columns, F.explode(F.array_repeat(F.lit(0), times.cast("int"))).alias("_k")).select(
            *columns
        )

    small = repeat(df.where((n > 0) & (n <= chunk)), n)
    chunks = df.where(n > chunk).select(
        *columns,
        n.alias("_n"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / chunk).cast("bigint"))).alias("_c"),
    )
    size = F.least(F.lit(chunk).cast("bigint"), F.col("_n") - F.col("_c") * chunk)
    large = repeat(chunks.repartition("_c", *columns), size)
    return small.unionByName(large)


def bag_difference(left: DataFrame, right: DataFrame, columns: list[str] | None = None,
                   ignore: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``left`` not matched one-for-one in ``right`` (EXCEPT ALL).

    Works on any two tables: the compared columns are ``columns`` (default:
    all of ``left``'s) minus ``ignore`` (for example the workspace label).
    ``right`` is aligned to ``left`` by column name, so column order on the
    right does not matter. Map columns cannot be compared and are rejected.
    """
    columns = [c for c in (list(left.columns) if columns is None else list(columns)) if c not in ignore]
    maps = [f.name for f in left.schema.fields if f.name in columns and f.dataType.typeName() == "map"]
    if maps:
        raise ValueError(f"map columns cannot be compared as bags: {maps}")
    return expand_surplus(bag_surplus(left, right, columns))


def bag_union(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL of frames with the same columns, aligned by name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f.select(*out.columns))
    return out
