"""Shards whose files can be skipped by several metadata columns at once.

Each metadata column is cut into 16 cells of about equally many rows. A
Hilbert curve through the grid of cells orders the rows, so that rows close on
the curve are close in every column, and equal runs of that order become the
shards. A file then spans a small range of every column, and readers skip it
by the minimum and maximum that Parquet keeps.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapshot_audit.llm.storage import stored

BITS = 4


def curve_index(df: DataFrame, cells: list[str], bits: int, to: str) -> DataFrame:
    """Replace the integer columns ``cells`` (0 to 2^bits - 1) by their index on the Hilbert curve.

    Works on all cells at once by exchanging and inverting their lower bits,
    from the highest bit down, then undoing the Gray code and interleaving
    (Skilling 2004).
    """
    head = cells[0]
    for high in (1 << b for b in range(bits - 1, 0, -1)):
        low = high - 1
        for cell in cells:
            inverted = F.col(cell).bitwiseAND(high) != 0
            moved = F.col(head).bitwiseXOR(F.col(cell)).bitwiseAND(low)
            df = df.withColumns(
                {head: F.when(inverted, F.col(head).bitwiseXOR(F.lit(low))).otherwise(F.col(head).bitwiseXOR(moved))}
                | ({cell: F.when(inverted, F.col(cell)).otherwise(F.col(cell).bitwiseXOR(moved))} if cell != head else {})
            )
    for previous, cell in zip(cells, cells[1:], strict=False):
        df = df.withColumn(cell, F.col(cell).bitwiseXOR(F.col(previous)))
    flip = F.lit(0)
    for high in (1 << b for b in range(bits - 1, 0, -1)):
        flip = flip.bitwiseXOR(F.when(F.col(cells[-1]).bitwiseAND(high) != 0, high - 1).otherwise(0))
    df = df.withColumn(to, flip)
    index = F.lit(0).cast("bigint")
    for b in range(bits - 1, -1, -1):
        for cell in cells:
            index = index * 2 + F.shiftright(F.col(cell).bitwiseXOR(F.col(to)), b).bitwiseAND(1)
    return df.withColumn(to, index).drop(*cells)


def _order_key(df: DataFrame, name: str) -> Column:
    """A number that sorts as the column does; of a string, the 7 bytes after the prefix that all values share."""
    if dict(df.dtypes)[name] != "string":
        return F.col(name).cast("double")
    ends = df.agg(F.min(name), F.max(name)).first()
    shared = len(os.path.commonprefix([e or "" for e in ends]))
    rest = F.substring(F.col(name), shared + 1, 7)
    return F.conv(F.rpad(F.hex(rest), 14, "0"), 16, 10).cast("double")


def shard_by_curve(docs: DataFrame, dimensions: list[str], shards: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, size, text_crc32, curve, shard, slot) of every row of ``docs``.

    Shard sizes differ by one row at most; slot numbers the rows of a shard
    from 0 along the curve. size is the UTF-8 bytes of the text plus 16. Null
    dimensions lie in the first cell, null texts have no bytes; ties on the
    curve are ordered by text and id, so that copies lie together. An empty
    table gives no rows.
    """
    keyed = [_order_key(docs, name) for name in dimensions]
    keys = docs.select(*[key.alias(f"d{i}") for i, key in enumerate(keyed)])
    steps = [i / 2**BITS for i in range(1, 2**BITS)]
    cuts = keys.agg(*[F.percentile_approx(c, steps, 10000) for c in keys.columns]).first()
    cells = []
    for i, key in enumerate(keyed):
        above = sum((F.when(key > cut, 1).otherwise(0) for cut in cuts[i] or []), F.lit(0))
        cells.append(above.alias(f"cell{i}"))
    rows = docs.select(
        F.col(id).alias("id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("bigint").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).alias("text_crc32"),
        *cells,
    )
    placed = curve_index(rows, [f"cell{i}" for i in range(len(dimensions))], BITS, "curve")
    order = ["curve", "text_crc32", "id"]
    lined = placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    lined = stored(lined.withColumn("part", F.shiftright("place", 33)), "curve")
    # One row per partition of the range exchange, so the broadcast is small at any size of the table.
    parts = lined.groupBy("part").agg(F.count("*").alias("n"))
    before = parts.selectExpr("part", "sum(n) OVER (ORDER BY part) - n AS before", "sum(n) OVER () AS total")
    rank = F.col("before") + F.col("place") - F.shiftleft(F.col("part"), 33)
    return (
        lined.join(F.broadcast(before), "part")
        .withColumn("rank", rank)
        .withColumn("shard", F.expr(f"CAST(rank * {shards} DIV total AS INT)"))
        .select(
            F.col("id").alias(id), "size", "text_crc32", "curve", "shard",
            F.expr(f"rank - (shard * total + {shards - 1}) DIV {shards}").alias("slot"),
        )
    )


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id: str = "doc_id", text: str = "text") -> None:
    """Write the rows of ``docs`` under ``path``, one folder per shard, in curve order.

    A shard too large for one task is cut into several files, each a run of the
    curve. Every row is written once, also where ids are null or repeated: rows
    find their places by id and text, and equal ones are numbered.
    """
    same = ["_id", "_size", "_crc"]
    nth = F.row_number().over(Window.partitionBy(*same).orderBy("_crc"))
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("bigint")
    rows = docs.withColumns({"_id": F.col(id), "_size": size, "_crc": F.coalesce(F.crc32(text), F.lit(0))}).withColumn("_nth", nth).alias("d")
    places = placed.select(
        F.col(id).alias("_id"), F.col("size").alias("_size"), F.col("text_crc32").alias("_crc"), F.col("shard").alias("_shard"), F.col("slot").alias("_slot")
    ).withColumn("_nth", nth).alias("p")
    match = F.expr("d._id <=> p._id AND d._size = p._size AND d._crc = p._crc AND d._nth = p._nth")
    joined = rows.join(places, match).select(*[F.col(f"d.`{c}`") for c in docs.columns], "_shard", "_slot")
    ordered = joined.repartitionByRange("_shard", "_slot").sortWithinPartitions("_shard", "_slot").drop("_slot")
    ordered.withColumnRenamed("_shard", "shard").write.partitionBy("shard").parquet(path)


def run_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in 40 shards of equally many rows, by source, language and length."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return shard_by_curve(docs, ["source", "lang", "n_chars"], 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )
