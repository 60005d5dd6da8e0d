"""Remove lines that recur across documents, keeping only bitmaps of the decision.

Lines travel as hashes: 96 bits, the document and the position, range-
partitioned by hash and document and sorted by position. A line that a third of
all documents carry is so spread over many tasks, each of which passes on one
count. The result per document is a sparse bitmap of dropped lines, from which
any reader of the texts can apply the decision.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_audit.llm.storage import stored

SPACE = "\t\n\x0b\x0c\r "


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z as a-z."""
    return F.translate(F.btrim(line, F.lit(SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def repeated_lines(
    docs: DataFrame, min_docs: int, min_chars: int = 1, keep_first: bool = False, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(id, text_hash, dropped) for each document that loses lines.

    Lines whose key has ``min_chars`` code points or more and occurs in
    ``min_docs`` documents or more are dropped everywhere, or with
    ``keep_first`` everywhere but at their first position in the smallest id.
    ``dropped`` maps the number of a 64-line word to its bits, lowest bit
    first; words without a dropped line are left out. Documents are told apart
    by id and a hash of their text, ``text_hash``: rows that repeat both count as
    one, and rows without id are documents like others.
    """
    own = F.struct(F.col(id).alias("id"), F.xxhash64(text).alias("text_hash"))
    each = docs.select(own.alias("id"), F.posexplode(_lines(text)).alias("at", "line"))
    keyed = each.withColumn("line", line_key(F.col("line"))).where(F.char_length("line") >= min_chars)
    hashed = stored(keyed.select(F.xxhash64("line").alias("h"), F.hash("line").alias("g"), "id", "at"), "lines")
    sorted_ = hashed.repartitionByRange("h", "g", "id").sortWithinPartitions("h", "g", "id", "at")
    uses = sorted_.groupBy("h", "g", "id").agg(F.min("at").alias("first"), F.collect_set("at").alias("at"))
    common = uses.groupBy("h", "g").agg(F.count("*").alias("docs"), F.min(F.struct("id", "first")).alias("origin")).where(F.col("docs") >= min_docs)
    # Read from a table, the common lines leave Spark free to split the join of one that most documents hold.
    common = stored(common, "common-lines")
    hits = uses.join(common, ["h", "g"]).select("id", F.explode("at").alias("at"), "origin")
    if keep_first:
        hits = hits.where((F.col("id") != F.col("origin.id")) | (F.col("at") != F.col("origin.first")))
    words = hits.groupBy("id", F.shiftright("at", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, at % 64))").alias("bits"))
    marks = words.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))
    return marks.select(F.col("id.id").alias(id), F.col("id.text_hash"), "dropped")


def kept_lines(text: str, dropped: Column) -> Column:
    """The lines of ``text`` that the bitmap leaves, as an array."""
    bit = lambda at: F.coalesce(F.element_at(dropped, F.shiftright(at, 6)), F.lit(0).cast("bigint"))
    kept = F.filter(_lines(text), lambda line, at: F.getbit(bit(at), at % 64) == 0)
    return F.when(dropped.isNull(), _lines(text)).otherwise(kept)


def drop_repeated_lines(docs: DataFrame, min_docs: int, min_chars: int = 1, keep_first: bool = False, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the repeated lines gone from ``text``, plus the columns _n_lines and _n_dropped, which it may not have yet."""
    marks = repeated_lines(docs, min_docs, min_chars, keep_first, id, text).select(F.struct(id, "text_hash").alias("own"), F.struct("dropped").alias("mark"))
    # Only the struct columns "own" and "mark" of the right side are added, so no column of ``docs`` can clash.
    left, right = docs.alias("docs"), marks.alias("marks")
    joined = left.join(right, F.struct(F.col(f"docs.{id}").alias(id), F.xxhash64(f"docs.{text}").alias("text_hash")) == F.col("marks.own"), "left")
    whole = f"docs.{text}"
    lines, kept = F.size(_lines(whole)), kept_lines(whole, F.col("marks.mark.dropped"))
    columns = [F.array_join(kept, "\n").alias(c) if c == text else F.col(f"docs.`{c}`") for c in docs.columns]
    return joined.select(*columns, lines.cast("bigint").alias("_n_lines"), (lines - F.size(kept)).cast("bigint").alias("_n_dropped"))


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document of ``documents`` keeps when lines found in 10 documents or more go."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs, min_docs=10).select(
        "doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"), F.sha2("text", 256).alias("kept_sha256")
    )
