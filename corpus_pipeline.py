"""From raw documents to token files: five stages, each a table that the next one reads.

``run`` applies them to the ``documents`` of a folder. A stage takes all rows
that the one before it kept and returns them with the same columns, less what
it decides against; the last writes token files and returns their index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_audit.llm.leaks import find_leaks
from snapshot_audit.llm.mixing import plan_mixture, sized_documents, with_copies
from snapshot_audit.llm.neardup import near_duplicates
from snapshot_audit.llm.quality import learn_quality
from snapshot_audit.llm.storage import new_folder, stored
from snapshot_audit.llm.tokens import read_token_index, tokenize_to_files


def with_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a stored key _row, as doc_id may be null or repeated; keys rise with doc_id, null last."""
    order = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    return stored(docs.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()), "rows")


def without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` less those whose _row is in ``rows``, and without that key."""
    return docs.join(rows.select("_row").distinct().hint("merge"), "_row", "left_anti").drop("_row")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose quality score is under 0.5; without labels all stay."""
    model = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.score(F.col("text")) >= 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by 80 % common 5-word runs, keep the one with the smallest id."""
    keyed = with_rows(docs)
    return without(keyed, near_duplicates(keyed, id="_row").where("component_id < _row"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    keyed = with_rows(docs)
    leaks = find_leaks(keyed.select(F.col("_row").alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(keyed, leaks.withColumnRenamed("doc_id", "_row"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for, three times at most."""
    taken = with_copies(docs, plan_mixture(sized_documents(docs)))
    return taken.where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_copies", "_copy")


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token files; one row per document as read back from them."""
    return read_token_index(tokenize_to_files(docs, new_folder(spark, "token-files"))).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mixture", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's table; those of the others lie in the shared folder, too."""
    table = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        stage(spark, table, sf_dir).write.parquet(path)
        table = spark.read.parquet(path)
    return table
