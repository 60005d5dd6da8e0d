"""Mix sources to target weights by hash thresholds, without sorting.

Every document has a fixed hash. A source's budget is a number of whole copies
of all its documents and the part of one more copy: the documents whose hash
lies below the source's threshold. The threshold comes from sums of sizes by
source and hash bucket; only the bucket in which the budget ends is looked at
again, in finer buckets. Since hashes do not change, a larger budget takes the
same documents and more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_audit.llm.storage import stored

#: Hash bits per histogram, and histograms: 4096 buckets refined twice.
BUCKET_BITS, LEVELS = 12, 3
HASH_BITS = BUCKET_BITS * LEVELS
WEIGHTS = (5.0, 2.0, 1.0)


def place(id: str, text: str) -> Column:
    """The document's fixed place between 0 and 2^36; rows without id, and those that repeat one, differ by their texts."""
    return F.xxhash64(F.lit("mixture"), F.col(id), F.col(text)).bitwiseAND((1 << HASH_BITS) - 1)


def word_count(text: str) -> Column:
    """Number of words set apart by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("bigint")


def fair_targets(sizes: dict, weights=WEIGHTS, share: float = 1.0, most: float = 3.0) -> dict:
    """Targets by source: ``share`` of all sizes dealt by weight, none above ``most`` times its source.

    Weights repeat over the sources in order of their names, the null source
    last. What a source can't take goes to the others by their weights.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    limit = {s: most * sizes[s] for s in names}
    left, free, target = min(share * sum(sizes.values()), sum(limit.values())), set(names), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] > limit[s]}
        for s in full or free:
            target[s] = float(limit[s] if full else unit * weight[s])
        left -= sum(target[s] for s in full)
        free = free - full if full else set()
    return target


def plan_mixture(sized: DataFrame, share: float = 1.0, most: float = 3.0) -> DataFrame:
    """(source, source_size, target, copies, threshold) per source of ``sized`` (source, size, place).

    Only one row per source passes through the driver; sizes and histograms of
    all documents are summed where they lie.
    """
    spark = sized.sparkSession
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    target = fair_targets(sizes, share=share, most=most)
    copies = {s: int(target[s] // sizes[s]) if sizes[s] else 0 for s in sizes}
    rest = {s: target[s] - copies[s] * sizes[s] for s in sizes}
    shape = "source string, source_size bigint, target double, copies int, rest double, threshold bigint"
    plan = spark.createDataFrame([(s, sizes[s], target[s], copies[s], rest[s], 0) for s in sizes], shape)
    for level in range(LEVELS):
        width = HASH_BITS - BUCKET_BITS * (level + 1)
        p, d = F.broadcast(plan.alias("p")), sized.alias("d")  # one row per source
        inside = F.expr(f"p.source <=> d.source AND shiftright(d.place, {width + BUCKET_BITS}) = shiftright(p.threshold, {width + BUCKET_BITS})")
        buckets = d.join(p, inside).groupBy("d.source", F.shiftright("d.place", width).alias("bucket")).agg(F.sum("d.size").alias("size"))
        sums = buckets.selectExpr("*", "sum(size) OVER (PARTITION BY source ORDER BY bucket) AS upto").alias("b")
        # The budget ends in the first bucket that does not fit; at the finest level a bucket fits if taking it ends nearer.
        over = "b.upto - b.size / 2 > p.rest" if level == LEVELS - 1 else "b.upto > p.rest"
        ends = sums.join(F.broadcast(plan.alias("p")), F.expr(f"p.source <=> b.source AND {over}"))
        first = ends.groupBy("b.source").agg(F.min(F.struct("bucket", (F.col("upto") - F.col("size")).alias("before"))).alias("end")).alias("e")
        past = f"shiftleft(shiftright(threshold, {width + BUCKET_BITS}) + 1, {width + BUCKET_BITS})"
        rows = plan.alias("p").join(first, F.expr("p.source <=> e.source"), "left").selectExpr(
            "p.source", "source_size", "target", "copies", "rest - coalesce(end.before, 0) AS rest",
            f"CASE WHEN source_size = 0 THEN 0 ELSE coalesce(shiftleft(end.bucket, {width}), {past}) END AS threshold",
        )
        plan = spark.createDataFrame(rows.collect(), shape)
    return plan.drop("rest")


def with_copies(docs: DataFrame, plan: DataFrame, at: Column | None = None, source: str = "source") -> DataFrame:
    """``docs`` plus _copies: how often the mixture takes each document; ``at`` is its place, by default from doc_id and text."""
    at = place("doc_id", "text") if at is None else at
    rules = F.broadcast(plan.select(F.col("source").alias("_source"), F.col("copies").alias("_whole"), F.col("threshold").alias("_threshold")))
    joined = docs.join(rules, docs[source].eqNullSafe(rules["_source"]), "left")
    copies = F.coalesce(F.col("_whole") + F.when(at < F.col("_threshold"), 1).otherwise(0), F.lit(0))
    return joined.withColumn("_copies", copies).drop("_source", "_whole", "_threshold")


def sized_documents(docs: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """(id, source, size, place), written once: all later sums read these narrow rows."""
    return stored(docs.select(F.col(id).alias("id"), F.col(source).alias("source"), word_count(text).alias("size"), place(id, text).alias("place")), "sizes")


def run_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mixture of all ``documents`` takes."""
    sized = sized_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    plan = plan_mixture(sized)
    facts = F.broadcast(plan.select(F.col("source").alias("_of"), "source_size", "target"))
    taken = with_copies(sized, plan, F.col("place"))
    return taken.join(facts, taken["source"].eqNullSafe(facts["_of"])).select(
        F.col("id").alias("doc_id"), "source", "size", "source_size", "target", (F.col("size") * F.col("_copies")).alias("taken"), F.col("_copies").alias("copies")
    )
