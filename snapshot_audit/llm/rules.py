"""Quality rules: how much more a text looks like trusted text than like the raw corpus.

Words and pairs of neighbouring words are hashed into buckets, as many as the
corpus's different words and pairs call for, so that scores mean the same at
every size. The counts over trusted documents and over all documents give two
multinomial distributions. A text's score is the log-likelihood ratio of its
buckets per bucket; it is kept from a fixed score upwards. Counts cover every
document, and a few plain statistics turn out texts that are too short or repeat
themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_audit.llm.storage import stored

#: Different words and word pairs that share a bucket on average.
GRAMS_PER_BUCKET = 20
#: Added to each bucket's count, as a share of the mean count per bucket.
SMOOTHING = 0.1
#: Buckets whose ratios every task gets at once, two bytes for each; with more, texts are read again for the next ones.
LOCAL_BUCKETS = 1 << 26
#: Buckets whose ratios make up one array.
PART = 1 << 16
#: Different words and word pairs per task that counts them: the more text a task combines, the fewer counts are shuffled.
GRAMS_PER_TASK = 1 << 23
#: Texts below this mean log-likelihood ratio read unlike trusted text.
LEAST_SCORE = -0.1
WINDOW = 5
SPACE = "\t\n\x0b\x0c\r "


def with_words(docs: DataFrame, text: str) -> DataFrame:
    """Add _words, the words set apart by ASCII white space; null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(SPACE))
    words = F.when(trimmed != "", F.split(trimmed, "[ \\t-\\r]+", -1)).otherwise(F.array().cast("array<string>"))
    return docs.withColumn("_words", words)


def with_hashes(docs: DataFrame) -> DataFrame:
    """Add _hashes, a hash per word of _words."""
    return docs.withColumn("_hashes", F.expr("transform(_words, w -> xxhash64(w))"))


def with_windows(docs: DataFrame) -> DataFrame:
    """Add _windows, a hash per window of five neighbouring words of _hashes."""
    shifted = ", ".join(f"slice(_hashes, {k + 1}, greatest(size(_hashes) - {WINDOW - 1}, 0))" for k in range(WINDOW))
    return docs.withColumn("_windows", F.expr(f"transform(arrays_zip({shifted}), window -> xxhash64(window))"))


def repeated_words() -> Column:
    """Words inside a window of _windows that occurs twice or more.

    Most texts repeat no window, which a set of them tells. In the others,
    windows are sorted by hash, so that equal ones meet; the words they cover
    are counted from the sorted positions of the repeated ones.
    """
    return F.expr(f"""
        CASE WHEN size(array_distinct(_windows)) = size(_windows) THEN 0L ELSE
        transform(array(sort_array(transform(_windows, (h, i) -> named_struct('h', h, 'i', i)))), s -> transform(array(sort_array(transform(
            filter(s, (x, k) -> x.h = get(s, k - 1).h OR x.h = get(s, k + 1).h), x -> x.i
        ))), p -> aggregate(
            sequence(0, size(p)), 0L, (sum, k) -> sum + CASE WHEN k >= size(p) THEN 0 ELSE least({WINDOW}, coalesce(get(p, k + 1) - p[k], {WINDOW})) END
        ))[0])[0] END""")


def grams(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per word and per pair of neighbouring words in the column _text: its hash gram, with the columns ``keep``.

    Each word becomes a row with the word after it, so that plain columns are hashed and no arrays.
    """
    pairs = F.expr("arrays_zip(_words, slice(_words, 2, size(_words)))")
    words = with_words(docs, "_text").select(*keep, F.inline(pairs).alias("_word", "_next"))
    pair = F.expr("IF(_next IS NULL, NULL, xxhash64(xxhash64(_word), xxhash64(_next)))")
    return words.select(*keep, F.stack(F.lit(2), F.xxhash64("_word"), pair).alias("gram")).where("gram IS NOT NULL")


def bucket_count(docs: DataFrame, text: str = "text") -> int:
    """Number of buckets for a corpus, from an estimate of its different words and word pairs."""
    different = grams(docs.select(F.col(text).alias("_text"))).agg(F.approx_count_distinct("gram", 0.02)).first()[0]
    return max(1, different // GRAMS_PER_BUCKET)


def gram_buckets(docs: DataFrame, buckets: int, *keep: str) -> DataFrame:
    """One row per use of a bucket in the column _text, with the columns ``keep``."""
    return grams(docs, *keep).select(*keep, F.expr(f"pmod(gram, {buckets}L)").alias("bucket"))


def with_trust(texts: DataFrame, trusted: DataFrame) -> DataFrame:
    """Add good to ``texts`` (id, _text): 1 if the id is in ``trusted`` (id), else 0.

    Texts stay where they are. Whole numbers travel to them as bits, 64
    neighbouring ids to a row; ids of other types travel as they are.
    """
    whole = all(df.schema["id"].dataType.typeName() in ("byte", "short", "integer", "long") for df in (texts, trusted))
    word, at = (F.expr("shiftright(CAST(id AS BIGINT), 6)"), F.expr("CAST(id & 63 AS INT)")) if whole else (F.col("id"), F.lit(0))
    marks = trusted.where("id IS NOT NULL").select(word.alias("_word"), at.alias("_at"))
    bits = marks.groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _at))").alias("_bits"))
    marked = texts.select("*", word.alias("_word"), at.alias("_at")).join(F.broadcast(bits), "_word", "left")
    return marked.select("id", "_text", F.expr("coalesce(CAST(getbit(_bits, _at) AS INT), 0)").alias("good"))


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(bucket, raw, ratio): uses and log-likelihood ratio, trusted over raw, in thousandths, of every bucket.

    ``trusted`` holds the ids of trusted documents. Without trusted text all
    ratios are 0. The table grows with the corpus and is stored, never collected.
    """
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("_text"))
    # Every task sends a count for each bucket that its text uses, so few tasks with much text each send least.
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, buckets * GRAMS_PER_BUCKET // GRAMS_PER_TASK)
    marked = with_trust(texts, trusted.select(F.col(id).alias("id"))).coalesce(tasks)
    # A row without uses for every bucket, so that each has its place in the arrays of ratios.
    every = docs.sparkSession.range(buckets).select(F.col("id").alias("bucket"), F.lit(0).alias("raw"), F.lit(0).alias("good"))
    uses = every.union(gram_buckets(marked, buckets, "good").select("bucket", F.lit(1), "good"))
    counts = stored(uses.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")), "buckets")
    total = counts.agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).first()
    if not total["good"]:
        return counts.select("bucket", "raw", F.lit(0).cast("bigint").alias("ratio"))
    good, raw = (F.log(F.col(c) / total[c] + SMOOTHING / buckets) for c in ("good", "raw"))
    return counts.select("bucket", "raw", F.round(1000 * (good - raw)).cast("bigint").alias("ratio"))


def mean_ratios(docs: DataFrame, ratios: DataFrame, buckets: int) -> DataFrame:
    """(_id, _key, score) per different row of ``docs`` (_id, _key, _text) that has words.

    The ratios, of every bucket, go to the texts in arrays and are added up
    there; no use of a bucket is shuffled. Equal rows add the same uses and sums,
    which leaves their mean as it is.
    """
    width = min(PART, LOCAL_BUCKETS)
    part = F.expr(f"bucket div {width}L").alias("part")
    # A ratio is at most the logarithm of ten times the number of buckets, so thousandths fit 16 bits.
    own = F.sort_array(F.collect_list(F.struct("bucket", "ratio")))["ratio"].cast("array<smallint>")
    arrays = stored(ratios.groupBy(part).agg(own.alias("ratios")), "ratios")
    used = gram_buckets(docs, buckets, "_id", "_key").select("_id", "_key", part, F.expr(f"CAST(bucket % {width}L AS INT)").alias("at"))
    step = LOCAL_BUCKETS // width
    sums = []
    for first in range(0, -(-buckets // width), step):
        local = F.col("part").between(first, first + step - 1)
        found = used.where(local).join(F.broadcast(arrays.where(local)), "part").select("_id", "_key", F.expr("ratios[at]").alias("ratio"))
        sums.append(found.groupBy("_id", "_key").agg(F.sum("ratio").alias("sum"), F.count("*").alias("n")))
    if len(sums) > 1:
        sums = [reduce(DataFrame.union, sums).groupBy("_id", "_key").agg(F.sum("sum").alias("sum"), F.sum("n").alias("n"))]
    return sums[0].select("_id", "_key", (F.col("sum") / (1000.0 * F.col("n"))).alias("score"))


def quality_rules(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Statistics, score and verdict of every row of ``docs``.

    base_failed marks texts of fewer than 10 words, or with over 20 % of their
    words in repeated windows of five; kept needs that to be false and a score
    of ``least_score`` or more. A text without words has score 0 and fails.
    """
    buckets = bucket_count(docs, text)
    # Id and text together tell rows apart; ids alone may be null or repeated.
    keyed = docs.select(F.col(id).alias("_id"), F.xxhash64(text).alias("_key"), F.col(text).alias("_text"))
    scores = mean_ratios(keyed, log_ratios(docs, trusted, buckets, id, text), buckets)
    texts = with_windows(with_hashes(with_words(keyed, "_text")))
    lines = F.filter(F.split("_text", "\n", -1), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    measured = texts.select(
        F.col("_id").alias(id),
        "_key",
        F.size("_words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.coalesce(F.char_length(F.regexp_replace("_text", "[^#*$%&|<>]+", "")), F.lit(0)).cast("bigint").alias("n_symbols"),
        F.coalesce(F.transform(F.array(lines), lambda own: F.size(own) - F.size(F.array_distinct(own)))[0], F.lit(0)).cast("bigint").alias("n_dup_lines"),
        repeated_words().cast("bigint").alias("n_repeat_words"),
    )
    same = measured[id].eqNullSafe(scores["_id"]) & (measured["_key"] == scores["_key"])
    scored = measured.join(scores, same, "left").drop("_id", "_key").withColumn("score", F.coalesce("score", F.lit(0.0)))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    columns = [c for c in scored.columns if c != "score"]
    return scored.select(*columns, failed.alias("base_failed"), "score", (~failed & (F.col("score") >= least_score)).alias("kept"))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules over all ``documents``; those labelled as good are the trusted text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return quality_rules(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1"))
