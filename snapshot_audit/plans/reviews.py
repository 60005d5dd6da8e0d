"""Owner reviews of lake tables and a retirement model learned from them.

Owners decide per table whether it is migrated or retired. Review rows name
tables loosely (case, surrounding spaces), so a table's identity is its
trimmed, lower-cased database and table name; the latest review counts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_audit.operators.bag import bag_union
from snapshot_audit.operators.scalar import attach_scalars
from snapshot_audit.plans.catalog import catalog_tables
from snapshot_audit.plans.commits import TABLE, scan_commit_history
from snapshot_audit.sources import (
    read_metastore_tables,
    read_table_descriptions,
    read_table_reviews,
    read_txn_log_lines,
)


def identity(name: Column) -> Column:
    """Name trimmed of white space (any Unicode space) at both ends, lower-cased."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def latest_review_decisions(reviews: DataFrame) -> DataFrame:
    """Current decision per table identity: latest review by time, then review id."""
    r = reviews.select(
        identity(F.col("db_name")).alias("db_name"),
        identity(F.col("table_name")).alias("table_name"),
        "review_id", "decision", "reviewer", "reviewed_at",
    )
    agg = r.groupBy(*TABLE).agg(
        F.max_by(F.struct("decision", "reviewer", "reviewed_at"), F.struct("reviewed_at", "review_id")).alias("l"),
        F.count(F.lit(1)).alias("reviews"),
    )
    return agg.select(*TABLE, "l.decision", "l.reviewer", "l.reviewed_at", "reviews")


def run_latest_review_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_review_decisions(read_table_reviews(spark, data_dir))


# -- retirement model ------------------------------------------------------------

NUMERIC_FEATURES = ["has_history", "log_recent_90", "log_writers", "log_age_days", "idle_days"]
ROWS_PER_TRAINING_PARTITION = 200_000
DAY_S = 86400.0


def creation_times(descriptions: DataFrame) -> DataFrame:
    """(_db, _t, created_at) of each table whose description names its creation time; NULL if that is unreadable.

    Details follow the columns, so of equally named rows the last one is the detail.
    """
    found = descriptions.where(F.col("col_name") == "Created Time").groupBy(
        F.col("db_name").alias("_db"), F.col("table_name").alias("_t")
    ).agg(F.max_by("data_type", "pos").alias("created"))
    # Spark parses no names of weekdays, so the text's other parts are put together.
    parts = F.regexp_replace("created", r"^\w+ (\w+ +\d+ [\d:]+) UTC (\d+)$", "$1 $2 Z")
    return found.select("_db", "_t", F.try_to_timestamp(parts, F.lit("MMM d HH:mm:ss yyyy X")).alias("created_at"))


def table_features(metastore: DataFrame, descriptions: DataFrame, lines: DataFrame) -> DataFrame:
    """One feature row per catalog table, from the metastore, the table descriptions and the commit log.

    Times are measured back from the latest commit anywhere in the log, so
    the features do not depend on when the job runs. Tables without any
    commit are idle since their creation, or not at all if that is unknown, too.
    """
    cat = catalog_tables(metastore)
    history = scan_commit_history(lines)
    latest = history.agg(F.max("commit_ts").alias("ref_ts"))
    history = attach_scalars(history, latest)
    back = (F.unix_seconds(F.col("ref_ts")) - F.unix_seconds(F.col("commit_ts"))) / F.lit(DAY_S)
    per_table = history.groupBy(*TABLE).agg(
        F.count(F.lit(1)).alias("commits"),
        F.count_if(back <= 90).alias("recent_90"),
        F.min(back).alias("idle"),
        F.max(back).alias("age"),
        F.count_distinct("user_name").alias("writers"),
    )
    described = attach_scalars(creation_times(descriptions), latest)
    since_created = F.greatest(F.unix_seconds("ref_ts") - F.unix_seconds("created_at"), F.lit(0)) / F.lit(DAY_S)
    # greatest() skips NULL, so an unknown creation time has to be kept apart.
    described = described.select("_db", "_t", F.when(F.col("created_at").isNotNull(), since_created).alias("existed"))
    j = cat.join(
        per_table, (cat["database"] == per_table["db_name"]) & (cat["table"] == per_table["table_name"]), "left"
    ).join(described, (cat["database"] == F.col("_db")) & (cat["table"] == F.col("_t")), "left")

    def log_count(c):
        return F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double"))

    return j.select(
        "database",
        "table",
        (F.coalesce(F.col("commits"), F.lit(0)) > 0).cast("double").alias("has_history"),
        log_count("recent_90").alias("log_recent_90"),
        log_count("writers").alias("log_writers"),
        F.log1p(F.coalesce(F.col("age"), F.lit(0.0))).alias("log_age_days"),
        F.coalesce("idle", "existed", F.lit(0.0)).alias("idle_days"),
    )


def _pipeline() -> Pipeline:
    """Logistic regression on a few activity features.

    Owner decisions are noisy; a small, lightly regularised linear model
    over the strongest signals (no history, commits in the last 90 days,
    writers, age and idle time) ranks tables better out of fold than larger
    models that fit the noise.
    """
    asm = VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.005, maxIter=60, tol=1e-6,
                            standardization=True)
    return Pipeline(stages=[asm, lr])


def table_retirement_model(metastore: DataFrame, descriptions: DataFrame, lines: DataFrame,
                           reviews: DataFrame, folds: int = 5) -> DataFrame:
    """p_retire for every catalog table, out-of-fold for labelled tables.

    Labels: latest decision 'retire' = 1, 'migrate' = 0, pending unlabelled.
    Labelled tables are split into ``folds`` folds by a hash of their
    identity; each fold is scored by a logistic regression trained on the
    other folds. Unlabelled tables are scored by the model trained on all
    labels. Training and scoring are Spark ML jobs over the feature table.
    """
    feats = table_features(metastore, descriptions, lines)
    labels = latest_review_decisions(reviews).where(F.col("decision").isin("retire", "migrate")).select(
        F.col("db_name").alias("_db"), F.col("table_name").alias("_t"),
        (F.col("decision") == "retire").cast("double").alias("label"),
    )
    data = feats.join(
        labels,
        [identity(feats["database"]) == labels["_db"], identity(feats["table"]) == labels["_t"]],
        "left",
    ).withColumn("fold", F.pmod(F.xxhash64(identity(F.col("database")), identity(F.col("table"))), F.lit(folds)))
    data = data.persist()
    labelled = data.where(F.col("label").isNotNull())
    # Reviews are human decisions, so labelled tables are few; fitting on a
    # few large partitions avoids one tiny task per partition per iteration.
    labelled = labelled.coalesce(max(1, -(-labelled.count() // ROWS_PER_TRAINING_PARTITION))).persist()
    parts = []
    for f in range(folds):
        train = labelled.where(F.col("fold") != f)
        test = labelled.where(F.col("fold") == f)
        parts.append(_scored(train, test))
    parts.append(_scored(labelled, data.where(F.col("label").isNull())))
    return bag_union(parts)


def _scored(train: DataFrame, test: DataFrame) -> DataFrame:
    """(database, table, p_retire) of ``test``; without two kinds of decisions to learn from, their share or 0.5."""
    seen = train.agg(F.avg("label").alias("share")).first()["share"]
    if seen in (None, 0.0, 1.0):
        return test.select("database", "table", F.lit(0.5 if seen is None else seen).alias("p_retire"))
    scored = _pipeline().fit(train).transform(test)
    return scored.select("database", "table", vector_to_array("probability")[1].cast("double").alias("p_retire"))


def run_table_retirement_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_retirement_model(
        read_metastore_tables(spark, data_dir),
        read_table_descriptions(spark, data_dir),
        read_txn_log_lines(spark, data_dir),
        read_table_reviews(spark, data_dir),
    )
