"""Number of tokens of every text, without keeping any token.

Batches are cut by bytes, long texts at boundaries that no token crosses, and
each different run of a batch is encoded once. Workers return lengths only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_audit.llm.units import ANY_SPACE, ONLY_SPACE, batch_encoder, cut_runs
from snapshot_audit.llm.words import flat, pieces

TOKENIZER = "word_bpe_49k.json"
#: Bytes of text that a worker cuts at once, and bytes that it encodes at once.
BATCH_BYTES, CALL_BYTES = 1 << 24, 1 << 19
#: Tokens beyond which a text does not fit into one training sequence.
LIMIT = 2048


def token_counts(docs: DataFrame, tokenizer_file: str = TOKENIZER, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) for every row of ``docs``, repeated and null ids included.

    Null and empty texts have no bytes and no tokens. No text is shortened, and
    strings of special tokens count as the tokenizer counts them by default.
    """
    pieced = tokenizer_file.endswith(".model")

    def run(batches):
        encode = batch_encoder(tokenizer_file)

        def lengths(runs: pa.Array):
            for part in pieces(pa.record_batch([runs], ["run"]), "run", CALL_BYTES, CALL_BYTES):
                texts = part.column(0).to_pylist()
                # A piece model puts a space before every text by itself.
                yield from map(len, encode([t[1:] for t in texts] if pieced else texts))

        for whole in batches:
            for batch in pieces(whole, "text", BATCH_BYTES, whole.num_rows):
                texts = batch.column("text").fill_null("").cast(pa.large_string())
                sizes = np.diff(flat(texts)[1])
                if pieced:
                    texts = pa.compute.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
                runs, begins = cut_runs(texts, ONLY_SPACE if pieced else ANY_SPACE)
                each = np.fromiter(lengths(runs.dictionary), np.int64, len(runs.dictionary))
                upto = np.concatenate([[0], np.cumsum(each[runs.indices.to_numpy()])])
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes), pa.array(np.diff(upto[begins]))], ["id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id)


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of all ``documents``, and whether they exceed one training sequence."""
    counts = token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
