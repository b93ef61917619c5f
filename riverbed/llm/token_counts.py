"""Token counts of whole texts, kept in a cache keyed by content and tokenizer.

The cache is a Parquet table of ``(tokenizer, digest, n_tokens)``: the SHA-256
of the tokenizer's file and of the content. Only contents that the cache lacks
are encoded, each once, however often they occur, and their counts are
appended for the next run.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed import fs

SCHEMA = "digest binary, n_tokens long, tokenizer string"


@lru_cache(maxsize=2)
def _counter(path: str):
    """A function from texts to their numbers of tokens, without begin, end or padding."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _counts(path: str):
    def run(batches):
        count = _counter(path)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                yield pa.RecordBatch.from_arrays(
                    [part["digest"], pa.array(count(part["content"].to_pylist()), pa.int64())], names=["digest", "n_tokens"])
    return run


def tokenizer_version(path: str) -> str:
    """Names a tokenizer by the SHA-256 of its file, so that a changed file starts a new set of counts."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, limit: int = 4096) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    ``tokenizer_path`` names a file of the sentencepiece (``.model``) or the
    tokenizers library (``.json``), readable on the driver and every executor.
    ``cache_path`` is a folder that this function appends to; it need not exist.
    The content's only normal form is that a null text counts as an empty one:
    any further change could alter a count. Repeated rows each get their row.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer_path)
    content = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("content"))
    content = content.withColumn("digest", F.unhex(F.sha2("content", 256)))

    def cached() -> DataFrame:
        return spark.read.schema(SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)

    # copies meet in the map tasks first, so a content with a third of the rows is shuffled once per task
    missing = content.select("digest", "content").dropDuplicates(["digest"])
    if fs.list_names(spark, cache_path):
        missing = missing.join(cached().select("digest"), "digest", "left_anti")
    (missing.mapInArrow(_counts(tokenizer_path), "digest binary, n_tokens long")
     .withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache_path))

    counts = cached().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))  # two runs may have appended the same
    rows = content.select("doc_id", F.octet_length("content").cast("long").alias("n_bytes"), "digest")
    return rows.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
