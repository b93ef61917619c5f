"""The operators applied to a folder of tables.

Each function takes ``(spark, data_dir)`` and returns one row per document
unless it says otherwise. Tokenizer files are read from the folder that the
environment variable ``TOKENIZER_DIR`` names, which every executor must reach.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.heap_means import cluster_vectors
from riverbed.llm.lsh_forest import near_duplicates
from riverbed.llm.merkle import fold, merkle_manifest, row_digest
from riverbed.llm.personal_data import personal_data_summary
from riverbed.llm.posting_lists import nearest_neighbours
from riverbed.llm.quality import score_quality, train_quality
from riverbed.llm.repeated_lines import without_repeated_lines
from riverbed.llm.sentence_spans import remove_repeated_sentences
from riverbed.llm.string_tiling import leaked_items
from riverbed.llm.token_counts import count_tokens
from riverbed.llm.toxicity import score_toxicity, train_toxicity
from riverbed.llm.tree_bpe import round_trip_digests
from riverbed.llm.wavelet import document_index, write_shards
from riverbed.session import checkpoint_root, scratch_dir, table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as wavelet-matrix shards and read back each one's place, length and checksum."""
    path = scratch_dir(spark, "token-shards")
    write_shards(table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return document_index(spark, path)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one to keep."""
    return near_duplicates(table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without the sentences that an earlier document has."""
    return remove_repeated_sentences(table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded from them."""
    return round_trip_digests(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors of every 50th vector, one row each."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, one row for each item, with the share of it that they cover."""
    return leaked_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).drop("text_key")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over the context limit.

    Counts stay in one folder below ``spark.checkpoint.dir``: later runs encode only texts that are new.
    """
    cache = f"{checkpoint_root(spark)}/riverbed/token-counts"
    return count_tokens(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), cache)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    return personal_data_summary(table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, by a classifier fitted on the labelled ones."""
    docs = table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity(docs, table(spark, data_dir, "labels")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality, by a classifier fitted on the labelled ones."""
    docs = table(spark, data_dir, "documents")
    return score_quality(docs, train_quality(docs, table(spark, data_dir, "labels")))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in the Merkle tree of all documents, and an audit in which one in seven was altered.

    The altered copies count one character more; their leaves no longer fold to the root.
    """
    docs = table(spark, data_dir, "documents")
    digest = lambda n_chars: row_digest("doc_id", "source", "lang", n_chars, "text")
    altered = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    leaves = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("leaf"),
                         F.when(altered, digest(F.col("n_chars") + 1)).alias("altered"))
    manifest = merkle_manifest(leaves)
    siblings = F.transform("proof", lambda level: F.concat(level["left"], level["right"]))
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        fold(F.coalesce("altered", "leaf"), "proof").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines that ten or more documents share: lines before, lines dropped, digest of the rest."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's cluster among 40, its distance to the centroid, and the clusters' spread."""
    return cluster_vectors(table(spark, data_dir, "embeddings"))
