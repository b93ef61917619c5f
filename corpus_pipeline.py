"""From raw documents to training tokens, stage by stage.

Toxic documents go first, then all but one of each group of near duplicates,
then documents that hold a benchmark item. Personal data in what is left is
masked, and the texts are encoded. Every stage writes its result, so a failed
run costs the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbed.llm.lsh_forest import without_near_duplicates
from riverbed.llm.personal_data import mask_personal_data
from riverbed.llm.queries import tokenizer_file
from riverbed.llm.staging import staged
from riverbed.llm.string_tiling import without_leaks
from riverbed.llm.toxicity import train_toxicity, without_toxic
from riverbed.llm.tree_bpe import tokenize_documents
from riverbed.session import table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier lets pass."""
    return without_toxic(docs, train_toxicity(docs, table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: texts that share 80 % of their shingles or more."""
    return without_near_duplicates(docs, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, table(spark, data_dir, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in the text replaced by its kind."""
    return mask_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, the token ids (32 bits each, little-endian) and the text decoded from them."""
    return tokenize_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_people),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
