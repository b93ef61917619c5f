"""Splitting labelled documents into training and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are never learnt: CRC-32 of the id as text, modulo 4, is 2."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def training_labels(labels: DataFrame, column: str) -> DataFrame:
    """``(label_id, label)`` of all labelled documents that aren't held out."""
    return (labels.select(F.col("doc_id").alias("label_id"), F.col(column).cast("int").alias("label"))
            .where(F.col("label_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("label_id")))
            .dropDuplicates(["label_id"]))


def training_texts(docs: DataFrame, labels: DataFrame, column: str, sample: int) -> DataFrame:
    """``(label_id, label, text)`` of labelled documents that aren't held out, at most ``sample`` of either label.

    ``labels`` has ``doc_id`` and ``column`` (0 or 1). The sample is the same in
    every run. Its size is bounded, so it travels to the texts, not they to it.
    """
    known = training_labels(labels, column)
    first = lambda label: known.where(F.col("label") == label).orderBy(F.xxhash64("label_id"), "label_id").limit(sample)
    chosen = first(0).unionByName(first(1))
    texts = docs.select("doc_id", "text")
    return texts.join(F.broadcast(chosen), texts["doc_id"] == chosen["label_id"]).select("label_id", "label", "text")
