"""Token ids of a corpus as wavelet matrices, one per shard.

A shard holds the tokens of a run of documents in ``doc_id`` order as one bit
plane per bit of an id. Between planes the tokens are parted by that bit, zeros
first, so counting ones in the planes answers which token stands at a place,
how often a token occurs before it, and where its k-th occurrence is, without
unpacking the rest. A count of ones for every 512 bits makes these steps short.
Shards are rows of zstd-compressed Parquet files, which any Spark reader opens
and whose commit protocol drops the output of lost or repeated tasks.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from riverbed.llm.tree_bpe import encoder

#: Bits of a plane between two stored counts.
STEP = 512
#: Tokens in a shard (its last document may pass it), and shards in a file.
SHARD_TOKENS, SHARDS_PER_FILE = 1 << 20, 16

SCHEMA = ("part int, shard int, n_tokens long, bits int, doc_ids array<long>, lengths array<int>, "
          "planes binary, counts binary")


class WaveletMatrix:
    """Rank, select and access over a sequence of ``n`` tokens of ``bits`` bits."""

    def __init__(self, n: int, bits: int, planes: bytes, counts: bytes):
        self.n, self.bits = n, bits
        self.planes = np.frombuffer(planes, np.uint8).reshape(bits, -1)
        self.counts = np.frombuffer(counts, "<u4").reshape(bits, -1)
        self.zeros = n - self.counts[:, -1].astype(np.int64)

    @staticmethod
    def build(tokens: np.ndarray, bits: int) -> WaveletMatrix:
        """Planes from the highest bit down; every plane is padded to whole steps."""
        n = len(tokens)
        tokens = tokens.astype(np.uint16 if bits <= 16 else np.uint32)
        steps = max(1, -(-n // STEP))
        planes = np.zeros((bits, steps * STEP // 8), np.uint8)
        counts = np.zeros((bits, steps + 1), "<u4")
        for level in range(bits):
            one = (tokens & tokens.dtype.type(1 << bits - 1 - level)) != 0
            packed = np.packbits(one)
            planes[level, :len(packed)] = packed
            np.cumsum(np.bitwise_count(planes[level]).reshape(steps, -1).sum(1), out=counts[level, 1:])
            tokens = np.concatenate([tokens[~one], tokens[one]])
        return WaveletMatrix(n, bits, planes.tobytes(), counts.tobytes())

    def _ones(self, level: int, at: int) -> int:
        """Ones of a plane before position ``at``."""
        step, rest = divmod(at, STEP)
        start = step * STEP // 8
        ones = int(self.counts[level, step]) + int(np.bitwise_count(self.planes[level, start:start + rest // 8]).sum())
        return ones + (int(self.planes[level, start + rest // 8]) >> 8 - rest % 8).bit_count() if rest % 8 else ones

    def _place(self, level: int, one: bool, k: int) -> int:
        """Position of the ``k``-th (from 0) one or zero of a plane."""
        steps = np.arange(self.counts.shape[1], dtype=np.int64) * STEP
        before = self.counts[level].astype(np.int64) if one else steps - self.counts[level]
        step = int(np.searchsorted(before, k, "right")) - 1
        bits = np.unpackbits(self.planes[level, step * STEP // 8:(step + 1) * STEP // 8])
        return step * STEP + int(np.flatnonzero(bits == one)[k - int(before[step])])

    def access(self, at: int) -> int:
        """The token at position ``at``."""
        token = 0
        for level in range(self.bits):
            one = int(self.planes[level, at // 8]) >> 7 - at % 8 & 1
            ones = self._ones(level, at)
            at = int(self.zeros[level]) + ones if one else at - ones
            token = token << 1 | one
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        for level in range(self.bits):
            a, b = self._ones(level, start), self._ones(level, end)
            if token >> self.bits - 1 - level & 1:
                start, end = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                start, end = start - a, end - b
        return start, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before position ``end`` (everywhere, without one)."""
        if token >> self.bits:
            return 0
        start, end = self._range(token, self.n if end is None else end)
        return end - start

    def select(self, token: int, k: int) -> int:
        """Position of the ``k``-th occurrence of ``token``, from 0."""
        if not 0 <= k < self.rank(token):
            raise IndexError(f"token {token} has no occurrence {k}")
        at = self._range(token, self.n)[0] + k
        for level in reversed(range(self.bits)):
            one = bool(token >> self.bits - 1 - level & 1)
            at = self._place(level, one, at - int(self.zeros[level]) if one else at)
        return at

    def tokens(self) -> np.ndarray:
        """The whole sequence, put together from the lowest plane up."""
        out = np.zeros(self.n, np.uint16 if self.bits <= 16 else np.uint32)
        for level in reversed(range(self.bits)):
            one = np.unpackbits(self.planes[level], count=self.n).astype(bool)
            back = np.empty_like(out)
            zeros = int(self.zeros[level])
            back[~one] = out[:zeros]
            back[one] = out[zeros:] | out.dtype.type(1 << self.bits - 1 - level)
            out = back
        return out.astype(np.uint32)


def _shards(tokenizer_path: str, end_id: int | None, shard_tokens: int):
    def run(batches):
        part, shard = TaskContext.get().partitionId(), 0
        encode = encoder(tokenizer_path)
        bits = max(encode.tokenizer.get_vocab_size() - 1, end_id or 0).bit_length()
        end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
        doc_ids, ids, held = [], [], 0

        def row():
            tokens = np.frombuffer(b"".join(ids), "<u4")
            matrix = WaveletMatrix.build(tokens, bits)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([len(tokens)], pa.int64()),
                 pa.array([bits], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64())),
                 pa.array([[len(x) // 4 for x in ids]], pa.list_(pa.int32())),
                 pa.array([matrix.planes.tobytes()], pa.binary()), pa.array([matrix.counts.tobytes()], pa.binary())],
                names=["part", "shard", "n_tokens", "bits", "doc_ids", "lengths", "planes", "counts"])

        for batch in batches:
            for at in range(0, len(batch), 200):
                piece = batch.slice(at, 200)
                for doc_id, found in zip(piece["doc_id"].to_pylist(), encode.encode(piece["text"].to_pylist())):
                    doc_ids.append(doc_id)
                    ids.append(found + end)
                    held += len(ids[-1]) // 4
                    if held >= shard_tokens:
                        yield row()
                        doc_ids, ids, held, shard = [], [], 0, shard + 1
        if doc_ids:
            yield row()
    return run


def write_shards(docs: DataFrame, path: str, tokenizer_path: str, end_id: int | None = None,
                 shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every whole text and write the ids to ``path`` in ascending ``doc_id`` order.

    ``end_id`` is put behind each document. Null ids come first; rows with the
    same id are ordered by their text. A null or empty text has no tokens but
    the end id. Columns other than ``doc_id`` and ``text`` are ignored; an empty
    table writes a folder without shards.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("tie", F.xxhash64("text"))
    shards = (docs.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
              .mapInArrow(_shards(tokenizer_path, end_id, shard_tokens), SCHEMA))
    shards.write.option("compression", "zstd").option("maxRecordsPerFile", SHARDS_PER_FILE).parquet(path)


def open_shard(row) -> WaveletMatrix:
    """The matrix of one row of the files."""
    return WaveletMatrix(row["n_tokens"], row["bits"], row["planes"], row["counts"])


def _documents(batches):
    for batch in batches:
        for row in batch.to_pylist():
            ids = open_shard(row).tokens().astype("<u4")
            ends = np.cumsum([0, *row["lengths"]])
            view = memoryview(ids).cast("B") if len(ids) else b""
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * len(ends[1:]), pa.int32()), pa.array([row["shard"]] * len(ends[1:]), pa.int32()),
                 pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1], pa.int64()), pa.array(row["lengths"], pa.int64()),
                 pa.array([zlib.crc32(view[4 * a:4 * b]) for a, b in zip(ends, ends[1:])], pa.int64())],
                names=["part", "shard", "doc_id", "at", "n_tokens", "ids_crc32"])


def document_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards back: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` per document.

    ``start`` counts the tokens of all documents before it, ``ids_crc32`` is
    the unsigned checksum of its ids as 32-bit little-endian integers.
    """
    shards = spark.read.schema(SCHEMA).parquet(path)
    sizes = shards.select("part", "shard", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # one row per written partition
    parts = parts.select("part", (F.sum("size").over(W.orderBy("part")) - F.col("size")).alias("before"))
    starts = sizes.join(parts, "part").select(
        "part", "shard", (F.col("before") - F.col("n_tokens") + F.sum("n_tokens").over(
            W.partitionBy("part").orderBy("shard"))).alias("before"))
    docs = shards.mapInArrow(_documents, "part int, shard int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return docs.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """``(part, shard, occurrences)`` of one token, counted on the planes without unpacking them."""
    def run(batches):
        for batch in batches:
            found = pa.array([open_shard(row).rank(token) for row in batch.to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["part"], batch["shard"], found], names=["part", "shard", "occurrences"])
    shards = spark.read.schema(SCHEMA).parquet(path).drop("doc_ids", "lengths")
    return shards.mapInArrow(run, "part int, shard int, occurrences long")
