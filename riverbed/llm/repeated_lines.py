"""Removing lines that many documents share, such as menus, notices and licenses.

Most lines occur once and need no shuffle. Every task keeps two Bloom filters,
one of the lines it has seen once and one of those it has seen again; merged
over all tasks, the second one holds every line of two or more documents. Only
lines found in it are counted exactly, by their digest.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riverbed.llm.staging import staged

#: Bits of each filter: 32 MB in every task, whatever the table's size. Beyond some hundred million
#: different lines they tell less and less apart, and more lines go to the exact count.
BITS = 1 << 28
#: Filters are merged in slices of so many 32-bit words.
SLICE = 1024
#: Repeated lines that are sent to every task, at most (about 100 bytes each); more are joined by document.
BROADCAST = 1 << 18
SPACE = b" \t\n\x0b\x0c\r"


def _lines(text: bytes | None, least: int) -> list[bytes | None]:
    """The digest of each line's key, or None for keys of fewer than ``least`` code points."""
    keys = [line.strip(SPACE).lower() for line in (text or b"").split(b"\n")]
    return [blake2b(key, digest_size=16).digest() if len(key) >= least and (len(key) >= 4 * least or len(key.decode()) >= least) else None
            for key in keys]


def _texts(batches, *others: str):
    """Pieces of a few hundred rows: the texts' lines as digests, and the other columns."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            yield part["text"].cast(pa.binary()).to_pylist(), *[part[c] for c in others]


def _probes(digests: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that each digest has in a filter."""
    halves = digests.view("<u8").reshape(-1, 2) & np.uint64(bits - 1)
    return halves[:, 0], halves[:, 1]


def _holds(bitmap: np.ndarray, digests: np.ndarray) -> np.ndarray:
    found = np.ones(len(digests), bool)
    for at in _probes(digests, 32 * len(bitmap)):
        found &= (bitmap[at >> np.uint64(5)] >> (at & np.uint64(31)).astype(np.uint32) & np.uint32(1)).astype(bool)
    return found


def _put(bitmap: np.ndarray, digests: np.ndarray) -> None:
    for at in _probes(digests, 32 * len(bitmap)):
        np.bitwise_or.at(bitmap, at >> np.uint64(5), np.uint32(1) << (at & np.uint64(31)).astype(np.uint32))


def _digests(found: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(found), "S16")


def _seen(bits: int, least: int):
    """Both filters of a task, as rows of their words that aren't zero."""
    def run(batches):
        once, again = np.zeros(bits // 32, np.uint32), np.zeros(bits // 32, np.uint32)
        for texts, in _texts(batches):
            found = _digests([key for text in texts for key in {*_lines(text, least)} - {None}])
            lines, count = np.unique(found, return_counts=True)
            _put(again, lines[(count > 1) | _holds(once, lines)])
            _put(once, lines)
        words = np.flatnonzero(once)
        for at in np.split(words, np.flatnonzero(np.diff(words // SLICE)) + 1) if len(words) else []:
            yield pa.RecordBatch.from_pydict({
                "slice": pa.array([at[0] // SLICE], pa.int32()), "words": [(at % SLICE).astype("<u2").tobytes()],
                "once": [once[at].tobytes()], "again": [again[at].tobytes()]})
    return run


def _merge(batches):
    """One filter from those of all tasks: what two tasks have seen once was seen again."""
    slices: dict[int, np.ndarray] = {}
    for batch in batches:
        for row in batch.to_pylist():
            once, again = slices.setdefault(row["slice"], np.zeros((2, SLICE), np.uint32))
            at, new = np.frombuffer(row["words"], "<u2"), np.frombuffer(row["once"], np.uint32)
            again[at] |= np.frombuffer(row["again"], np.uint32) | once[at] & new
            once[at] |= new
    for number, (_, again) in slices.items():
        if again.any():
            yield pa.RecordBatch.from_pydict({"slice": pa.array([number], pa.int32()), "again": [again.tobytes()]})


def suspected_lines(docs: DataFrame, least_chars: int = 1, bits: int = BITS) -> Broadcast:
    """A filter that holds the digest of every line that two or more rows of ``docs`` have, and few others."""
    parts = docs.select("text").mapInArrow(_seen(bits, least_chars), "slice int, words binary, once binary, again binary")
    merged = parts.repartition("slice").mapInArrow(_merge, "slice int, again binary").toArrow()
    bitmap = np.zeros((bits // 32 // SLICE, SLICE), np.uint32)
    for number, words in zip(merged["slice"].to_pylist(), merged["again"].to_pylist()):
        bitmap[number] = np.frombuffer(words, np.uint32)
    return docs.sparkSession.sparkContext.broadcast(bitmap.reshape(-1))


def _found(lines: list[list[bytes | None]], suspects: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suspected lines of several texts: their digests, the text that each is in and its place there."""
    keys = _digests([key for text in lines for key in text if key])
    at = [(i, n) for i, text in enumerate(lines) for n, key in enumerate(text) if key]
    row, place = np.array(at, np.int64).reshape(-1, 2).T
    kept = _holds(suspects, keys)
    return keys[kept], row[kept], place[kept]


def _binary(keys: np.ndarray) -> pa.Array:
    return pa.array([key.ljust(16, b"\0") for key in keys.tolist()], pa.binary())  # numpy cuts zeros off the end


def _counted(suspects: Broadcast, least: int):
    """Suspected lines of each piece of the table: in how many of its documents, and the first place."""
    def run(batches):
        for texts, ids in _texts(batches, "doc_id"):
            keys, row, place = _found([_lines(text, least) for text in texts], suspects.value)
            if not len(keys):
                continue
            known = ids.fill_null(np.iinfo(np.int64).min).to_numpy()[row]
            order = np.lexsort((place, row, known, keys))
            keys, row, place = keys[order], row[order], place[order]
            new = np.r_[True, keys[1:] != keys[:-1]]
            starts = np.flatnonzero(new)
            documents = np.add.reduceat(new | np.r_[True, row[1:] != row[:-1]], starts, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([_binary(keys[starts]), ids.take(pa.array(row[starts])), pa.array(place[starts]), pa.array(documents)],
                                             names=["key", "doc_id", "place", "n"])
    return run


def _placed(suspects: Broadcast, least: int):
    """Every place of a suspected line."""
    def run(batches):
        for texts, docs, ids in _texts(batches, "doc", "doc_id"):
            keys, row, place = _found([_lines(text, least) for text in texts], suspects.value)
            row = pa.array(row)
            yield pa.RecordBatch.from_arrays([_binary(keys), docs.take(row), ids.take(row), pa.array(place)], names=["key", "doc", "doc_id", "place"])
    return run


def repeated_lines(docs: DataFrame, least_documents: int = 10, least_chars: int = 1, bits: int = BITS,
                   suspects: Broadcast | None = None) -> DataFrame:
    """``(key, n_documents, first)`` of every line in at least so many documents.

    ``key`` is the digest of the line without white space at its ends and with
    A-Z in lower case; ``first`` the smallest ``(doc_id, place)`` that has it.
    """
    suspects = suspects or suspected_lines(docs, least_chars, bits)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _counted(suspects, least_chars), "key binary, doc_id long, place long, n long")
    return rows.groupBy("key").agg(F.sum("n").alias("n_documents"), F.min(F.struct("doc_id", "place")).alias("first")).where(
        F.col("n_documents") >= least_documents)


def without_repeated_lines(docs: DataFrame, least_documents: int = 10, least_chars: int = 1, keep_first: bool = False,
                           bits: int = BITS, broadcast: int = BROADCAST) -> DataFrame:
    """``docs`` without the lines that at least ``least_documents`` of its rows share; adds ``n_lines`` and ``n_dropped``.

    Lines end at ``\\n`` and compare without white space at their ends and
    without regard to the case of A-Z. Lines of fewer than ``least_chars`` code
    points always stay. With ``keep_first`` the first occurrence stays too: the
    one in the smallest ``doc_id``, nulls first, and there the topmost; rows
    with the same id all keep it. A null or empty text is one empty line, and a
    text that loses every line becomes empty. Repeated rows count as documents
    of their own. Other columns pass unchanged, but columns named ``n_lines`` or
    ``n_dropped`` are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    suspects = suspected_lines(docs, least_chars, bits)
    known = staged(repeated_lines(docs, least_documents, least_chars, bits, suspects), "repeated-lines")
    names = docs.columns
    schema = StructType([*docs.schema.fields, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])

    def rewritten(columns: list[pa.Array], gone) -> pa.RecordBatch:
        """The rows without the lines for which ``gone(row, text)`` holds true."""
        columns, at = list(columns), names.index("text")
        texts, sizes, dropped = [], [], []
        for row, text in enumerate(columns[at].cast(pa.binary()).to_pylist()):
            lines, out = (text or b"").split(b"\n"), gone(row, text)
            texts.append(b"\n".join(line for line, drop in zip(lines, out) if not drop))
            sizes.append(len(lines))
            dropped.append(sum(out))
        columns[at] = pa.array(texts, pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([*columns, pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64())], names=schema.names)

    if known.count() <= broadcast:
        sent = known.select("key", "first.*").toArrow().to_pydict()
        first = docs.sparkSession.sparkContext.broadcast(dict(zip(sent["key"], zip(sent["doc_id"], sent["place"]))))

        def by_key(batches):
            for batch in batches:
                ids = batch["doc_id"].cast(pa.int64()).to_pylist()
                yield rewritten(batch.columns, lambda row, text: [
                    key in first.value and not (keep_first and first.value[key] == (ids[row], n))
                    for n, key in enumerate(_lines(text, least_chars))])
        return docs.mapInArrow(by_key, schema)

    # too many lines to send: look up where they are, then bring the places to their texts
    doc = F.sha2(F.concat_ws(" ", F.col("doc_id").cast("string"), F.lit("|"), "text"), 256)
    rows = docs.select(doc.alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    places = rows.mapInArrow(_placed(suspects, least_chars), "key binary, doc string, doc_id long, place long").join(known, "key")
    if keep_first:
        places = places.where(~F.struct("doc_id", "place").eqNullSafe(F.col("first")))
    places = places.groupBy("doc").agg(F.collect_set("place").alias("places"))

    def by_place(batches):
        for batch in batches:
            places = [set(found or ()) for found in batch["places"].to_pylist()]
            yield rewritten(batch["row"].flatten(), lambda row, text: [n in places[row] for n in range((text or b"").count(b"\n") + 1)])
    return docs.select(doc.alias("doc"), F.struct("*").alias("row")).join(places, "doc", "left").select("row", "places").mapInArrow(by_place, schema)
