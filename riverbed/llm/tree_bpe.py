"""BPE encoding by tree concatenation, and decoding.

A text is halved again and again, wherever the middle falls. The pieces are
encoded on their own, and neighbours are put together by re-encoding a window
around their joint. The window grows until its outermost tokens on both sides
are those that the pieces had before: from there on the pieces' tokens are
those of the whole text, because a BPE encoding is right if every pair of
adjacent tokens is. Pieces of ordinary texts come from the words that a worker
has encoded before; those of very long texts are encoded in parallel threads.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.staging import returning_memory

#: Runs that one worker keeps encoded before it starts anew (about 200 bytes each), unless told otherwise.
MEMORY = 800_000
#: Characters from which on a text is encoded in threads, and is too long for its words to be kept.
LONG, THREADS = 1 << 20, 4
_LETTERS = "".join(c for c in map(chr, range(0x100)) if c.isalpha() and c not in "ªµº")
_WORD = re.compile(f"[{_LETTERS}]+")
#: A mark between a letter and white space: the rules part it from the word, so it may stand alone.
_MARKS = re.compile(r"([.,!?;:])(?<=[a-zß-öø-ÿ].)(?= )")
_COMBINING = re.compile("[\u0300-\u036f]")


class TreeEncoder:
    """Encodes whole texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    ``path`` names a tokenizer file of the tokenizers library whose rules split
    at white space and drop it. ``piece_chars`` is the longest piece that is
    encoded in one go, ``memory`` the number of runs without white space that
    are kept encoded. Ids are returned as little-endian unsigned integers of 32
    bits, one behind the other.
    """

    def __init__(self, path: str, piece_chars: int = 1024, memory: int = MEMORY):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.piece_chars, self.memory = piece_chars, memory
        size = self.tokenizer.get_vocab_size()
        self.surface = [self.tokenizer.decode([i], skip_special_tokens=False) for i in range(size)]
        normal = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        self.letters = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(normal(c))[0][0] for c in _LETTERS}
        same = normal("Aa") == normal("aa")  # only rules that ignore case let it go before them
        self.lower = bytes(i + 32 * (same and 65 <= i <= 90) for i in range(256))
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = {*special, *(s.encode().translate(self.lower).decode() for s in special)}
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text, run by run; a null counts as an empty text. Long runs and very long texts go by halves."""
        known = self._known
        if len(known) > self.memory:
            known.clear()
        whole = {i: self.encode_text(text) for i, text in enumerate(texts) if text and len(text) > LONG}
        split = [self._runs("" if i in whole else text or "") for i, text in enumerate(texts)]
        found = [list(map(known.get, runs)) for runs in split]
        gaps = [[i for i, ids in enumerate(parts) if ids is None] for parts in found]
        long, rest = {}, []
        for run in {runs[i] for runs, gap in zip(split, gaps) for i in gap}:
            if len(run) > self.piece_chars:
                long[run] = self.encode_text(run)
            elif _WORD.fullmatch(run):  # the rules change Latin letters one by one and never part them
                ids = [t.id for t in self.tokenizer.model.tokenize(run.translate(self.letters))]
                known[run] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                rest.append(run)
        known.update(zip(rest, self._library(rest)))
        for runs, parts, gap in zip(split, found, gaps):
            for i in gap:
                parts[i] = long[runs[i]] if runs[i] in long else known[runs[i]]
        return [whole[i] if i in whole else b"".join(parts) for i, parts in enumerate(found)]

    def _library(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)] if texts else []

    def _runs(self, text: str) -> list[str]:
        """The text's unsplit runs, in a form that repeats as often as it can and has the same ids."""
        text = text.replace("\n", " ").replace("\t", " ").replace("\r", " ")
        plain = text
        if text.isascii() or not _COMBINING.search(text):  # else a small letter might join the mark behind it
            plain = text.encode("utf-8", "surrogatepass").translate(self.lower).decode("utf-8", "surrogatepass")
        if not any(s in plain for s in self.special):  # small letters may spell a special token, too
            text = _MARKS.sub(r" \1", plain)
        return text.split(" ")

    def encode_text(self, text: str) -> bytes:
        """Ids of one text, by halves."""
        n = 1
        while len(text) > n * self.piece_chars:
            n *= 2
        cuts = [len(text) * i // n for i in range(n + 1)]
        pieces = [text[a:b] for a, b in zip(cuts, cuts[1:])]
        if len(text) > LONG:
            with ThreadPoolExecutor(THREADS) as pool:
                batches = pool.map(self._library, (pieces[i:i + 64] for i in range(0, n, 64)))
                encoded = [ids for batch in batches for ids in batch]
        else:
            encoded = self.encode(pieces)
        parts = list(zip(cuts, cuts[1:], encoded))
        while len(parts) > 1:  # neighbours in the tree, level by level
            parts = [self._join(text, *parts[i:i + 2]) for i in range(0, len(parts), 2)]
        return parts[0][2]

    def _join(self, text: str, left: tuple, right: tuple) -> tuple:
        """One part from two neighbours, each ``(start, end, ids)``."""
        (start, cut, before), (_, end, after) = left, right
        width = 12
        while True:
            low, high = max(start, cut - width), min(end, cut + width)
            if low > start:  # words settle sooner when whole
                low = text.find(" ", low, cut) + 1 or low
            if high < end:
                high = max(text.rfind(" ", cut, high), cut) if " " in text[cut:high] else high
            a, both, b = self._library([text[low:cut], text[low:high], text[cut:high]])
            if ((low == start or a and before.endswith(a) and both[:4] == a[:4])
                    and (high == end or b and after.startswith(b) and both[-4:] == b[-4:])):
                return start, end, before[:len(before) - len(a)] + both + after[len(b):]
            width *= 2

    def decode(self, ids: bytes) -> str:
        """Text of ids, as the library's ``decode(ids, skip_special_tokens=False)`` gives it."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(numbers, skip_special_tokens=False)
        return " ".join([self.surface[i] for i in numbers])  # without a decoder, tokens stand with spaces between


@lru_cache(maxsize=2)
def encoder(path: str, piece_chars: int = 1024, memory: int = MEMORY) -> TreeEncoder:
    """One encoder per worker process and file."""
    return TreeEncoder(path, piece_chars, memory)


def encode_documents(docs: DataFrame, tokenizer_path: str, piece_chars: int = 1024) -> DataFrame:
    """``(doc_id, ids)`` for every row; ``ids`` is binary, 32 bits a token, little-endian.

    A null or empty text has no tokens. Repeated rows stay, and columns other
    than ``doc_id`` and ``text`` are ignored. The tokenizer file must be
    readable at ``tokenizer_path`` on every executor.
    """
    def run(batches):
        encode = encoder(tokenizer_path, piece_chars).encode
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(encode(part["text"].to_pylist()), pa.binary())],
                                                 names=["doc_id", "ids"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(doc_id, ids, text)`` from ``(doc_id, ids)``; null or empty ids give an empty text."""
    def run(batches):
        decode = encoder(tokenizer_path).decode
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [decode(ids or b"") for ids in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])
    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def tokenize_documents(docs: DataFrame, tokenizer_path: str, memory: int = 100_000) -> DataFrame:
    """``(doc_id, n_tokens, ids, text)`` for every row: the ids, and the text decoded from them.

    One pass of one worker does both. ``memory`` is small, for jobs whose
    workers hold other models too.
    """
    def run(batches):
        tokens = encoder(tokenizer_path, memory=memory)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                ids = [tokens.encode_text(text or "") for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array(map(tokens.decode, ids), pa.string())], names=["doc_id", "n_tokens", "ids", "text"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        returning_memory(run), "doc_id long, n_tokens long, ids binary, text string")


def round_trip_digests(docs: DataFrame, tokenizer_path: str, piece_chars: int = 1024) -> DataFrame:
    """Encode and decode every text and return ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``.

    Both digests are lower-case hex, of the ids as 32-bit little-endian integers
    and of the decoded text in UTF-8. The ids and the text of one document at a
    time are in memory; neither is shuffled.
    """
    def run(batches):
        tokens = encoder(tokenizer_path, piece_chars)
        for batch in batches:
            n, of_ids, of_text = [], [], []
            for text in batch["text"]:
                ids = tokens.encode_text(text.as_py() or "")
                n.append(len(ids) // 4)
                of_ids.append(hashlib.sha256(ids).hexdigest())
                of_text.append(hashlib.sha256(tokens.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(of_ids), pa.array(of_text)],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
