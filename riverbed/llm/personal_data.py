"""Personal data in text: patterns propose, checksums confirm, context adjusts.

Every kind has a pattern, a validator and a base score. Words near a match that
speak of its kind raise the score, words that speak of something else lower it.
Matches of the four base kinds are reported whatever their score; the other
kinds must reach ``threshold``.
"""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.staging import returning_memory


class Span(NamedTuple):
    """A match, in code points with an exclusive end."""

    kind: str
    start: int
    end: int
    score: float


BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "secret")

# what follows an email address's local part, from its @ on
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
# a long value assigned to something, and the names that make it a secret
_ASSIGNED = re.compile(r"""[:=]\s{0,3}["'`]?([A-Za-z0-9+/_.-]{16,}=*)""")
_SECRET_NAME = re.compile(r"""(?:token|secret|passw(?:or)?d|pwd|(?:api|access|private|auth)[_ -]?key)["'`]?\s{0,3}\Z""", re.IGNORECASE)
_DIGIT = re.compile("[0-9]")

#: Score of a confirmed match without context.
_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "ssn": 0.3, "secret": 0.8}
#: Words that make a kind likelier when they stand near a match, and words that make any kind less likely.
_FOR = {
    "email": {"email", "mail", "contact", "write"},
    "ip": {"ip", "address", "host", "server"},
    "card": {"card", "credit", "visa", "payment"},
    "phone": {"phone", "call", "tel", "mobile", "fax"},
    "iban": {"iban", "account", "bank", "transfer"},
    "ssn": {"ssn", "social", "security"},
    "secret": {"auth", "login", "credentials"},
}
_AGAINST = {"version", "isbn", "example", "order", "serial"}
_WORD = re.compile(r"[a-z]+")


def luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod_97(account: str) -> bool:
    """The check digits of international bank accounts."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str):
    done = 0
    at = _DOMAIN.search(text)
    while at:
        before = text[done:at.start()]
        start = done + len(before.rstrip(_LOCAL))
        if start < at.start():
            yield start, at.end()
            done = at.end()
        else:
            done = at.start() + 1
        at = _DOMAIN.search(text, done)


def _ibans(text: str):
    """Accounts by their longest end that the check digits confirm: a word or number behind one may look like a part of it."""
    m = _IBAN.search(text)
    while m:
        done, end = m.start() + 1, m.end()
        while end > m.start():
            account = text[m.start():end].replace(" ", "")
            if 15 <= len(account) <= 34 and mod_97(account):
                yield m.start(), end
                done = end
                break
            end = text.rfind(" ", m.start(), end)
        m = _IBAN.search(text, done)


def random_looking(value: str) -> bool:
    """Letters and digits mixed, with few repeats: what generated keys look like and words or numbers don't."""
    digits = sum(c.isdigit() for c in value)
    return 2 <= digits <= len(value) - 2 and len(set(value.lower())) >= 8


def _proposed(text: str):
    """Confirmed matches by kind, each kind from left to right."""
    if "@" in text:
        yield from (("email", *m) for m in _emails(text))
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in m[0].split("."))):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                yield "phone", *m.span()
    yield from (("iban", *m) for m in _ibans(text))
    for m in _SSN.finditer(text):
        yield "ssn", *m.span()
    for m in _ASSIGNED.finditer(text):
        if _SECRET_NAME.search(text, max(0, m.start() - 24), m.start()) and random_looking(m[1]):
            yield "secret", *m.span(1)


def find_spans(text: str | None, threshold: float = 0.5, window: int = 40) -> list[Span]:
    """Spans of personal data, by kind and start; ``window`` characters on either side are a match's context."""
    found = []
    for kind, start, end in _proposed(text or ""):
        near = set(_WORD.findall((text[max(0, start - window):start] + " " + text[end:end + window]).lower()))
        score = _SCORES[kind] + 0.3 * bool(near & _FOR[kind]) - 0.2 * bool(near & _AGAINST)
        score = round(min(1.0, max(0.0, score)), 2)
        if kind in BASE_KINDS or score >= threshold:
            found.append(Span(kind, start, end, score))
    return found


def mask(text: str | None, spans: list[Span]) -> str | None:
    """Replace every span by its kind in angle brackets; spans that overlap become one, named by the first."""
    if not spans:
        return text
    out, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s.start, -s.end)):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def _found(batches):
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            spans = [find_spans(text.as_py()) for text in part["text"]]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array([[s._asdict() for s in row] for row in spans], _SPANS)], names=["doc_id", "spans"])


def personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for every row: an array of ``(kind, start, end, score)``, empty for a null or clean text.

    Columns other than ``doc_id`` and ``text`` are ignored; repeated rows stay.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _found, "doc_id long, spans array<struct<kind:string,start:int,end:int,score:double>>")


def personal_data_summary(docs: DataFrame) -> DataFrame:
    """Counts of the base kinds, a digest of their spans and all spans as text, for every row.

    Spans are written ``kind:start:end``, by kind and start, with commas between.
    """
    written = lambda x: F.concat_ws(",", F.transform(x, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return personal_data(docs).select("doc_id", *map(count, BASE_KINDS), F.sha2(written(base), 256).alias("base_sha256"),
                                      written(F.col("spans")).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; all other columns stay, except that
    a column ``n_chars`` is counted anew."""
    text_at = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [mask(t, find_spans(t)) for t in part["text"].to_pylist()]
                yield part.set_column(text_at, "text", pa.array(texts, part.schema.field("text").type))
    masked = docs.mapInArrow(returning_memory(run), docs.schema)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)
