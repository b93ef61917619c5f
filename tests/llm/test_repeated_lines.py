"""Dropped lines against a plain count, on both ways of dropping, and with filters too small to tell lines apart."""

from __future__ import annotations

import random

import pytest

from riverbed.llm.repeated_lines import without_repeated_lines

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "n_lines string, text string, doc_id long, doc string"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def plain(rows, least, chars, keep_first):
    where = {}
    for i, (_, text, doc_id, _) in enumerate(rows):
        for n, line in enumerate((text or "").split("\n")):
            where.setdefault(key(line), []).append((doc_id is not None, doc_id, n, i))
    gone = {k for k, at in where.items() if len(k) >= chars and len({x[3] for x in at}) >= least}
    out = []
    for _, text, doc_id, doc in rows:
        lines = (text or "").split("\n")
        stays = [key(x) not in gone or keep_first and min(where[key(x)])[:3] == (doc_id is not None, doc_id, n) for n, x in enumerate(lines)]
        out.append((doc_id, "\n".join(x for x, s in zip(lines, stays) if s), doc, len(lines), len(lines) - sum(stays)))
    return sorted(out, key=str)


@pytest.mark.parametrize("chars, keep_first, bits, broadcast", [
    (1, False, 1 << 20, 10 ** 6), (3, True, 1 << 20, 10 ** 6), (1, False, 1 << 15, 0), (3, True, 1 << 20, 0), (0, False, 1 << 20, 10 ** 6)])
def test_equals_a_plain_count(spark, chars, keep_first, bits, broadcast):
    rng = random.Random(7)
    common = ["Menu", " menu\t", "MENÜ", "é", "", "  ", "ab", "all rights reserved \r"]
    text = lambda: "\n".join(rng.choice([*common, *[f"made up {rng.randrange(3000)}"] * 12]) for _ in range(rng.randrange(1, 9)))
    rows = [("x", text(), i, f"d{i % 3}") for i in range(600)] + [("x", None, 700, None), ("x", "", 701, None), ("x", "Menu\nMenu", None, "n")]
    rows += [("x", "copied\nlines " + "long " * 9000, 800 + i, None) for i in range(30)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = without_repeated_lines(docs, 5, chars, keep_first, bits, broadcast)
    assert got.columns == ["text", "doc_id", "doc", "n_lines", "n_dropped"]
    assert sorted(((r.doc_id, r.text, r.doc, r.n_lines, r.n_dropped) for r in got.collect()), key=str) == plain(rows, 5, chars, keep_first)


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert without_repeated_lines(docs).collect() == without_repeated_lines(docs, broadcast=-1).collect() == []
