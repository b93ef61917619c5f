"""Repeated passages and leaked test items, in texts of made-up words."""

from __future__ import annotations

import random

import pytest

from riverbed.llm.sentence_spans import remove_repeated_sentences
from riverbed.llm.string_tiling import leaked_items, tiled_words, without_leaks


def prose(rng, n):
    """Made-up words; about every tenth ends a sentence."""
    return [f"{rng.choice('bcdfgh')}{rng.randrange(10 ** 6)}" + rng.choice([".", *[""] * 9]) for _ in range(n)]


def test_pasted_passages_are_removed_once(spark):
    rng = random.Random(5)
    rows = []
    for i in range(0, 300, 2):  # every two documents share 51 words, pasted anywhere
        passage = prose(rng, 51)
        for k in (i, i + 1):
            host = prose(rng, 200)
            at = rng.randrange(200)
            rows.append((k, " ".join(host[:at] + passage + host[at:]), 1))
    clean = [(1000 + i, " ".join(prose(rng, 300)), 1) for i in range(20)]
    odd = [(2000, None, 1), (2001, "", 1), (2002, "word " * 5000, 1), (None, "a. b. c.", 1)]
    docs = spark.createDataFrame(rows + clean + odd + clean[:3], "doc_id long, text string, start int")
    got = {r.doc_id: r for r in remove_repeated_sentences(docs).collect()}
    texts = {r[0]: r[1] for r in rows + clean + odd}
    assert set(got) == set(texts)
    for k, r in got.items():
        if k is not None and k < 1000 and k % 2:
            assert 50 < r.n_removed < 51 * 10
        elif k != 2002:
            assert (r.text, r.n_removed) == (texts[k], 0)
    assert remove_repeated_sentences(docs.limit(0)).collect() == []


def test_passages_in_unpunctuated_text_are_found(spark):
    rng = random.Random(3)
    plain = lambda n: [w.rstrip(".") for w in prose(rng, n)]
    rows = []
    for i in range(0, 2000, 2):
        passage = plain(51)
        for k in (i, i + 1):
            host, at = plain(60), rng.randrange(61)
            rows.append((k, " ".join(host[:at] + passage + host[at:])))
    got = remove_repeated_sentences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.n_removed} == set(range(1, 2000, 2))


def test_copies_leave_one_whole_text(spark):
    text = " ".join(prose(random.Random(1), 120))
    docs = spark.createDataFrame([(3, text), (1, text), (2, text + " more")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in remove_repeated_sentences(docs).collect()}
    assert got[1] == text and len(got[2]) < 200 and len(got[3]) < 200


@pytest.mark.parametrize("item, text, covered", [
    ("abcdefghij", "xxabcdefghijxx", 10), ("abcdefghij", "fghijxabcde", 10), ("abcdefghij", "abcdxefghij", 6),
    ("abcde", "abcd", 0), ("aaaaaaaaaa", "aaaaa", 5), ("", "abc", 0)])
def test_tiles(item, text, covered):
    assert tiled_words([*map(ord, item)], [*map(ord, text)], 5) == covered


def test_leaks(spark):
    rng = random.Random(9)
    items = [(i, " ".join(prose(rng, 40))) for i in range(30)] + [(30, None), (31, "too short"), (0, "")]
    rows, want = [], set()
    for i in range(30):
        words = items[i][1].split()
        moved = words[20:] + words[:20] if i % 3 == 1 else words[:12] if i % 3 == 2 else words
        host = prose(rng, 100)
        rows.append((i, " ".join(host[:50] + moved + host[50:]).upper() if i % 2 else " ".join(host + moved), "x"))
        want |= {(i, i)} if i % 3 != 2 else set()
    rows += [(100, None, "x"), (101, "", "x"), (None, items[3][1], "x"), (0, rows[0][1], "x")]
    want.add((None, 3))
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    items = spark.createDataFrame(items, "item_id long, text string")
    got = leaked_items(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)
    left = without_leaks(docs, items)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {r[0] for r in rows} - {d for d, _ in want}
    assert leaked_items(docs, items.limit(0)).collect() == leaked_items(docs.limit(0), items).collect() == []
