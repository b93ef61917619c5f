"""Groups of near duplicates equal those of a comparison of all pairs."""

from __future__ import annotations

import random
import re

from riverbed.llm.components import connected_components
from riverbed.llm.lsh_forest import near_duplicates, without_near_duplicates


def shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_groups_equal_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for i in range(60):  # made-up texts and copies with a few words changed, near and far
        base = [f"w{rng.randrange(10 ** 6)}" for _ in range(rng.randint(60, 200))]
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10 ** 6)}"
            rows.append((len(rows) * 7 % 1009, " ".join(copy)))
    base = [f"h{k}" for k in range(150)]
    for _ in range(250):  # one large group in which only some pairs are near
        copy = list(base)
        for _ in range(rng.randint(1, 5)):
            copy[rng.randrange(150)] = f"y{rng.randrange(10 ** 6)}"
        rows.append((2000 + len(rows), " ".join(copy)))
    rows += [(5000, None), (5001, ""), (5002, " \t"), (5003, "One two"), (5004, "one  TWO"), (5005, "É two"), (5006, "é two"),
             (5007, "a " * 30000), (5008, "a a a a a")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, set_id string")
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}

    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    for i in ids:
        assert (got[i].n_shingles, got[i].component_id, got[i].kept) == (len(sets[i]), find(i), find(i) == i), i
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [i for i in ids if find(i) == i]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_repeated_ids_and_rows(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (1, "other"), (None, None)], "doc_id long, text string")
    assert sorted((str(r.doc_id), str(r.text)) for r in without_near_duplicates(docs).collect()) == [
        ("1", text), ("1", "other"), ("None", "None")]


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 200)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 51)} | {i: 100 for i in range(101, 160)}
