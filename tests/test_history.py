"""Version histories: order, nulls, returns to older values, and merging a source again."""

from __future__ import annotations

import random

from pyspark.sql.types import StructType

from riverbed.sinks.history import merge_history, read_history

SCHEMA = "id int, a string, b int, file string, line int"
KEYS, PLACE = ["id"], ["file", "line"]


def plain_history(rows):
    """(id, version, a, b, from_file, from_line, to_file, to_line) of every version."""
    out = {}
    for id_, a, b, file, line in sorted(rows, key=lambda r: r[3:]):
        own = out.setdefault(id_, [])
        if not own or own[-1][2:4] != [a, b]:
            if own:
                own[-1][6:] = [file, line]
            own.append([id_, len(own) + 1, a, b, file, line, None, None])
    return sorted((tuple(v) for own in out.values() for v in own), key=str)


def test_equals_a_plain_version_and_merging_again_changes_nothing(spark, tmp_path):
    rng, target = random.Random(4), str(tmp_path / "history")
    files = [[(rng.randrange(12), rng.choice([None, "x", "X", ""]), rng.choice([None, 1]), f"f{n}", line) for line in range(25)] for n in range(4)]
    merge = lambda batch, rows: merge_history(spark, target, spark.createDataFrame(rows, SCHEMA), batch, KEYS, PLACE)
    schema = StructType.fromDDL(SCHEMA)
    read = lambda: sorted((tuple(r) for r in read_history(spark, target, schema, KEYS, PLACE).collect()), key=str)
    assert read() == []
    merge(0, files[0])
    merge(1, files[1] + files[2])
    merge(1, files[1] + files[2])  # a retried batch
    merge(2, files[2])  # a file delivered again
    merge(3, [])
    assert read() == plain_history(sum(files[:3], []))
    merge(4, files[3])
    assert read() == plain_history(sum(files, []))
