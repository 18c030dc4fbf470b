"""The next value of each row within its key, against a plain loop, with one key holding most rows."""

import random

from inventa.operators.relational import with_next


def test_next_value_equals_plain_loop(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3_000):
        key = "hot" if rng.random() < 0.7 else f"k{rng.randrange(40)}"
        rows.append((i, key, rng.randrange(2_000), f"v{i}" if rng.random() < 0.02 else None))
    rows += [(3_000, "alone", 5, None), (3_001, "alone", 4, None), (3_002, "last", 1, "x")]
    df = spark.createDataFrame(rows, "id int, k string, t int, v string")
    got = {r["id"]: r["next"] for r in with_next(df, "k", ["t", "id"], "v", partitions=16).collect()}
    want, seen = {}, {}
    for i, key, _, value in sorted(rows, key=lambda r: (r[1], r[2], r[0]), reverse=True):
        seen[key] = value or seen.get(key)
        want[i] = seen[key]
    assert got == want


def test_next_value_of_no_rows(spark):
    empty = spark.createDataFrame([], "k string, t int, v string")
    assert with_next(empty, "k", ["t"], "v", partitions=4).count() == 0
