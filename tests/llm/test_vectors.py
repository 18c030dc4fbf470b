"""Hard negatives and vector codes against plain versions over all pairs."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from inventa.llm import hard_negatives, vector_codes
from inventa.llm.hard_negatives import mine_hard_negatives
from inventa.llm.vector_codes import Assignment, codebook_digest, encode_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, key string"


def made_up(n=900, size=8, seed=3):
    """Vectors around a few centres, a third of them copies of one, with odd rows."""
    r = np.random.default_rng(seed)
    centres = r.normal(0, 0.3, (6, size))
    rows = []
    for i in range(n):
        v = centres[0] if i % 3 == 0 else centres[r.integers(6)] + r.normal(0, 0.15, size)
        rows.append((i, [float(np.float32(x)) for x in v], int(r.integers(4)), "k"))
    odd = [None, [], [None] * size, [math.nan] * size, [math.inf] + [0.0] * (size - 1)]
    rows += [(n + i, v, 1, "k") for i, v in enumerate(odd)]
    return rows + [(n + 10, [0.5, -0.5], 2, "k"), (n + 11, [0.1] * size, None, "k")]


def whole(rows, scale, size):
    out = []
    for i, v, label, _ in rows:
        if v and all(x is not None and math.isfinite(x) for x in v):
            out.append((i, [math.floor(scale * x) for x in v] + [0] * (size - len(v)), label))
    return out


def plain_hard_negatives(rows, every):
    rows = [r for r in rows if r[2] is not None]
    found = set()
    for a, x, label in rows:
        if a % every:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, other == label) for i, y, other in rows if i != a)
        for p, i, _ in [s for s in scored if s[2]][:5]:
            window = [(n, j) for n, j, same in scored if not same and 50 * -p <= 100 * -n <= 95 * -p][:3]
            found |= {(a, i, rank + 1, j, -p, -n) for rank, (n, j) in enumerate(window)}
    return found


@pytest.mark.parametrize("block", [16, 512])
def test_hard_negatives_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "GROUP", 40)
    rows = made_up()
    df = spark.createDataFrame(rows + rows[:50], SCHEMA).repartition(5)
    found = [tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 50 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_hard_negatives(whole(rows, 256, 8), 50)


def test_hard_negatives_of_huge_components_and_none(spark):
    rows = [(i, [1e5 * (i + 1), 3.0], i % 2, "k") for i in range(12)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert {tuple(r) for r in found.collect()} == plain_hard_negatives(whole(rows, 256, 2), 5)
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def plain_codes(rows, parts, rounds, size):
    books = [[r[1][p * size : (p + 1) * size] for r in sorted(rows)[:256]] for p in range(parts)]

    def nearest(v, book):
        return min((sum((a - b) ** 2 for a, b in zip(v, e)), j) for j, e in enumerate(book))

    for at in range(rounds + 1):
        found = [[nearest(r[1][p * size : (p + 1) * size], books[p]) for p in range(parts)] for r in rows]
        if at < rounds:
            for p in range(parts):
                for j in range(len(books[p])):
                    mine = [r[1][p * size : (p + 1) * size] for r, f in zip(rows, found) if f[p][1] == j]
                    if mine:
                        books[p][j] = [sum(c) // len(mine) for c in zip(*mine)]
    text = ",".join(str(x) for book in books for e in book for x in e)
    return {r[0]: ([j for _, j in f], sum(d for d, _ in f)) for r, f in zip(rows, found)}, hashlib.sha256(text.encode()).hexdigest()


def test_codes_equal_those_of_full_scans(spark):
    rows = made_up(700)
    codes, books = encode_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), keep=("label", "key"))
    want, digest = plain_codes(whole(rows, 1024, 8), 4, 4, 2)
    got = codes.collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want and len(got) == len(want)
    assert codebook_digest(books) == digest and {r.key for r in got} == {"k"}
    codes, _ = encode_vectors(spark.createDataFrame([], SCHEMA))
    assert codes.count() == 0


def test_bounds_spare_scans_without_changing_entries():
    r = np.random.default_rng(1)
    x = (r.integers(0, 12, (3000, 1)) * 400 + r.normal(0, 20, (3000, 4))).astype(np.int64)
    history, kept, scans = [x[:12].copy()], Assignment(len(x)), []
    for _ in range(6):
        scans.append(kept.update(x, history))
        fresh = Assignment(len(x))
        fresh.update(x, history[-1:])
        assert (kept.entry == fresh.entry).all()
        history.append(np.array([x[kept.entry == j].mean(0) if (kept.entry == j).any() else history[-1][j] for j in range(12)]).astype(np.int64))
    assert scans[0] == 3000 and scans[-1] < 1500
