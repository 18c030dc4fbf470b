"""The distributed running total against a plain Python prefix sum, with a hot instant."""

import random

import pytest

from inventa.operators.relational import running_total


@pytest.mark.parametrize("partitions", [1, 4, 9])
def test_running_total_equals_prefix_sum(spark, partitions):
    rnd = random.Random(partitions)
    # half of the rows share one instant, the rest are spread out
    rows = [(50, rnd.choice([-1, 1])) for _ in range(300)] + [(rnd.randint(0, 100), rnd.choice([-1, 1])) for _ in range(300)]
    df = spark.createDataFrame(rows, "t long, delta int").repartition(5)
    got = running_total(df, ["t", "delta"], "delta", partitions, "n").collect()
    assert len(got) == len(rows)
    by_t = {}
    for r in got:
        by_t.setdefault((r["t"], r["delta"]), []).append(r["n"])
    ordered = sorted(rows)
    total = 0
    want = {}
    for t, d in ordered:
        total += d
        want.setdefault((t, d), []).append(total)
    assert {k: sorted(v) for k, v in by_t.items()} == {k: sorted(v) for k, v in want.items()}


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_max_consecutive_gap_equals_brute_force(spark, partitions):
    from inventa.operators.relational import max_consecutive_gap

    rnd = random.Random(10 + partitions)
    # one hot key holds most rows; repeated values and single-row keys are included
    rows = [("hot", rnd.randint(0, 10_000)) for _ in range(500)] + [("hot", 42), ("hot", 42)]
    rows += [(f"k{i}", rnd.randint(0, 100)) for i in range(40) for _ in range(rnd.randint(1, 4))]
    rows += [(None, 5), ("k0", None)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(4)
    got = {r["k"]: (r["n"], r["max_gap"]) for r in max_consecutive_gap(df, "k", "v", partitions).collect()}
    want = {}
    for k in {k for k, v in rows if k is not None and v is not None}:
        vals = sorted(v for kk, v in rows if kk == k and v is not None)
        gaps = [b - a for a, b in zip(vals, vals[1:])]
        want[k] = (len(vals), max(gaps) if gaps else None)
    assert got == want


@pytest.mark.parametrize("partitions", [1, 4, 7])
def test_with_prior_equals_brute_force(spark, partitions):
    from inventa.operators.relational import with_prior

    rnd = random.Random(20 + partitions)
    # one hot key holds most rows; order values are distinct within a key
    rows = [("hot", t, float(rnd.random() < 0.3)) for t in rnd.sample(range(100_000), 400)]
    rows += [(f"k{i}", t, float(rnd.random() < 0.5)) for i in range(30) for t in rnd.sample(range(1000), rnd.randint(1, 5))]
    df = spark.createDataFrame(rows, "k string, t long, failed double").repartition(3)
    got = {(r["k"], r["t"]): (r["prior_n"], r["prior_sum"], r["prev_order"], r["prev_value"])
           for r in with_prior(df, "k", "t", "failed", partitions).collect()}
    want = {}
    for k in {k for k, _, _ in rows}:
        seq = sorted((t, f) for kk, t, f in rows if kk == k)
        for i, (t, f) in enumerate(seq):
            prev = seq[i - 1] if i else (None, None)
            want[(k, t)] = (i, float(sum(x for _, x in seq[:i])), prev[0], prev[1])
    assert got == want
