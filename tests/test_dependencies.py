"""Column dependencies against a test of every set of columns."""

import random
from itertools import combinations

import pytest

from inventa.operators.dependencies import column_dependencies
from inventa.plans.quality import column_dependencies_job
from inventa.sources.landed import read_table


def every_set(names, rows):
    def determines(s, a):
        seen = {}
        return all(seen.setdefault(tuple(r[i] for i in s), r[a]) == r[a] for r in rows)

    found, least = set(), {a: [] for a in range(len(names))}
    for size in range(len(names)):
        for s in combinations(range(len(names)), size):
            others = [a for a in range(len(names)) if a not in s]
            for a in others:
                if not any(set(t) <= set(s) for t in least[a]) and determines(s, a):
                    least[a].append(s)
                    found.add((", ".join(names[i] for i in s), names[a], all(determines(s, b) for b in others)))
    return found


@pytest.mark.parametrize("seed", range(4))
def test_random_tables(spark, seed):
    r = random.Random(seed)
    rows = []
    for _ in range((0, 1, 25, 60)[seed]):
        a, b, c = r.randrange(5), r.choice([None, "", "x", "y" * 90, "y" * 91]), r.randrange(9)
        rows.append((a, b, c, a * 2, f"{a}{b}", None, r.randrange(3)))  # d follows from a, e from a and b, f is constant
    names = ["a", "b", "c.c", "d", "e", "f", "g"]
    df = spark.createDataFrame(rows + rows[:5], "a int, b string, `c.c` int, d int, e string, f string, g int")
    assert {tuple(x) for x in column_dependencies(df).collect()} == every_set(names, rows)


def test_trigger_answers(spark, roots):
    for root in roots.values():
        table = read_table(spark, root, "trigger_responses")
        found = column_dependencies_job(spark, root).collect()
        right = every_set(table.columns, table.collect())
        assert len(found) == len(right) and {tuple(x) for x in found} == right
