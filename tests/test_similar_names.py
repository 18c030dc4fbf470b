"""Pairs of similar names against a comparison of all pairs."""

import random

from inventa.plans.similar_names import similar_dataset_names_job, similar_names
from tests.oracle import assert_same

ALL_PAIRS_SQL = """WITH names AS (SELECT i->>'name' AS name, count(DISTINCT i->>'id') AS n FROM (
    SELECT unnest((body::JSON->'value')::JSON[]) AS i FROM dataset_pages WHERE snapshot_at = (SELECT max(snapshot_at) FROM dataset_pages)
      AND status_code BETWEEN 200 AND 299 AND json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' AND NOT json_exists(body, '$.error') END)
  WHERE i->>'name' <> '' GROUP BY 1)
SELECT a.name AS name_a, b.name AS name_b, levenshtein(a.name, b.name)::INT AS distance, a.n AS datasets_a, b.n AS datasets_b
FROM names a JOIN names b ON a.name < b.name AND abs(length(a.name) - length(b.name)) <= 2 AND levenshtein(a.name, b.name) <= 2"""


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_all_pairs_within_two_edits(spark):
    r = random.Random(4)
    names = {"".join(r.choice("aAé 😀") for _ in range(r.randint(1, 7))) for _ in range(150)}
    long = "".join(r.choice("abc") for _ in range(400))  # a long name with errors at both ends, and one too many
    names |= {long, "x" + long[1:-1], "x" + long[1:200] + "yy" + long[200:]}
    found = similar_names(spark.createDataFrame([(n, 1) for n in names], "name string, datasets long")).collect()
    right = {(a, b, edits(a, b)) for a in names for b in names if a < b and abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2}
    assert len(found) == len(right) and {(x.name_a, x.name_b, x.distance) for x in found} == right


def test_long_names_within_two_edits(spark):
    r = random.Random(5)
    names = {"Sales - " * 6, ("Sales - " * 6)[:-2], "Sales - " * 7}
    for size in (38, 39, 40, 41, 42, 57, 90):
        base = "".join(r.choice("ab ") for _ in range(size))
        names.add(base)
        for _ in range(14):
            text = list(base)
            for _ in range(r.randint(1, 3)):  # in any two parts, in one, or one edit too many
                at = r.choice([0, len(text) - 1, r.randrange(len(text))])
                text[at : at + r.randint(0, 1)] = r.choice(["", "a", "é"])
            names.add("".join(text))
    found = similar_names(spark.createDataFrame([(n, 1) for n in names], "name string, datasets long")).collect()
    right = {(a, b, edits(a, b)) for a in names for b in names if a < b and abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2}
    assert len(found) == len(right) and {(x.name_a, x.name_b, x.distance) for x in found} == right


def test_no_join_needs_the_hashes_of_all_names_in_memory(spark):
    names = spark.createDataFrame([("Sales", 1), ("Sale", 1)], "name string, datasets long")
    plan = similar_names(names)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_names_of_thousands_of_characters_send_few_hashes(spark):
    r = random.Random(6)
    names = ["".join(r.choice("abc") for _ in range(6000)) for _ in range(40)]
    names += [names[0][:3000] + "x" + names[0][3001:], names[1][1:-1]]
    found = similar_names(spark.createDataFrame([(n, 1) for n in names], "name string, datasets long")).collect()
    assert {(frozenset((x.name_a, x.name_b)), x.distance) for x in found} == {(frozenset((names[0], names[40])), 1), (frozenset((names[1], names[41])), 2)}


def test_names_of_the_tables(spark, roots):
    for root in roots.values():
        assert_same(similar_dataset_names_job(spark, root), root, ALL_PAIRS_SQL)
