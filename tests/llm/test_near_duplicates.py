import random
import re

from inventa.llm.near_duplicates import keep_one_of_each_class, near_duplicate_classes, near_duplicates_job

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def grams(text):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_force(docs, threshold=0.8):
    """Links by comparing all pairs, classes by flooding."""
    sets = [grams(t) for _, t in docs]
    near = [[j for j in range(len(docs)) if j != i and sets[i] and sets[j] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]) - 1e-9] for i in range(len(docs))]
    out = {}
    for i in range(len(docs)):
        seen, todo = {i}, [i]
        while todo:
            for j in near[todo.pop()]:
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        out[docs[i][0]] = (min(docs[j][0] for j in seen), len(near[i]))
    return out


def made_up(n_groups=12, copies=14, seed=3):
    """Groups of made-up texts with a growing number of changed words, exact copies and odd rows."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(5))
    docs = []
    for _ in range(n_groups):
        base = [word() for _ in range(r.choice([6, 40, 200]))]
        for c in range(copies):
            w = list(base)
            for _ in range(c // 2):
                w[r.randrange(len(w))] = word()
            docs.append(" ".join(w))
    docs += [None, "", "  ", "Hello", "hello!", "Hello hello", "one two three four", docs[0].upper(), docs[0] + "."]
    r.shuffle(docs)
    return list(enumerate(docs))


def test_same_as_comparing_all_pairs(spark):
    docs = made_up()
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as links", "2 as rep").repartition(5)
    rows = near_duplicate_classes(df).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: (r.class_id, r.links) for r in rows} == brute_force(docs)


def test_large_group_is_cut_into_blocks(spark, monkeypatch):
    from inventa.llm import near_duplicates

    monkeypatch.setattr(near_duplicates, "_BLOCK_DOCS", 5)
    docs = made_up(3, 30, seed=5)
    rows = near_duplicate_classes(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.class_id, r.links) for r in rows} == brute_force(docs)


def test_one_document_of_each_class_stays(spark):
    docs = made_up(4, 6)
    df = spark.createDataFrame(docs + docs[:5], "doc_id long, text string")
    kept = keep_one_of_each_class(df)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for c, _ in brute_force(docs).values()})
    assert near_duplicate_classes(df.limit(0)).count() == 0


def test_rows_without_an_id(spark):
    docs = [(None, "a b c d e f g h i j k l"), (None, "a b c d e f g h i j k l"), (1, "a b c d e f g h i j k l m"), (2, "a b c d e f g h i j k l m n"), (None, None)]
    rows = near_duplicate_classes(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0, r.links) for r in rows) == [(0, 0, 0), (0, 0, 1), (0, 0, 1), (1, 1, 1), (2, 1, 1)]


def test_job_over_the_tables(spark, roots):
    docs = [tuple(r) for r in spark.read.parquet(f"{roots['sf0.001']}/documents.parquet").select("doc_id", "text").collect()]
    assert {r.doc_id: (r.class_id, r.links) for r in near_duplicates_job(spark, roots["sf0.001"]).collect()} == brute_force(docs)
