"""Shards: every document once, nearly equal sizes, gapless slots, copies together."""

import zlib
from collections import defaultdict

from inventa.llm.sharding import assign_shards

SCHEMA = "doc_id long, text string, size string, shard int"


def test_shards_of_documents_with_a_hot_text(spark):
    # made-up documents: a third are copies of one text, many are null or empty, one is long, some ids repeat
    texts = {i: "the same page" * 9 if i % 3 == 0 else None if i % 7 == 0 else "" if i % 11 == 0 else f"é{i // 2}" * (i % 50) for i in range(6000)}
    texts[1] = "long " * 2000
    rows = [(i, t, "x", 99) for i, t in texts.items()] + [(5, texts[5], "x", 99)] * 3
    found = assign_shards(spark.createDataFrame(rows, SCHEMA).repartition(7), shards=8).collect()
    size = lambda t: len((t or "").encode()) + 16
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in found) == sorted((i, size(t), zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    slots, sizes, homes = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        homes[texts[r.doc_id]].add(r.shard)
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(sizes.values()) / 8
    assert all(abs(s - mean) < 0.06 * mean + size(texts[1]) for s in sizes.values())
    whole = [t for t in homes if t and t != texts[0]]
    assert all(len(homes[t]) == 1 for t in whole) and len(homes[texts[0]]) > 1


def test_few_documents(spark):
    assert assign_shards(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = assign_shards(spark.createDataFrame([(1, None, "", 0), (None, "a", "", 0), (None, "a", "", 0)], SCHEMA)).collect()
    assert len(rows) == 3 and all(0 <= r.shard < 40 for r in rows)
