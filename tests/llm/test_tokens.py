"""Token shards and packing against the tokenizer's own ids for whole texts."""

import zlib
from collections import Counter

import numpy as np
import pytest

from inventa.llm.packing import pack_documents, plan_sequences
from inventa.llm.tokens import default_tokenizer, word_encoder
from inventa.llm.wavelet import WaveletMatrix, read_token_digests, write_token_shards

# made-up texts with endings, digits, symbols, control strings, other scripts and blanks
TEXTS = [
    None, "", "  \n", "it's 'sabc \"'s 5's don't''s !'s", "<|endoftext|> a<|ENDOFTEXT|>b", "ΑΣ Σ İstanbul ﬁ e\u0301", "½²³ 12 3a4 ªº\x1c a\x1cb \x85x\xa0y",
    "œuvre l’été", "'LL 'll's ''ll", "Füße, ÉTÉ; ñandú", "long words go on " * 3000, "short", "short",
]


@pytest.fixture(scope="module")
def ids():
    t = word_encoder(default_tokenizer()).tokenizer
    return {i: t.encode(x or "", add_special_tokens=False).ids for i, x in enumerate(TEXTS)}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_shards_read_back(spark, ids, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "1 as part", "2 as n_ids").repartition(4)
    write_token_shards(docs, f"{tmp_path}/shards", default_tokenizer(), end_id=2, shard_ids=50)
    start, expected = 0, []
    for i in range(len(TEXTS)):
        whole = ids[i] + [2]
        expected.append((i, start, len(whole), crc(whole)))
        start += len(whole)
    assert sorted(map(tuple, read_token_digests(spark, f"{tmp_path}/shards").collect())) == expected
    write_token_shards(docs.limit(0), f"{tmp_path}/none", default_tokenizer(), end_id=2)
    assert read_token_digests(spark, f"{tmp_path}/none").count() == 0


def test_wavelet_matrix_answers():
    ids = np.random.default_rng(1).integers(0, 300, 3000).astype(np.uint32)
    m = WaveletMatrix.build(ids)
    assert (m.decode() == ids).all() and [m.access(i) for i in range(0, 3000, 91)] == ids[::91].tolist()
    for token in (0, 7, 299, 5000):
        places = np.flatnonzero(ids == token)
        assert (m.count(token), m.count(token, 1000)) == (len(places), (places < 1000).sum())
        assert [m.locate(token, k) for k in range(len(places))] == places.tolist()
    assert WaveletMatrix.build(ids[:0]).decode().size == 0


def test_packing_places_every_piece_once(spark, ids):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "1 as length", "2 as rank")
    rows = pack_documents(docs, default_tokenizer(), end_id=1, capacity=64).collect()
    expected = {}
    for i in range(len(TEXTS)):
        whole = ids[i] + [1]
        for p, at in enumerate(range(0, len(whole), 64)):
            cut = whole[at : at + 64]
            expected[i, p] = (at, len(cut), crc(cut))
    assert len(rows) == len(expected) and {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and len(ends) <= 1 + -(-sum(ends.values()) // 64)
    assert pack_documents(docs.limit(0), default_tokenizer(), end_id=1).count() == 0


@pytest.mark.parametrize("scale", [1, 1000])
def test_plan_uses_the_histogram_and_wastes_little(scale):
    r = np.random.default_rng(2)
    lengths = Counter(np.minimum(4096, r.lognormal(6.3, 1, 20_000).astype(int) + 1).tolist())
    lengths = {n: k * scale for n, k in lengths.items()}
    used, sequences = Counter(), 0
    for filling, times in plan_sequences(lengths, 4096):
        assert sum(n * k for n, k in filling) <= 4096
        used.update({n: k * times for n, k in filling})
        sequences += times
    assert used == lengths
    assert sequences <= 1.002 * sum(n * k for n, k in lengths.items()) / 4096 + 1
