"""The corpus pipeline over the tables, and each stage on odd rows built here."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run

#: Names that operators use for columns of their own.
NAMES = ["score", "lang_pred", "evidence", "row", "_text", "_letters", "text_hash", "class_id", "links", "rep", "n", "bands", "length", "part", "item_id"]


def test_pipeline_packs_what_it_keeps(spark, roots):
    for root in roots.values():
        documents = spark.read.parquet(f"{root}/documents.parquet")
        packed = run(spark, root)
        kept = packed.select("doc_id").distinct()
        assert 0.5 * documents.count() < kept.count() < documents.count()
        assert kept.join(documents, "doc_id", "left_anti").count() == 0


@pytest.fixture(scope="module")
def odd_rows(spark, roots):
    """Made-up texts with nulls in every column, repeated rows, a long text, and columns named like those of operators."""
    documents = spark.read.parquet(f"{roots['sf0.001']}/documents.parquet")
    long = "the river runs past the old mill and on to the sea " * 4000
    rows = [(-1, None), (-2, ""), (-3, " \n"), (-4, "A quiet morning in the harbour town, with nets drying on the wall."), (-5, long), (-5, long),
            (None, "The letter came on a Tuesday and nobody opened it before supper."), (None, "Snow fell all night over the hills and the roads were closed.")]
    odd = spark.createDataFrame(rows, "doc_id long, text string")
    odd = odd.select(*[F.col(c) if c in odd.columns else F.lit(None).cast(t).alias(c) for c, t in documents.dtypes])
    return odd.select("*", *[F.lit(i).alias(c) for i, c in enumerate(NAMES)])


@pytest.mark.parametrize("name,stage", STAGES)
def test_stage_on_odd_rows(spark, roots, odd_rows, name, stage):
    expected = {
        "language": [None, None, -5, -5, -4], "toxicity": [None, None, -5, -5, -4, -3, -2, -1], "near_duplicates": [None, None, -5, -4, -3, -2, -1],
        "decontamination": [None, None, -5, -5, -4, -3, -2, -1],
    }
    out = stage(spark, odd_rows, roots["sf0.001"])
    order = lambda ids: sorted(ids, key=lambda i: (i is not None, i or 0))
    if name == "packing":
        assert {r.doc_id for r in out.select("doc_id").collect()} == {None, -1, -2, -3, -4, -5}
    else:
        assert out.columns == odd_rows.columns
        rows = out.collect()
        assert order(r.doc_id for r in rows) == expected[name]
        assert all([r[c] for c in NAMES] == list(range(len(NAMES))) for r in rows)
    assert stage(spark, odd_rows.limit(0), roots["sf0.001"]).count() == 0
