"""Error templates: one per wording, whatever names and numbers a message has."""

import re

from pyspark.sql import functions as F

from inventa.plans.templates import error_templates, error_templates_job, message_templates
from inventa.plans.history import refresh_error_messages_job

# made-up messages: wordings with names of one to three words, numbers and appended traces
NAMES = ["Sales", "FX Rates", "Dim Geography", "Fact Open Orders", "Budget", "Stores"]
WORDINGS = [
    "Reading source {n} took too long and was stopped.", "Model {n} lacks column C_{i} that report R{i} needs.", "Node n-{i} does not answer.",
    "The owner of {n} gave wrong credentials to {m} for the load.", "Out of memory.", "Out of disk space on the node.",
]


def test_one_template_for_each_wording(spark):
    rows = []
    for w, wording in enumerate(WORDINGS):
        for i in range(60):
            rows.append((w, f"d{i % 9}", wording.format(n=NAMES[i % 6], m=NAMES[(i // 6) % 6], i=i)))
    rows += [(9, "d1", f"Out of memory. Details: trace {i} trace {i + 1} trace a{i}b") for i in range(20)] + [(8, "d1", None)]
    df = spark.createDataFrame(rows, "wording int, datasetId string, errorText string")
    found = {r.errorText: r.template for r in message_templates(df.repartition(5)).collect()}
    assert found == {r.errorText: r.template for r in message_templates(df.coalesce(1)).collect()}
    by_wording = {}
    for w, _, text in rows:
        if text is not None:
            by_wording.setdefault(w, set()).add(found[text])
    assert all(len(t) == 1 for t in by_wording.values()) and len(set().union(*by_wording.values())) == 7
    assert "The owner of <*> gave wrong credentials to <*> for the load." in by_wording[3]
    counts = {r.template: (r.refreshes, r.texts, r.datasets) for r in error_templates(df).collect()}
    assert counts["Out of memory."] == (60, 1, 9) and counts["Node <*> does not answer."] == (60, 60, 9)
    assert error_templates(df.limit(0)).count() == 0


def test_every_text_fits_its_template(spark, roots):
    for root in roots.values():
        texts = refresh_error_messages_job(spark, root).where("errorText is not null")
        found = message_templates(texts).collect()
        assert len(found) == texts.select("errorText").distinct().count()
        for r in found:
            pattern = re.escape(r.template).replace(re.escape("<*>"), "[^ ]+(?: [^ ]+)*")
            assert re.fullmatch(pattern, r.errorText, re.S), r
        templates = error_templates_job(spark, root)
        assert templates.agg(F.sum("refreshes")).first()[0] == texts.count()
        assert templates.count() <= 20
