"""Files that a filter on either of two columns can skip."""

import random

import pytest

from inventa.plans import inventory, tables
from inventa.sources.landed import read_table
from tests.oracle import rows_of_spark


def files_per_value(rows, place):
    """Average share of the files whose range holds a value of column ``place``; the last column names the file."""
    ranges, values = {}, {r[place] for r in rows} - {None}
    for r in rows:
        if r[place] is not None:
            low, high = ranges.get(r[-1], (r[place], r[place]))
            ranges[r[-1]] = min(low, r[place]), max(high, r[place])
    return sum(low <= v <= high for v in values for low, high in ranges.values()) / len(values) / len({r[-1] for r in rows})


@pytest.mark.parametrize("hot", [False, True])
def test_either_column_skips_files(spark, hot):
    r = random.Random(6)
    pick = lambda n: None if r.random() < 0.05 else "0" if hot and r.random() < 0.33 else str(r.randrange(n))
    rows = [(pick(300), pick(900), i) for i in range(6000)]
    name = f"{tables.create_database(spark)}.places"
    for _ in range(2):  # a second write replaces the first
        tables.clustered_write(spark.createDataFrame(rows, "a string, b string, i int"), name, "a", "b")
    found = spark.table(name).selectExpr("*", "_metadata.file_name").collect()
    assert sorted(x.i for x in found) == list(range(6000)) and {tuple(x)[:3] for x in found} == set(rows)
    assert len({x.file_name for x in found}) <= 64
    assert files_per_value(found, 0) <= 1 / 3 and files_per_value(found, 1) <= 1 / 3


def test_reports_of_the_tables(spark, roots):
    for root in roots.values():
        out = tables.clustered_write_job(spark, root)
        assert rows_of_spark(out.drop("file")) == rows_of_spark(inventory.report_list(read_table(spark, root, "report_pages")))
        found = out.collect()
        assert len({x.file for x in found}) <= 64
        if len(found) >= 1000:
            assert files_per_value(found, 3) <= 1 / 3 and files_per_value(found, 4) <= 1 / 3
