"""Null-or-empty checks on a small mixed-type table, with no Python UDF in the plan."""

import pytest

from inventa.operators.quality import check_columns, null_or_empty_check


@pytest.fixture()
def orders(spark):
    """Made-up orders: an empty and a blank note, a zero amount, and nulls."""
    return spark.createDataFrame(
        [(10, "fragile", 2.5), (11, "", 0.0), (12, " ", None), (13, None, None)], "order_no int, note string, amount double"
    )


def test_one_column(orders):
    found = {r["order_no"]: r["note_check"] for r in null_or_empty_check(orders, "note").collect()}
    flag = "column note is null or empty"
    assert found == {10: None, 11: flag, 12: None, 13: flag}


def test_all_columns_by_default_and_by_position(orders):
    out = check_columns(orders)
    assert out.columns == orders.columns + [f"{c}_check" for c in orders.columns]
    flagged = {r["order_no"]: [c for c in orders.columns if r[f"{c}_check"]] for r in out.collect()}
    assert flagged == {10: [], 11: ["note"], 12: ["amount"], 13: ["note", "amount"]}
    chosen = check_columns(orders, [0, "amount"])
    assert chosen.columns == orders.columns + ["order_no_check", "amount_check"]
    assert "EvalPython" not in chosen._jdf.queryExecution().executedPlan().toString()


def test_duplicate_names_are_rejected(spark):
    df = spark.createDataFrame([(1, 2)], "x int, y int").toDF("x", "x")
    with pytest.raises(ValueError, match="duplicate"):
        check_columns(df)


def test_inline_table_widens_mixed_columns(spark):
    from inventa.sources.inline import inline_table

    rooms = [(True, 3.25, "floor 2", 40), (None, 7, 118, None), (False, None, 0.5, -6)]  # made-up rooms: heated, height, label, seats
    df = inline_table(spark, rooms, ["heated", "height", "label", "seats"])
    assert df.dtypes == [("heated", "boolean"), ("height", "double"), ("label", "string"), ("seats", "bigint")]
    assert [r["label"] for r in df.collect()] == ["floor 2", "118", "0.5"]
    with pytest.raises(ValueError, match="duplicate"):
        inline_table(spark, [(1, 2)], ["x", "x"])
