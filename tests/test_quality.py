"""Checks of the raw tables on rows made for them."""

from __future__ import annotations

from riskframe.operators.quality import check_raw_tables


def test_rows_that_differ_only_in_where_a_value_stands_are_not_repeated(spark):
    rows = [(1, None, 5.0, "a"), (1, 5.0, None, "a"), (1, 5.0, None, "a"), (None, 0.0, 1.0, None), (None, -0.0, 1.0, None)]
    table = spark.createDataFrame(rows, "sk_id_prev long, amt_instalment double, amt_payment double, note string")
    parents = spark.createDataFrame([(2, 7), (2, 7)], "sk_id_prev long, sk_id_curr long")
    people = spark.createDataFrame([(7,)], "sk_id_curr long")
    found = {(r.table_name, r.rule): r.violations for r in check_raw_tables({"installments_payments": table, "previous_application": parents, "application_train": people}).collect()}
    payments = {rule: n for (name, rule), n in found.items() if name == "installments_payments"}
    assert payments == {"rows": 5, "null_key": 2, "repeated_row": 2, "orphan": 3}
    assert found["previous_application", "repeated_key"] == found["previous_application", "repeated_row"] == 1


def test_whole_rows_are_not_shuffled(spark, capsys):
    table = spark.createDataFrame([(1, "a long text")], "sk_id_curr long, note string")
    check_raw_tables({"application_train": table}).explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("note#" in line for line in exchanges)
