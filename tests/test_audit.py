"""Repeated and ownerless rows, on rows made up for the test."""

from binscore.operators import audit as A


def test_faults_are_counted_and_set_aside(spark):
    rows = [(1, "a"), (1, "a"), (1, "A"), (1, None), (1, None), (9, "x"), (9, "x"), (None, "y")]
    table = spark.createDataFrame(rows, "owner long, note string")
    owners = [spark.createDataFrame([(i,), (i,)], "owner long") for i in (1, 2)]
    checked = A.checked_rows(table, "owner", owners)
    assert [tuple(r) for r in A.fault_counts(checked, "t").collect()] == [("t", 8, 3, 3, 3)]
    assert {tuple(r) for r in A.clean_rows(checked).collect()} == {(1, "a"), (1, "A"), (1, None)}
    aside = sorted(map(str, map(tuple, A.faulty_rows(checked).collect())))
    assert aside == sorted(map(str, [(1, "a", "repeat"), (1, None, "repeat"), (9, "x", "no owner"), (9, "x", "no owner"), (None, "y", "no owner")]))


def test_empty_table_has_no_faults(spark):
    table = spark.createDataFrame([], "owner long, note string")
    checked = A.checked_rows(table, "owner", [table])
    assert [tuple(r) for r in A.fault_counts(checked, "t").collect()] == [("t", 0, 0, 0, 0)]
    assert A.faulty_rows(checked).count() == 0
