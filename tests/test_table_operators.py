"""Generic table operators on small made-up rows, including NULLs and repeats."""

from pyspark.sql import functions as F
from veilwork.operators import tables as TB


def test_update_rows_sets_null_and_leaves_others(spark):
    df = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (2, "b", 20), (3, None, 30)],
                               "k int, s string, v int")
    ch = spark.createDataFrame([(2, None, 99, True, False), (4, "z", 1, True, True)],
                               "k int, s string, v int, set_s boolean, set_v boolean")
    got = sorted(tuple(r) for r in TB.update_rows(df, ch, ["k"], {"s": "set_s", "v": "set_v"}).collect())
    assert got == [(1, "a", 10), (2, None, 20), (2, None, 20), (3, None, 30)]


def test_delete_rows_keeps_null_condition(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "k int")
    assert sorted(r.k for r in TB.delete_rows(df, F.col("k") > 1).collect() if r.k is not None) == [1]
    assert TB.delete_rows(df, F.col("k") > 1).count() == 2


def test_append_and_add_columns_match_by_name(spark):
    df = spark.createDataFrame([(1, "a")], "k int, s string")
    new = spark.createDataFrame([("b", 2)], "s string, k int")
    got = TB.add_columns(TB.append_rows(df, new), [("extra", "bigint")])
    assert got.columns == ["k", "s", "extra"]
    assert sorted(tuple(r) for r in got.collect()) == [(1, "a", None), (2, "b", None)]


def test_insert_select_fills_defaults(spark):
    df = spark.createDataFrame([(1, "a", "x")], "k int, s string, d string")
    src = spark.createDataFrame([(2, "b")], "k int, s string")
    got = sorted(tuple(r) for r in TB.insert_select(df, src, {"d": F.lit("dflt")}).collect())
    assert got == [(1, "a", "x"), (2, "b", "dflt")]


def test_check_primary_key_and_columns(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "e"), (3, None)],
                               "k int, s string")
    keys = {r.k: (r.row_count, r.distinct_rows) for r in TB.check_primary_key(df, ["k"]).collect()}
    assert keys == {1: (2, 1), 2: (2, 2), None: (2, 2)}
    cols = {(r.column_name, r.rule): r.violations for r in
            TB.check_columns(df, ["s"], {"s": 0}).collect()}
    assert cols == {("s", "not_null"): 1, ("s", "max_length"): 6}


def test_views_define_and_drop(spark):
    TB.define_view(spark.range(3), "tmp_view_for_test")
    assert spark.table("tmp_view_for_test").count() == 3
    assert TB.drop_view(spark, "tmp_view_for_test") is True
    assert TB.drop_view(spark, "tmp_view_for_test") is False


def test_guarded_read_and_write(spark):
    import pytest

    from veilwork.operators.access import read_as, write_as

    privs = spark.createDataFrame(
        [("u", "SELECT", "t", "a"), ("u", "INSERT", "t", "a"), ("u", "INSERT", "t", "b"),
         ("v", "INSERT", "t", "a")], "principal string, action string, object_name string, column_name string")
    cat = spark.createDataFrame([("t", "TABLE", "o", "a", None, None), ("t", "TABLE", "o", "b", None, None)],
                                "object_name string, object_kind string, owner string, column_name string, "
                                "source_object string, source_column string")
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert read_as(df, "t", "u", privs).columns == ["a"]
    with pytest.raises(PermissionError):
        read_as(df, "t", "u", privs, ["a", "b"])
    with pytest.raises(PermissionError):
        read_as(df, "t", "v", privs)
    rows = spark.createDataFrame([("u", 1), ("v", 2), ("w", 3)], "principal string, x int")
    ok, refused = write_as(rows, "t", privs, cat)
    assert [r.x for r in ok.collect()] == [1]
    assert sorted(r.x for r in refused.collect()) == [2, 3]


def test_read_table_fails_on_schema_mismatch(spark, tmp_path):
    import pytest

    from veilwork.sources.tables import SchemaMismatch, read_table

    # Made-up table whose salary is stored as text instead of decimal.
    spark.createDataFrame([(1, "Ann", "10.00")], "emp_id bigint, full_name string, salary string") \
        .write.parquet(str(tmp_path / "employees.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "employees")
