"""Selection, update, reshaping, missing-data and source operators on small frames.

Every row here is made up for the tests, with missing values, ties, text
with commas and quotes, and non-ASCII names.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tablecraft.functions.rules import classify
from tablecraft.models.regression import rmsle
from tablecraft.operators import aggregate as agg
from tablecraft.operators import missing, ordering, profile, reshape, select, subquery, update
from tablecraft.sources import csv as csv_io


@pytest.fixture(scope="module")
def staff(spark):
    rows = [
        (7369, "SMITH", "CLERK", 800, None, 20),
        (7499, "ALLEN, JR", "SALESMAN", 1600, 300, 30),
        (7521, 'WARD "W"', "SALESMAN", 1250, 0, 30),
        (7566, "JONES", "MANAGER", 2975, None, None),
        (7654, "김민수", "SALESMAN", None, 1400, 30),
        (7698, "BLAKE", "MANAGER", 2850, None, 30),
    ]
    return spark.createDataFrame(rows, "empno long, ename string, job string, sal int, comm int, deptno int")


def _ids(df, col="empno"):
    return sorted(r[col] for r in df.collect())


def test_column_selection(staff):
    assert select.select_columns(staff, ["sal", "empno"]).columns == ["sal", "empno"]
    assert select.select_column_range(staff, "job", "comm").columns == ["job", "sal", "comm"]
    assert select.select_by_position(staff, [0, slice(2, 4), -1]).columns == ["empno", "job", "sal", "deptno"]
    assert select.rename_columns(staff, {"sal": "salary"}).columns[3] == "salary"
    assert select.drop_columns(staff, ["comm"]).columns == ["empno", "ename", "job", "sal", "deptno"]
    with pytest.raises(ValueError):
        select.drop_columns(staff, ["nope"])
    with pytest.raises(ValueError):
        select.rename_columns(staff, {"nope": "x"})


def test_row_filters(staff):
    assert _ids(select.filter_compare(staff, "sal", ">=", 1600)) == [7499, 7566, 7698]
    # A missing commission counts as different from 0 and is kept.
    assert _ids(select.filter_compare(staff, "comm", "!=", 0)) == [7369, 7499, 7566, 7654, 7698]
    assert _ids(select.filter_isin(staff, "deptno", [20, 30])) == [7369, 7499, 7521, 7654, 7698]


def test_updates_read_the_original_values(staff):
    out = update.add_constant(staff, "bonus", None, "int")
    assert dict(out.dtypes)["bonus"] == "int" and out.where("bonus IS NOT NULL").count() == 0
    raised = {r.empno: r.sal for r in update.update_column(staff, "sal", F.col("sal") + 1).collect()}
    assert raised[7369] == 801 and raised[7654] is None
    ranged = {r.empno: r.comm for r in update.update_range(staff, "empno", 7500, 7600, {"comm": 5}).collect()}
    assert ranged == {7369: None, 7499: 300, 7521: 5, 7566: 5, 7654: 1400, 7698: None}
    swapped = update.update_where(staff, F.col("sal") > 2000, {"sal": F.col("comm"), "comm": F.col("sal")})
    row = {r.empno: (r.sal, r.comm) for r in swapped.collect()}
    assert row[7566] == (None, 2975)
    flagged = {r.empno: r.rich for r in update.add_column_where(staff, F.col("sal") > 2000, "rich", True).collect()}
    assert flagged[7566] is True and flagged[7369] is None


def test_classify_last_rule_wins(staff):
    rules = [(F.col("sal") > 1000, "mid"), (F.col("sal") > 2000, "high"), (F.col("job") == "CLERK", "clerk")]
    got = {r.empno: r.band for r in staff.select("empno", classify(rules, "low").alias("band")).collect()}
    assert got == {7369: "clerk", 7499: "mid", 7521: "mid", 7566: "high", 7654: "low", 7698: "high"}


def test_concat_and_upsert(spark, staff):
    other = spark.createDataFrame([(1, "X")], "empno int, ename string")
    text = reshape.concat_rows([staff.select("empno", "ename"), other], source_col="part", as_text=True)
    assert text.count() == 7 and dict(text.dtypes)["empno"] == "string"
    new = spark.createDataFrame([(7369, "SMITH", "ANALYST", 3000, None, 20), (8000, "NEW", "CLERK", 900, None, 10)], staff.schema)
    up = {r.empno: r.job for r in reshape.upsert_rows(staff, new, "empno").collect()}
    assert len(up) == 7 and up[7369] == "ANALYST" and up[8000] == "CLERK"


def test_missing_values(staff):
    filled = {r.empno: (r.comm, r.deptno, r.ename) for r in missing.fill_constant(staff, 0).collect()}
    assert filled[7369] == (0, 20, "SMITH") and filled[7566] == (0, 0, "JONES")
    kept = missing.drop_null_columns(staff)
    assert kept.columns == ["empno", "ename", "job"]


def test_aggregates(staff):
    ratio = {r.deptno: r.sal for r in agg.group_ratio(staff, "deptno", ["sal"]).collect()}
    assert ratio[30] == pytest.approx((1600 + 1250 + 2850) / 3)
    q = agg.quantiles(staff, "sal", [0.25, 0.5]).first()
    assert q.q25 == pytest.approx(1250.0) and q.q50 == pytest.approx(1600.0) and q.n == 5
    assert agg.count_rows(staff).first().n == 6
    assert agg.count_rows(staff, F.col("comm") > 0).first().n == 2


def test_sorting_and_numbering(staff):
    out = ordering.sort_index(staff, "empno", ascending=False).collect()
    assert [r.empno for r in out] == [7698, 7654, 7566, 7521, 7499, 7369]
    numbered = ordering.reset_index(staff.repartition(3), [("sal", False), "empno"], name="index")
    got = {r.empno: r["index"] for r in numbered.collect()}
    assert got == {7566: 0, 7698: 1, 7499: 2, 7521: 3, 7369: 4, 7654: 5}


def test_category_moves_a_column_to_the_text_profile(staff):
    marked = profile.as_category(staff, ["deptno"])
    names = {r.column_name for r in profile.describe_all(marked).where("top IS NOT NULL").collect()}
    assert "deptno" in names


def test_csv_round_trip_and_sources(spark, staff, tmp_path):
    path = str(tmp_path / "staff")
    csv_io.write_csv(staff, path)
    back = csv_io.read_csv(spark, path)
    got = sorted(tuple(r) for r in back.collect())
    want = sorted(tuple(r) for r in staff.collect())
    assert got == want
    frame = csv_io.from_records(spark, {"deptno": [10, 20], "dname": ["ACCOUNTING", "RESEARCH"]})
    joined = csv_io.sql_over_frames(
        spark, "SELECT e.empno, d.dname FROM {e} e JOIN {d} d ON e.deptno = d.deptno", e=staff, d=frame
    )
    assert [(r.empno, r.dname) for r in joined.collect()] == [(7369, "RESEARCH")]


def test_rmsle_clips_negative_predictions(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, -1.0), (0.0, 0.0)], "a double, p double")
    got = rmsle(df, "a", "p").first().rmsle
    want = math.sqrt(((math.log1p(2) - math.log1p(1)) ** 2 + (0 - math.log1p(3)) ** 2 + 0) / 3)
    assert got == pytest.approx(want)


def test_concat_columns_numbers_repeated_names(spark):
    parts = [spark.createDataFrame(rows, "id int, v int") for rows in ([(1, 10)], [(1, 20), (2, 21)], [(2, 32)])]
    out = subquery.concat_columns(parts, "id")
    assert out.columns == ["id", "v", "v_1", "v_2"]
    assert sorted(map(tuple, out.collect())) == [(1, 10, 20, None), (2, None, 21, 32)]


def test_large_csv_is_split_unless_fields_hold_line_breaks(spark, tmp_path):
    path = str(tmp_path / "numbers")
    csv_io.write_csv(spark.range(20_000).coalesce(1), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        split = csv_io.read_csv(spark, path, "id long", multi_line=False)
        assert split.select(F.spark_partition_id()).distinct().count() > 1
        assert split.distinct().count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
