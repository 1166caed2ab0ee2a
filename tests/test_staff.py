"""Staff jobs against the same questions asked of DuckDB, plus equivalences."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablecraft.operators import subquery
from tablecraft.plans import staff
from tablecraft.sources.tables import employees
from tests.conftest import data_root
from tests.oracle import assert_same

JOBS = [
    ("emp_above_dept_avg", staff.EMP_ABOVE_DEPT_AVG_SQL),
    ("emp_paid_above_reference", staff.EMP_PAID_ABOVE_REFERENCE_SQL),
    ("emp_min_sal_by_dept", staff.EMP_MIN_SAL_BY_DEPT_SQL),
    ("emp_same_job_paid_above", staff.EMP_SAME_JOB_PAID_ABOVE_SQL),
    ("emp_above_overall_min", staff.EMP_ABOVE_OVERALL_MIN_SQL),
    ("emp_tuple_above_any", staff.EMP_TUPLE_ABOVE_ANY_SQL),
    ("emp_above_dept_min", staff.EMP_ABOVE_DEPT_MIN_SQL),
    ("emp_in_each_lookup", staff.EMP_IN_EACH_LOOKUP_SQL),
    ("emp_tuple_in_lookup", staff.EMP_TUPLE_IN_LOOKUP_SQL),
    ("emp_join_lookups", staff.EMP_JOIN_LOOKUPS_SQL),
    ("emp_tuple_equals_reference", staff.EMP_TUPLE_EQUALS_REFERENCE_SQL),
    ("dept_headcount", staff.DEPT_HEADCOUNT_SQL),
    ("dept_min_sal_having", staff.DEPT_MIN_SAL_HAVING_SQL),
    ("largest_departments", staff.LARGEST_DEPARTMENTS_SQL),
    ("dept_salary_summary", staff.DEPT_SALARY_SUMMARY_SQL),
    ("dept_side_by_side", staff.DEPT_SIDE_BY_SIDE_SQL),
    ("emp_conditional_update", staff.EMP_CONDITIONAL_UPDATE_SQL),
    ("emp_dept_names_update", staff.EMP_DEPT_NAMES_UPDATE_SQL),
    ("emp_fill_missing", staff.EMP_FILL_MISSING_SQL),
    ("emp_fill_by_statistic", staff.EMP_FILL_BY_STATISTIC_SQL),
    ("emp_rows_with_nulls", staff.EMP_ROWS_WITH_NULLS_SQL),
    ("emp_drop_null_rows", staff.EMP_DROP_NULL_ROWS_SQL),
    ("emp_drop_null_columns", staff.EMP_DROP_NULL_COLUMNS_SQL),
    ("emp_row_numbers", staff.EMP_ROW_NUMBERS_SQL),
    ("emp_slice_positions", staff.EMP_SLICE_POSITIONS_SQL),
    ("emp_take_positions", staff.EMP_TAKE_POSITIONS_SQL),
    ("emp_rows_by_label_range", staff.EMP_ROWS_BY_LABEL_RANGE_SQL),
    ("top_paid_employees", staff.TOP_PAID_EMPLOYEES_SQL),
    ("latest_hires_tail", staff.LATEST_HIRES_TAIL_SQL),
    ("emp_zip_by_position", staff.EMP_ZIP_BY_POSITION_SQL),
    ("emp_filter_rules", staff.EMP_FILTER_RULES_SQL),
    ("emp_select_by_pattern", staff.EMP_SELECT_BY_PATTERN_SQL),
    ("emp_describe_all", staff.EMP_DESCRIBE_ALL_SQL),
    ("emp_job_mode", staff.EMP_JOB_MODE_SQL),
    ("employees_csv_roundtrip", staff.EMPLOYEES_CSV_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, name, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(getattr(staff, name)(spark, data_dir), sql, data_dir)


def test_department_minimum_three_ways(spark, small_dir):
    emp = employees(spark, small_dir).select("empno", "deptno", "sal")
    derived = subquery.above_group_min(emp, "deptno", "sal").select("empno")
    named = subquery.cte_join(emp, ["deptno"], "sal").select("empno")
    correlated = subquery.filter_correlated(emp, "deptno", "sal", ">", "min").select("empno")
    a, b, c = (sorted(r.empno for r in d.collect()) for d in (derived, named, correlated))
    assert a == b == c and len(a) > 0


def test_above_any_equals_above_min(spark, small_dir):
    emp = employees(spark, small_dir)
    any_form = subquery.filter_any(emp, "sal", ">", emp.select("sal")).select("empno")
    min_form = subquery.filter_vs_aggregate(emp, "sal", ">", "min").select("empno")
    assert sorted(any_form.collect()) == sorted(min_form.collect())


def test_lookup_with_several_rows_is_an_error(spark, small_dir):
    emp = employees(spark, small_dir)
    several = emp.where(F.col("deptno") == 30)
    with pytest.raises(Exception):
        subquery.filter_vs_lookup(emp, "sal", ">", several).collect()
