"""Analytics jobs over the staff register (``employees``) and ``departments``.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame.  The ``*_SQL`` constants state the
same question in plain SQL over tables registered under their own names;
the tests run them in DuckDB and compare.

Job titles are compared after trimming blanks and upper-casing, because the
register holds variants such as ``clerk`` and `` MANAGER``.

Scale notes: departments is a fixed 40-row dimension; per-department
aggregates have one row per department, so joins against them are
broadcast by adaptive execution instead of shuffling the staff rows by a
department key (one department holds about two fifths of the staff).
Lookups (``the three smallest salesmen``) are top-k results of a proven
size and are broadcast explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators import aggregate as agg
from tablecraft.operators import missing, ordering, profile, select, subquery, update
from tablecraft.sources import csv as csv_io
from tablecraft.sources.tables import departments, employees
from tablecraft.session import new_run_dir


def job_norm(col: str = "job") -> Column:
    """Job title with blanks trimmed and case folded to upper."""
    return F.upper(F.trim(F.col(col)))


def _lookup_salesmen(emp: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` salesmen with the smallest staff numbers and a department."""
    return (
        emp.where((job_norm() == "SALESMAN") & F.col("deptno").isNotNull())
        .orderBy("empno")
        .limit(k)
        .select(job_norm().alias("job_key"), "deptno")
    )


EMP_ABOVE_DEPT_AVG_SQL = """
SELECT e.empno, e.ename, e.sal, e.deptno, d.dname, a.dept_avg
FROM employees e
JOIN (SELECT deptno, avg(sal) AS dept_avg FROM employees
      WHERE deptno IS NOT NULL GROUP BY deptno) a
  ON e.deptno = a.deptno AND e.sal > a.dept_avg
JOIN departments d ON e.deptno = d.deptno
"""


def emp_above_dept_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees paid strictly above their department's average, with its name."""
    emp = employees(spark, data_dir).select("empno", "ename", "sal", "deptno")
    above = subquery.above_group_avg(emp, "deptno", "sal", name="dept_avg")
    dept = departments(spark, data_dir).select("deptno", "dname")
    return subquery.join_dimension(above, dept, "deptno").select(
        "empno", "ename", "sal", "deptno", "dname", "dept_avg"
    )


EMP_PAID_ABOVE_REFERENCE_SQL = """
SELECT empno, ename, sal FROM employees
WHERE sal > (SELECT sal FROM employees
             WHERE upper(trim(job)) = 'MANAGER' AND sal IS NOT NULL
             ORDER BY empno LIMIT 1)
"""


def emp_paid_above_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees paid more than the first manager (by staff number) with a salary."""
    emp = employees(spark, data_dir)
    ref = emp.where((job_norm() == "MANAGER") & F.col("sal").isNotNull()).orderBy("empno").limit(1)
    return subquery.filter_vs_lookup(emp, "sal", ">", ref).select("empno", "ename", "sal")


EMP_MIN_SAL_BY_DEPT_SQL = "SELECT deptno, min(sal) AS min_sal FROM employees GROUP BY deptno"


def emp_min_sal_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest salary of every department value, the NULL department included."""
    emp = employees(spark, data_dir)
    return agg.group_aggregate(emp, "deptno", "sal", "min", name="min_sal")


EMP_SAME_JOB_PAID_ABOVE_SQL = """
SELECT empno, ename, job, sal FROM employees
WHERE upper(trim(job)) IN (SELECT upper(trim(job)) FROM employees
                           WHERE upper(trim(job)) = 'CLERK' ORDER BY empno LIMIT 1)
  AND sal > (SELECT sal FROM employees
             WHERE upper(trim(job)) = 'ANALYST' AND sal IS NOT NULL
             ORDER BY empno LIMIT 1)
"""


def emp_same_job_paid_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with the first clerk's job, paid more than the first analyst."""
    emp = employees(spark, data_dir)
    clerk = emp.where(job_norm() == "CLERK").orderBy("empno").limit(1).select(job_norm().alias("job_key"))
    analyst = emp.where((job_norm() == "ANALYST") & F.col("sal").isNotNull()).orderBy("empno").limit(1)
    same_job = subquery.filter_in_subquery(emp, job_norm(), F.broadcast(clerk), "job_key")
    return subquery.filter_vs_lookup(same_job, "sal", ">", analyst).select("empno", "ename", "job", "sal")


EMP_ABOVE_OVERALL_MIN_SQL = """
SELECT empno, sal FROM employees WHERE sal > (SELECT min(sal) FROM employees)
"""


def emp_above_overall_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees paid above the company's lowest salary (``sal > ANY``)."""
    emp = employees(spark, data_dir)
    return subquery.filter_any(emp, "sal", ">", emp.select("sal")).select("empno", "sal")


EMP_TUPLE_ABOVE_ANY_SQL = """
WITH least_pair AS (
  SELECT deptno, min(sal) AS sal FROM employees
  WHERE sal IS NOT NULL AND deptno = (SELECT min(deptno) FROM employees
                                      WHERE deptno IS NOT NULL AND sal IS NOT NULL)
  GROUP BY deptno)
SELECT e.empno, e.deptno, e.sal FROM employees e, least_pair m
WHERE e.deptno IS NOT NULL AND e.sal IS NOT NULL
  AND (e.deptno > m.deptno OR (e.deptno = m.deptno AND e.sal > m.sal))
"""


def emp_tuple_above_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose (deptno, sal) pair is above at least one other pair."""
    emp = employees(spark, data_dir).select("empno", "deptno", "sal")
    return subquery.filter_tuple_any(emp, ["deptno", "sal"], emp)


EMP_ABOVE_DEPT_MIN_SQL = """
SELECT e.empno, e.deptno, e.sal, m.dept_min
FROM employees e
JOIN (SELECT deptno, min(sal) AS dept_min FROM employees
      WHERE deptno IS NOT NULL GROUP BY deptno) m
  ON e.deptno = m.deptno AND e.sal > m.dept_min
"""


def emp_above_dept_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees paid strictly above their own department's minimum."""
    emp = employees(spark, data_dir).select("empno", "deptno", "sal")
    return subquery.above_group_min(emp, "deptno", "sal", name="dept_min").select("empno", "deptno", "sal", "dept_min")


_SALESMEN_LOOKUP_SQL = """
WITH l AS (SELECT * FROM employees
           WHERE upper(trim(job)) = 'SALESMAN' AND deptno IS NOT NULL
           ORDER BY empno LIMIT 3)
"""

EMP_IN_EACH_LOOKUP_SQL = _SALESMEN_LOOKUP_SQL + """
SELECT empno, ename, deptno FROM employees
WHERE upper(trim(job)) IN (SELECT upper(trim(job)) FROM l)
  AND deptno IN (SELECT deptno FROM l)
"""


def emp_in_each_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job among the lookup jobs and department among the lookup departments."""
    emp = employees(spark, data_dir)
    look = F.broadcast(_lookup_salesmen(emp))
    return subquery.filter_in_each(
        emp, [(job_norm(), look, "job_key"), ("deptno", look, "deptno")]
    ).select("empno", "ename", "deptno")


EMP_TUPLE_IN_LOOKUP_SQL = _SALESMEN_LOOKUP_SQL + """
SELECT e.empno, e.ename, e.deptno FROM employees e
WHERE EXISTS (SELECT 1 FROM l
              WHERE upper(trim(l.job)) = upper(trim(e.job)) AND l.deptno = e.deptno)
"""


def emp_tuple_in_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """(job, deptno) equal to the pair of some lookup employee."""
    emp = employees(spark, data_dir)
    look = F.broadcast(_lookup_salesmen(emp))
    return subquery.filter_tuple_in(emp, [job_norm(), F.col("deptno")], look, ["job_key", "deptno"]).select(
        "empno", "ename", "deptno"
    )


EMP_JOIN_LOOKUPS_SQL = _SALESMEN_LOOKUP_SQL + """
SELECT e.empno, e.ename, e.deptno FROM employees e
JOIN l a ON upper(trim(e.job)) = upper(trim(a.job))
JOIN l b ON e.deptno = b.deptno
"""


def emp_join_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner joins to the lookup jobs and departments; duplicates multiply rows."""
    emp = employees(spark, data_dir)
    look = F.broadcast(_lookup_salesmen(emp))
    return subquery.join_lookups(emp, [(job_norm(), look, "job_key"), (F.col("deptno"), look, "deptno")]).select(
        "empno", "ename", "deptno"
    )


EMP_TUPLE_EQUALS_REFERENCE_SQL = """
WITH r AS (SELECT * FROM employees
           WHERE upper(trim(job)) = 'SALESMAN' AND deptno IS NOT NULL AND sal IS NOT NULL
           ORDER BY empno LIMIT 1)
SELECT e.empno, e.ename, e.job, e.deptno, e.sal FROM employees e
JOIN r ON upper(trim(e.job)) = upper(trim(r.job)) AND e.deptno = r.deptno AND e.sal = r.sal
"""


def emp_tuple_equals_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same (job, deptno, sal) as the first salesman with both set."""
    emp = employees(spark, data_dir)
    ref = (
        emp.where((job_norm() == "SALESMAN") & F.col("deptno").isNotNull() & F.col("sal").isNotNull())
        .orderBy("empno")
        .limit(1)
        .select(job_norm().alias("job_key"), "deptno", "sal")
    )
    return subquery.filter_tuple_equals(
        emp, [job_norm(), F.col("deptno"), F.col("sal")], ref, ["job_key", "deptno", "sal"]
    ).select("empno", "ename", "job", "deptno", "sal")


DEPT_HEADCOUNT_SQL = """
SELECT d.deptno, d.dname, coalesce(c.n, 0) AS headcount
FROM departments d
LEFT JOIN (SELECT deptno, count(*) AS n FROM employees GROUP BY deptno) c ON d.deptno = c.deptno
"""


def dept_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count of every department, zero for departments without staff."""
    counts = agg.group_aggregate(employees(spark, data_dir), "deptno", "empno", "count", name="headcount")
    dept = departments(spark, data_dir).select("deptno", "dname")
    return dept.join(counts, "deptno", "left").select(
        "deptno", "dname", F.coalesce(F.col("headcount"), F.lit(0)).cast("long").alias("headcount")
    )


DEPT_MIN_SAL_HAVING_SQL = """
SELECT deptno, min(sal) AS min_sal FROM employees GROUP BY deptno HAVING min(sal) > 500
"""


def dept_min_sal_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments (NULL department included) whose lowest salary exceeds 500."""
    emp = employees(spark, data_dir)
    return agg.group_having(emp, "deptno", [F.min("sal").alias("min_sal")], F.col("min_sal") > 500)


LARGEST_DEPARTMENTS_SQL = """
WITH c AS (SELECT deptno, count(*) AS headcount FROM employees GROUP BY deptno)
SELECT deptno, headcount FROM c WHERE headcount = (SELECT max(headcount) FROM c)
"""


def largest_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The department or departments with the most employees, ties kept."""
    return agg.largest_groups(employees(spark, data_dir), "deptno", name="headcount")


DEPT_SALARY_SUMMARY_SQL = """
SELECT deptno, avg(sal) AS avg_sal, max(sal) AS max_sal, min(sal) AS min_sal,
       count(sal) AS n_sal, count(comm) AS n_comm
FROM employees WHERE deptno IS NOT NULL GROUP BY deptno
"""


def dept_salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named salary statistics per department, in one aggregation."""
    emp = employees(spark, data_dir).where(F.col("deptno").isNotNull())
    return agg.group_named_aggregates(
        emp,
        "deptno",
        {
            "avg_sal": ("mean", "sal"),
            "max_sal": ("max", "sal"),
            "min_sal": ("min", "sal"),
            "n_sal": ("count", "sal"),
            "n_comm": ("count", "comm"),
        },
    )


DEPT_SIDE_BY_SIDE_SQL = """
SELECT coalesce(d.deptno, s.deptno) AS deptno, d.dname, d.loc, s.headcount, s.avg_sal
FROM departments d
FULL OUTER JOIN (SELECT deptno, count(*) AS headcount, avg(sal) AS avg_sal
                 FROM employees WHERE deptno IS NOT NULL GROUP BY deptno) s
  ON d.deptno = s.deptno
"""


def dept_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department master data and staff statistics aligned on deptno."""
    stats = (
        employees(spark, data_dir)
        .where(F.col("deptno").isNotNull())
        .groupBy("deptno")
        .agg(F.count(F.lit(1)).alias("headcount"), F.avg("sal").alias("avg_sal"))
    )
    return subquery.concat_columns([departments(spark, data_dir), stats], "deptno").select(
        "deptno", "dname", "loc", "headcount", "avg_sal"
    )


EMP_CONDITIONAL_UPDATE_SQL = """
SELECT empno,
       CASE WHEN deptno = 30 THEN sal + 100 ELSE sal END AS sal,
       CASE WHEN upper(trim(job)) = 'SALESMAN' AND comm IS NULL THEN 0 ELSE comm END AS comm
FROM employees
"""


def emp_conditional_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """A raise for department 30 and a zero commission for salesmen without one."""
    emp = employees(spark, data_dir).select("empno", "job", "sal", "comm", "deptno")
    out = update.update_rules(
        emp,
        [
            (F.coalesce(F.col("deptno") == 30, F.lit(False)), {"sal": F.col("sal") + 100}),
            ((job_norm() == "SALESMAN") & F.col("comm").isNull(), {"comm": 0}),
        ],
    )
    return out.select("empno", "sal", "comm")


EMP_DEPT_NAMES_UPDATE_SQL = """
SELECT e.empno, e.deptno, d.dname, d.loc FROM employees e LEFT JOIN departments d ON e.deptno = d.deptno
"""


def emp_dept_names_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department name and location copied onto each employee by deptno."""
    emp = employees(spark, data_dir).select("empno", "deptno")
    dept = departments(spark, data_dir)
    return update.update_from(emp, dept, "deptno", ["dname", "loc"], keep_unmatched=False).select(
        "empno", "deptno", "dname", "loc"
    )


EMP_FILL_MISSING_SQL = """
SELECT empno, coalesce(mgr, 0) AS mgr, coalesce(hiredate, 'unknown') AS hiredate,
       coalesce(comm, 0) AS comm, coalesce(deptno, 0) AS deptno
FROM employees
"""


def emp_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed per-column defaults for missing values; types are kept."""
    emp = employees(spark, data_dir).select("empno", "mgr", "hiredate", "comm", "deptno")
    return missing.fill_by_column(emp, {"comm": 0, "mgr": 0, "deptno": 0, "hiredate": "unknown"})


EMP_FILL_BY_STATISTIC_SQL = """
SELECT empno,
       coalesce(CAST(sal AS DOUBLE), (SELECT quantile_cont(sal, 0.5) FROM employees)) AS sal,
       coalesce(deptno, (SELECT deptno FROM employees WHERE deptno IS NOT NULL
                         GROUP BY deptno ORDER BY count(*) DESC, deptno LIMIT 1)) AS deptno
FROM employees
"""


def emp_fill_by_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing salary gets the median, missing department the most frequent one."""
    emp = employees(spark, data_dir).select("empno", "sal", "deptno")
    return missing.fill_by_statistic(emp, {"sal": "median", "deptno": "mode"})


_EMP_COLUMNS = ["empno", "ename", "job", "mgr", "hiredate", "sal", "comm", "deptno"]

EMP_ROWS_WITH_NULLS_SQL = (
    "SELECT empno, n_null FROM (SELECT empno, CAST("
    + " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in _EMP_COLUMNS)
    + " AS INTEGER) AS n_null FROM employees) WHERE n_null > 0"
)


def emp_rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with at least one missing value, with how many are missing."""
    emp = employees(spark, data_dir)
    return missing.rows_with_nulls(emp, name="n_null").select("empno", "n_null")


EMP_DROP_NULL_ROWS_SQL = """
SELECT empno, sal, deptno, hiredate FROM employees
WHERE sal IS NOT NULL AND deptno IS NOT NULL AND hiredate IS NOT NULL
"""


def emp_drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with salary, department and hire date all present."""
    emp = employees(spark, data_dir).select("empno", "sal", "deptno", "hiredate")
    return missing.drop_null_rows(emp, ["sal", "deptno", "hiredate"])


EMP_DROP_NULL_COLUMNS_SQL = (
    "SELECT column_name FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) - count({c}) AS n_null FROM employees" for c in _EMP_COLUMNS
    )
    + ") WHERE n_null = 0"
)


def emp_drop_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the employee columns that hold no missing value."""
    return missing.complete_columns(employees(spark, data_dir))


EMP_ROW_NUMBERS_SQL = """
SELECT empno, row_number() OVER (ORDER BY hiredate ASC NULLS LAST, empno) - 1 AS position
FROM employees
"""


def emp_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free positions 0..n-1 in hire order (NULL hire dates last, then empno)."""
    emp = employees(spark, data_dir).select("empno", "hiredate")
    return ordering.number_rows(emp, ["hiredate", "empno"]).select("empno", "position")


EMP_SLICE_POSITIONS_SQL = """
SELECT empno, sal, position FROM (
  SELECT empno, sal, row_number() OVER (ORDER BY sal DESC NULLS LAST, empno) - 1 AS position
  FROM employees)
WHERE position >= 10 AND position < 20
"""


def emp_slice_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at positions 10..19 in salary order (highest first, NULL last)."""
    emp = employees(spark, data_dir).select("empno", "sal")
    return ordering.slice_rows(emp, [("sal", False), "empno"], 10, 20).select(
        "empno", "sal", F.col("position").cast("long").alias("position")
    )


EMP_TAKE_POSITIONS_SQL = """
WITH o AS (SELECT empno, row_number() OVER (ORDER BY empno) - 1 AS pos, count(*) OVER () AS n
           FROM employees),
     r AS (SELECT * FROM (VALUES (0, -1), (1, -2), (2, 0), (3, 5)) t(request_order, p))
SELECT CAST(r.request_order AS INTEGER) AS request_order, o.empno
FROM r JOIN o ON o.pos = CASE WHEN r.p < 0 THEN o.n + r.p ELSE r.p END
"""


def emp_take_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at positions [-1, -2, 0, 5] in empno order, one per request."""
    emp = employees(spark, data_dir).select("empno")
    return ordering.take_rows(emp, ["empno"], [-1, -2, 0, 5]).select("request_order", "empno")


EMP_ROWS_BY_LABEL_RANGE_SQL = "SELECT empno, ename FROM employees WHERE empno BETWEEN 7100 AND 7400"


def emp_rows_by_label_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with staff numbers 7100 to 7400, both ends included."""
    emp = employees(spark, data_dir).select("empno", "ename")
    return ordering.rows_by_label(emp, "empno", lo=7100, hi=7400)


TOP_PAID_EMPLOYEES_SQL = """
SELECT CAST(rank_pos AS INTEGER) AS rank_pos, empno, sal FROM (
  SELECT empno, sal, row_number() OVER (ORDER BY sal DESC, empno) AS rank_pos
  FROM employees WHERE sal IS NOT NULL)
WHERE rank_pos <= 10
"""


def top_paid_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-paid employees, ties broken by staff number."""
    emp = employees(spark, data_dir).select("empno", "sal").where(F.col("sal").isNotNull())
    top = ordering.head(emp, [("sal", False), "empno"], 10, name="rank_pos")
    return top.select((F.col("rank_pos") + 1).cast("int").alias("rank_pos"), "empno", "sal")


LATEST_HIRES_TAIL_SQL = """
WITH t AS (SELECT empno, hiredate,
                  row_number() OVER (ORDER BY hiredate DESC, empno DESC) - 1 AS from_end
           FROM employees WHERE hiredate IS NOT NULL)
SELECT CAST((SELECT least(count(*), 5) FROM t) - 1 - from_end AS INTEGER) AS tail_pos, empno, hiredate
FROM t WHERE from_end < 5
"""


def latest_hires_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most recent hires, oldest of them first."""
    emp = employees(spark, data_dir).select("empno", "hiredate").where(F.col("hiredate").isNotNull())
    return ordering.tail(emp, ["hiredate", "empno"], 5).select("tail_pos", "empno", "hiredate")


EMP_ZIP_BY_POSITION_SQL = """
SELECT coalesce(l.position, r.position) AS position, l.empno, r.deptno
FROM (SELECT empno, row_number() OVER (ORDER BY empno) - 1 AS position FROM employees) l
FULL OUTER JOIN (SELECT deptno, row_number() OVER (ORDER BY deptno) - 1 AS position FROM departments) r
  ON l.position = r.position
"""


def emp_zip_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees (by empno) and departments (by deptno) side by side by position."""
    emp = employees(spark, data_dir).select("empno")
    dept = departments(spark, data_dir).select("deptno")
    return subquery.zip_by_position(emp, dept, ["empno"], ["deptno"]).select("position", "empno", "deptno")


EMP_FILTER_RULES_SQL = """
SELECT empno, deptno, sal, comm FROM employees
WHERE deptno IN (10, 20) OR (sal >= 3000 AND (comm IS NULL OR comm <> 0))
"""


def emp_filter_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments 10 and 20, or salary >= 3000 with a commission other than 0.

    A missing commission counts as "not 0", as spreadsheet tools treat it.
    """
    emp = employees(spark, data_dir).select("empno", "deptno", "sal", "comm")
    rule = F.col("deptno").isin(10, 20) | ((F.col("sal") >= 3000) & select.not_equal_missing_true(F.col("comm"), 0))
    return select.filter_boolean(emp, rule)


EMP_SELECT_BY_PATTERN_SQL = "SELECT empno, ename FROM employees"


def emp_select_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee columns whose names contain a match of ``^e``."""
    return select.select_by_regex(employees(spark, data_dir), "^e")


_NUMERIC_EMP = ["empno", "mgr", "sal", "comm", "deptno"]
_TEXT_EMP = ["ename", "job", "hiredate"]

EMP_DESCRIBE_ALL_SQL = (
    " UNION ALL ".join(
        f"""SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max,
       CAST(NULL AS BIGINT) AS n_unique, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq
FROM employees"""
        for c in _NUMERIC_EMP
    )
    + " UNION ALL "
    + " UNION ALL ".join(
        f"""SELECT '{c}', count({c}), NULL, NULL, NULL, NULL, NULL, NULL, NULL, count(DISTINCT {c}),
       (SELECT {c} FROM employees WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1),
       (SELECT count(*) FROM employees WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1)
FROM employees"""
        for c in _TEXT_EMP
    )
)


def emp_describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric summary of number columns and text profile of text columns."""
    return profile.describe_all(employees(spark, data_dir))


EMP_JOB_MODE_SQL = """
WITH c AS (SELECT deptno, upper(trim(job)) AS job, count(*) AS n FROM employees
           WHERE deptno IS NOT NULL GROUP BY 1, 2)
SELECT deptno, job AS mode_job, n FROM (
  SELECT *, row_number() OVER (PARTITION BY deptno ORDER BY n DESC, job) AS rk FROM c)
WHERE rk = 1
"""


def emp_job_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common (normalised) job of each department and its head count."""
    emp = employees(spark, data_dir).where(F.col("deptno").isNotNull()).select("deptno", job_norm().alias("job"))
    return agg.mode_value(emp, "deptno", "job", name="mode_job", count_name="n")


EMPLOYEES_CSV_ROUNDTRIP_SQL = """
SELECT empno, ename, job, mgr, CAST(hiredate AS TIMESTAMP) AS hiredate, sal, comm, deptno FROM employees
"""


def employees_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staff to CSV, read it back with inferred types, and return it.

    The CSV goes to a new folder below the shared checkpoint folder.  Types
    are inferred on the way back; ``hiredate`` is parsed as a zone-free
    timestamp and the other columns are cast to the register's types.
    """
    path = new_run_dir(spark, "employees-csv") + "/employees"
    csv_io.write_csv(employees(spark, data_dir), path)
    back = csv_io.read_csv_dates(spark, path, ["hiredate"])
    return back.select(
        F.col("empno").cast("long").alias("empno"),
        F.col("ename").cast("string").alias("ename"),
        F.col("job").cast("string").alias("job"),
        F.col("mgr").cast("long").alias("mgr"),
        F.col("hiredate"),
        F.col("sal").cast("int").alias("sal"),
        F.col("comm").cast("int").alias("comm"),
        F.col("deptno").cast("int").alias("deptno"),
    )
