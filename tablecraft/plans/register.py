"""Keeping the staff register: later extracts, agency staff and the directory.

Jobs take ``(spark, data_dir)``.  What they publish is written below the shared
checkpoint folder and read back, so a caller sees what other readers would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.calendar import parse_timestamp
from tablecraft.operators.hierarchy import totals_below
from tablecraft.operators.reshape import concat_rows, upsert_rows
from tablecraft.operators.select import rename_columns
from tablecraft.operators.update import add_constant
from tablecraft.plans.staff import job_norm
from tablecraft.session import new_run_dir
from tablecraft.sources.tables import departments, employees, read_table

EMP_UPSERT_ROWS_SQL = """
SELECT u.*, CASE WHEN EXISTS (SELECT 1 FROM employees e WHERE e.empno = u.empno) THEN 'replaced' ELSE 'added' END AS action
FROM employees_update u
UNION ALL
SELECT e.*, 'kept' FROM employees e WHERE NOT EXISTS (SELECT 1 FROM employees_update u WHERE u.empno = e.empno)
"""


def emp_upsert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the register up to date: whole rows of a later extract replace or join those of the register."""
    register = employees(spark, data_dir)
    known = add_constant(register.select("empno").distinct(), "_known", True)
    extract = read_table(spark, data_dir, "employees_update").join(known, "empno", "left")
    action = F.when(F.col("_known"), "replaced").otherwise("added")
    updates = extract.withColumn("action", action).drop("_known")
    path = new_run_dir(spark, "staff-register")
    upsert_rows(add_constant(register, "action", "kept"), updates, "empno").write.parquet(path)
    return spark.read.parquet(path)


EMP_CONCAT_ROWS_AS_TEXT_SQL = """
WITH s AS (
  SELECT 0 AS part, empno AS n, 'register' AS source, empno::VARCHAR AS empno, ename, job, mgr::VARCHAR AS mgr, hiredate,
         sal::VARCHAR AS sal, comm::VARCHAR AS comm, deptno::VARCHAR AS deptno FROM employees
  UNION ALL
  SELECT 1, empno, 'agency', empno::VARCHAR, ename, job, mgr, strftime(hiredate, '%Y-%m-%d'), sal, comm, deptno FROM agency_staff)
SELECT row_number() OVER (ORDER BY part, n) - 1 AS row_no, s.* EXCLUDE (part, n) FROM s
"""


def emp_concat_rows_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff register and agency list, whose column types disagree, as one renumbered table of text."""
    tables = [employees(spark, data_dir), read_table(spark, data_dir, "agency_staff")]
    stacked = concat_rows(tables, "source", as_text=True, sources=["register", "agency"], number_by="empno")
    return stacked.select("row_no", "source", *tables[0].columns)


STAFF_DIRECTORY_SQL = """
SELECT e.empno AS staff_no, e.ename AS name, upper(trim(e.job)) AS job,
       CAST(try_strptime(trim(e.hiredate), '%Y-%m-%d %H:%M:%S') AS DATE) AS hired_on,
       m.ename AS manager, d.dname AS department, d.loc AS location,
       e.mgr IS NOT NULL AND m.empno IS NULL AS unknown_manager,
       e.deptno IS NOT NULL AND d.deptno IS NULL AS unknown_department
FROM employees e
LEFT JOIN (SELECT empno, min(ename) AS ename FROM employees GROUP BY empno) m ON e.mgr = m.empno
LEFT JOIN (SELECT deptno, min(dname) AS dname, min(loc) AS loc FROM departments GROUP BY deptno) d ON e.deptno = d.deptno
"""


def staff_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a clean staff directory, and a report of references to unknown managers or departments.

    Each number is looked up once per manager or department, so repeated
    numbers never repeat an employee.
    """
    emp = employees(spark, data_dir)
    managers = emp.groupBy("empno").agg(F.min("ename").alias("manager"), F.count("*").alias("_managers"))
    units = departments(spark, data_dir).groupBy("deptno").agg(
        F.min("dname").alias("department"), F.min("loc").alias("location"), F.count("*").alias("_units")
    )
    named = (
        rename_columns(emp, {"empno": "staff_no", "ename": "name"})
        .join(rename_columns(managers, {"empno": "mgr"}), "mgr", "left")
        .join(units, "deptno", "left")
    )
    path = new_run_dir(spark, "staff-directory")
    named.select(
        "staff_no",
        "name",
        job_norm().alias("job"),
        parse_timestamp(F.col("hiredate")).cast("date").alias("hired_on"),
        "manager",
        "department",
        "location",
        (F.col("mgr").isNotNull() & F.col("_managers").isNull()).alias("unknown_manager"),
        (F.col("deptno").isNotNull() & F.col("_units").isNull()).alias("unknown_department"),
    ).write.parquet(f"{path}/directory")
    directory = spark.read.parquet(f"{path}/directory")
    directory.where("unknown_manager OR unknown_department").write.parquet(f"{path}/broken-references")
    return directory


PAYROLL_BY_MANAGER_SQL = """
WITH RECURSIVE links AS (
  SELECT e.empno, m.empno AS boss FROM employees e JOIN employees m ON m.empno = e.mgr AND m.empno <> e.empno),
team AS (
  SELECT boss, empno, 1 AS steps, [boss, empno] AS seen FROM links
  UNION ALL
  SELECT t.boss, l.empno, t.steps + 1, list_append(t.seen, l.empno)
  FROM team t JOIN links l ON l.boss = t.empno WHERE NOT list_contains(t.seen, l.empno))
SELECT b.empno, b.ename, count(*) FILTER (steps = 1) AS direct_reports, count(*) AS team_size,
       sum(e.sal)::BIGINT AS team_payroll, max(steps)::INT AS levels
FROM team t JOIN employees b ON b.empno = t.boss JOIN employees e ON e.empno = t.empno
GROUP BY b.empno, b.ename
"""


def payroll_by_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count, payroll and depth of everyone below each manager, through any number of managers between them."""
    staff = employees(spark, data_dir).select("empno", "ename", "mgr", "sal")
    teams = totals_below(staff, "empno", "mgr", "sal")
    return teams.join(staff.select("empno", "ename"), "empno").select(
        "empno",
        "ename",
        F.col("direct").alias("direct_reports"),
        F.col("size").alias("team_size"),
        F.col("total").alias("team_payroll"),
        "levels",
    )


PAYROLL_BRIDGE_SQL = """
WITH a AS (
  SELECT * FROM employees_update
  UNION ALL SELECT * FROM employees e WHERE NOT EXISTS (SELECT 1 FROM employees_update u WHERE u.empno = e.empno)),
p AS (SELECT b.empno IS NOT NULL AS was, a.empno IS NOT NULL AS is_now, b.deptno AS d0, a.deptno AS d1,
             coalesce(b.sal, 0) AS s0, coalesce(a.sal, 0) AS s1
      FROM employees b FULL JOIN a ON a.empno = b.empno),
r AS (SELECT d0 AS deptno, 1 AS n0, 0 AS n1, s0 AS opening, 0 AS joined, 0 AS moved_in,
             CASE WHEN d0 IS DISTINCT FROM d1 THEN s0 ELSE 0 END AS moved_out, 0 AS pay_change, 0 AS closing FROM p WHERE was
      UNION ALL
      SELECT d1, 0, 1, 0, CASE WHEN NOT was THEN s1 ELSE 0 END, CASE WHEN was AND d0 IS DISTINCT FROM d1 THEN s1 ELSE 0 END,
             0, CASE WHEN was AND d0 IS NOT DISTINCT FROM d1 THEN s1 - s0 ELSE 0 END, s1 FROM p WHERE is_now)
SELECT r.deptno, any_value(d.dname) AS department, sum(n0)::BIGINT AS staff_before, sum(n1)::BIGINT AS staff_after,
       sum(opening)::BIGINT AS opening, sum(joined)::BIGINT AS joined, sum(moved_in)::BIGINT AS moved_in,
       sum(moved_out)::BIGINT AS moved_out, sum(pay_change)::BIGINT AS pay_change, sum(closing)::BIGINT AS closing
FROM r LEFT JOIN departments d ON d.deptno = r.deptno GROUP BY r.deptno
"""


def payroll_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a later extract moves each department's payroll: joiners, transfers and changed pay.

    In every row opening + joined + moved_in - moved_out + pay_change = closing.
    The extract only adds or replaces people, so each person in the register
    before is there after, too.  Each counts where they were and where they
    are; both entries are added up per department before they are shuffled.
    """
    pay = F.coalesce("sal", F.lit(0)).cast("long").alias("pay")
    before = employees(spark, data_dir).select("empno", F.struct("deptno", pay).alias("old"))
    extract = read_table(spark, data_dir, "employees_update").select("empno", F.struct("deptno", pay).alias("new"))
    people = before.join(extract, "empno", "full").withColumn("new", F.coalesce("new", "old"))
    stayed = F.col("old.deptno").eqNullSafe(F.col("new.deptno"))
    known, nothing = F.col("old").isNotNull(), F.lit(0).cast("long")

    def entry(deptno: str, **amounts):
        names = ["staff_before", "staff_after", "opening", "joined", "moved_in", "moved_out", "pay_change", "closing"]
        return F.struct(F.col(deptno).alias("deptno"), *[amounts.get(n, nothing).cast("long").alias(n) for n in names])

    old, new = F.col("old.pay"), F.col("new.pay")
    leaves = entry("old.deptno", staff_before=F.lit(1), opening=old, moved_out=F.when(stayed, 0).otherwise(old))
    arrives = entry(
        "new.deptno",
        staff_after=F.lit(1),
        joined=F.when(known, 0).otherwise(new),
        moved_in=F.when(known & ~stayed, new).otherwise(0),
        pay_change=F.when(known & stayed, new - old).otherwise(0),
        closing=new,
    )
    entries = people.select(F.explode(F.when(known, F.array(leaves, arrives)).otherwise(F.array(arrives))).alias("e")).select("e.*")
    amounts = entries.columns[1:]
    moved = entries.groupBy("deptno").agg(*[F.sum(c).alias(c) for c in amounts])
    return moved.join(_department_names(spark, data_dir), "deptno", "left").select("deptno", "department", *amounts)


def _department_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return departments(spark, data_dir).groupBy("deptno").agg(F.min("dname").alias("department"))


#: Lowest and highest salary of the grades 1 to 5.
PAY_GRADES = [(700, 1200), (1201, 1400), (1401, 2000), (2001, 3000), (3001, 9999)]

PAY_GRADE_STRUCTURE_SQL = """
WITH g AS (
  SELECT deptno, sal, CASE WHEN sal BETWEEN 700 AND 1200 THEN 1 WHEN sal BETWEEN 1201 AND 1400 THEN 2
         WHEN sal BETWEEN 1401 AND 2000 THEN 3 WHEN sal BETWEEN 2001 AND 3000 THEN 4
         WHEN sal BETWEEN 3001 AND 9999 THEN 5 ELSE 0 END AS grade FROM employees)
SELECT g.deptno, any_value(d.dname) AS department, grade, count(*) AS n_staff,
       count(*) / sum(count(*)) OVER (PARTITION BY g.deptno) AS share, avg(sal) AS mean_sal
FROM g LEFT JOIN departments d ON d.deptno = g.deptno GROUP BY g.deptno, grade
"""


def pay_grade_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's staff by salary grade; salaries outside all grades, and missing ones, are grade 0."""
    grade = F.lit(0)
    for number, (low, high) in enumerate(PAY_GRADES, 1):
        grade = F.when(F.col("sal").between(low, high), number).otherwise(grade)
    sizes = (
        employees(spark, data_dir)
        .groupBy("deptno", grade.alias("grade"))
        .agg(F.count("*").alias("n_staff"), F.avg("sal").alias("mean_sal"))
    )
    share = F.col("n_staff") / F.sum("n_staff").over(Window.partitionBy("deptno"))
    return (
        sizes.withColumn("share", share)
        .join(_department_names(spark, data_dir), "deptno", "left")
        .select("deptno", "department", "grade", "n_staff", "share", "mean_sal")
    )
