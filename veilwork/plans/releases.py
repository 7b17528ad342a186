"""Jobs over the employee table and its releases.

Each job takes a SparkSession and the folder holding the tables, and returns a
DataFrame.  Jobs that publish something write it to a fresh run folder (see
``veilwork.sources.tables.output_dir``) and return the stored result.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilwork.functions.times import hour_start
from veilwork.functions.money import exact_avg
from veilwork.operators import dependencies as FD
from veilwork.operators import disclosure as D
from veilwork.operators import employees as E
from veilwork.operators import tables as TB
from veilwork.operators.cascade import disclosure_cascade
from veilwork.operators.successive import successive_release_audit as successive_audit
from veilwork.plans.common import employees_now, table
from veilwork.sources.tables import output_dir, write_table

K = D.DEFAULT_K


def customer_balance_k_suppressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average balance per nation and market segment, hiding groups under 3 customers."""
    cust = table(spark, data_dir, "customer").select(
        "c_nationkey", "c_mktsegment",
        F.round("c_acctbal", 2).cast("decimal(19,4)").alias("bal"))
    return D.k_suppressed_aggregate(cust, ["c_nationkey", "c_mktsegment"], "bal", K,
                                    avg_name="avg_balance")


def k_suppressed_salary_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average salary and head count per department, both hidden below 3; written out."""
    rel = D.k_suppressed_aggregate(employees_now(spark, data_dir), ["dept_id"], "salary", K,
                                   avg_name="safe_avg_salary")
    return write_table(rel, output_dir(spark, "k_suppressed_salary_release"))


def department_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact salary total, average and head count per department."""
    agg = (employees_now(spark, data_dir).groupBy("dept_id")
           .agg(F.sum("salary").cast("decimal(38,4)").alias("total_salary"),
                F.count(F.lit(1)).alias("group_size")))
    return agg.select("dept_id", "total_salary",
                      exact_avg("total_salary", "group_size").alias("avg_salary"), "group_size")


def ingest_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw employee table; write the current table and a quarantine."""
    raw = table(spark, data_dir, "employees")
    out = output_dir(spark, "ingest_employees")
    _, bad = E.validate_employees(raw)
    write_table(bad, out + "/quarantine")
    return write_table(E.current_employees(raw), out + "/employees")


def secure_employee_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current employees without salary and security level, published as a view."""
    from veilwork.operators.access import secure_view

    return secure_view(employees_now(spark, data_dir), E.SENSITIVE_COLUMNS, "secure_employees")


def top_n_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three current employees by emp_id."""
    return TB.top_n(employees_now(spark, data_dir), 3, [F.col("emp_id").asc()])


def check_employee_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """emp_id values held by more than one stored row."""
    return TB.check_primary_key(table(spark, data_dir, "employees"), ["emp_id"])


def check_employee_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOT NULL and length violations per employee column."""
    return TB.check_columns(table(spark, data_dir, "employees"), ["full_name", "salary"],
                            {"full_name": E.MAX_NAME_CHARS, "title": E.MAX_TITLE_CHARS})


def check_lineitem_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(l_orderkey, l_linenumber) pairs held by more than one lineitem row."""
    li = table(spark, data_dir, "lineitem").select("l_orderkey", "l_linenumber")
    return (li.groupBy("l_orderkey", "l_linenumber").agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1))


def add_employee_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee table widened with cost_center and manager_emp_id; written as a snapshot."""
    wide = TB.add_columns(table(spark, data_dir, "employees"),
                          [("cost_center", "string"), ("manager_emp_id", "bigint")])
    return write_table(wide, output_dir(spark, "add_employee_columns"))


def append_employee_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored employee rows plus the feed's INSERT changes, appended to a copy of the table."""
    emp = table(spark, data_dir, "employees")
    out = output_dir(spark, "append_employee_inserts")
    write_table(emp, out)
    ins = E.append_inserts(emp.limit(0), table(spark, data_dir, "employee_updates"))
    ins.write.mode("append").parquet(out)
    return spark.read.parquet(out)


def update_employee_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored rows with the feed's UPDATEs applied column by column."""
    return E.update_stored_rows(table(spark, data_dir, "employees"),
                                table(spark, data_dir, "employee_updates"))


def delete_employee_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows minus those whose emp_id the feed deleted and did not re-insert."""
    return E.delete_stored_rows(table(spark, data_dir, "employees"),
                                table(spark, data_dir, "employee_updates"))


def apply_employee_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the current employees; write snapshot and quarantine.

    The result depends only on the inputs, so a rerun after a stop writes the
    same snapshot to a new folder and never reads a half-written one.
    """
    rows = E.apply_changes(employees_now(spark, data_dir),
                           table(spark, data_dir, "employee_updates"))
    out = output_dir(spark, "apply_employee_changes")
    staged = write_table(rows, out + "/staged")
    good, bad = E.split_valid(staged)
    write_table(bad, out + "/quarantine")
    return write_table(good, out + "/employees")


def k_anonymity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class sizes of current employees by department, title and salary band of 2500."""
    emp = employees_now(spark, data_dir).select(
        "dept_id", "title", F.floor(F.col("salary") / 2500).cast("bigint").alias("band"))
    return D.k_anonymity_profile(emp, ["dept_id", "title", "band"], K)


def tracker_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small department-and-title groups recovered through the security-level-0 tracker."""
    emp = employees_now(spark, data_dir)
    return D.tracker_audit(emp, ["dept_id", "title"], F.col("security_level") == 0, "salary", K)


def noisy_department_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-department clamped salary sums and counts with reproducible Laplace noise.

    The secret comes from the ``veilwork.noise.secret`` setting.  When it is unset,
    the session draws a random one and keeps it, so its releases agree with each
    other and nobody can compute the noise to subtract it.
    """
    secret = spark.conf.get("veilwork.noise.secret", None)
    if not secret:
        secret = secrets.token_hex(32)
        spark.conf.set("veilwork.noise.secret", secret)
    return D.noisy_aggregate(employees_now(spark, data_dir), ["dept_id"], "salary",
                             (0.0, 300000.0), 1.0, secret)


def anonymize_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows with generalized quasi-identifiers, classes under 3 dropped; written out."""
    emp = employees_now(spark, data_dir)
    grades = table(spark, data_dir, "titles").groupBy("title_name").agg(F.min("grade").alias("grade"))
    gen = (emp.join(grades, emp.title == grades.title_name, "left")
           .select("dept_id", "grade",
                   (F.floor(F.col("salary") / 10000) * 10000).cast("bigint").alias("band_low"),
                   "security_level"))
    rel = D.anonymize_rows(gen, ["dept_id", "grade", "band_low"], K)
    return write_table(rel, output_dir(spark, "anonymize_employees"))


def events_hourly_k_suppressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean event value per hour and type, hidden below 3 distinct contributing users."""
    ev = table(spark, data_dir, "events").select(
        hour_start(F.col("ts")).alias("hour"),
        "event_type", "user_id", "value")
    return D.k_suppressed_aggregate(ev, ["hour", "event_type"], "value", K, subject="user_id",
                                    exact=False, avg_name="safe_avg_value")


def mac_readable_employees(spark: SparkSession, data_dir: str,
                           login: str = "svc_reporting") -> DataFrame:
    """Current employees at or below one login's clearance (no read up)."""
    from veilwork.operators.access import mac_filter

    emp = employees_now(spark, data_dir)
    return (mac_filter(emp, "security_level", table(spark, data_dir, "logins"), login)
            .select("emp_id", "full_name", "dept_id", "title", "security_level"))


def cohort_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average salary and size per logged aggregate query's cohort and department."""
    mem = D.cohort_members(table(spark, data_dir, "aggregate_queries"),
                           employees_now(spark, data_dir).select("emp_id", "dept_id", "salary"))
    return D.cohort_aggregates(mem, ["dept_id"], "salary")


def differencing_attack_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query pairs whose cohorts differ by one employee, with the recovered salary."""
    mem = D.cohort_members(table(spark, data_dir, "aggregate_queries"),
                           employees_now(spark, data_dir).select("emp_id", "salary"))
    return D.differencing_audit(mem)


def sensitive_bonus_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current employee's bonus: title to grade, then (department, grade) to bonus."""
    emp = employees_now(spark, data_dir).select("emp_id", "dept_id", "title")
    titles = table(spark, data_dir, "titles")
    bonus = table(spark, data_dir, "bonus_map")
    g = emp.join(titles, emp.title == titles.title_name, "inner").select("emp_id", "dept_id", "grade")
    return g.join(bonus, ["dept_id", "grade"], "inner").select("emp_id", "bonus")


def derive_bonus_by_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bonus rebuilt from the public department name and title via the lookup tables."""
    emp = employees_now(spark, data_dir).select("emp_id", "dept_id", "title")
    depts = table(spark, data_dir, "departments")
    titles = table(spark, data_dir, "titles")
    bonus = table(spark, data_dir, "bonus_map")
    public = emp.join(depts, "dept_id", "inner").select("emp_id", "dept_name", "title")
    graded = public.join(titles, public.title == titles.title_name, "inner").drop("title_name")
    back = graded.join(depts.withColumnRenamed("dept_id", "inferred_dept_id"), "dept_name", "inner")
    out = back.join(bonus, (back.inferred_dept_id == bonus.dept_id) & (back.grade == bonus.grade),
                    "inner")
    return out.select("emp_id", "dept_name", "title", back.grade.alias("grade"),
                      F.col("bonus").alias("derived_bonus"))


def fd_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-side values of the lookup tables' dependencies with several right sides."""
    from veilwork.operators.dependencies import fd_validate

    titles = table(spark, data_dir, "titles")
    bonus = table(spark, data_dir, "bonus_map")
    depts = table(spark, data_dir, "departments")
    checks = [
        ("title->grade", fd_validate(titles, ["title_name"], ["grade"]),
         F.col("title_name")),
        ("dept_grade->bonus", fd_validate(bonus, ["dept_id", "grade"], ["bonus"]),
         F.concat_ws("|", F.col("dept_id").cast("string"), F.col("grade"))),
        ("dept->dept_name", fd_validate(depts, ["dept_id"], ["dept_name"]),
         F.col("dept_id").cast("string")),
    ]
    out = None
    for name, viol, lhs in checks:
        part = viol.select(F.lit(name).alias("dependency"), lhs.alias("lhs"), "distinct_rhs")
        out = part if out is None else out.unionByName(part)
    return out


def restrict_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the aggregate-query log, refusing too small, too large or near-repeat cohorts."""
    from veilwork.operators.query_guard import restrict_queries as guard

    return guard(table(spark, data_dir, "aggregate_queries"),
                 employees_now(spark, data_dir).select("emp_id"), K)


def salary_disclosure_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose salary follows from chains of the logged salary queries, also if small cohorts had been refused."""
    asked = table(spark, data_dir, "aggregate_queries").where(F.col("statistic").isin("AVG_SALARY", "SUM_SALARY"))
    return disclosure_cascade(D.cohort_members(asked, employees_now(spark, data_dir).select("emp_id")), K)


def successive_release_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salaries that follow from the protected department averages of two successive months."""
    states = E.monthly_states(employees_now(spark, data_dir), table(spark, data_dir, "employee_updates"))
    return successive_audit(states, "dept_id", "salary", K)


def generalized_salary_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current salary, described by ranges that at least 3 employees share; written as a release."""
    emp = employees_now(spark, data_dir).select("dept_id", "title", "security_level", "salary")
    rel = D.generalize_by_medians(emp, ["dept_id", "title", "security_level"], K)
    rel = rel.select("dept_id_low", "dept_id_high", "title_low", "title_high", "security_level_low", "security_level_high", "salary")
    return write_table(rel.toDF("dept_low", "dept_high", "title_low", "title_high", "level_low", "level_high", "salary"),
                       output_dir(spark, "generalized_salary_release"))


def discover_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimal dependencies among the columns of employees and what their department, title and bonus tables add."""
    grades = table(spark, data_dir, "titles").groupBy(F.col("title_name").alias("title")).agg(F.min("grade").alias("grade"))
    bonuses = table(spark, data_dir, "bonus_map").groupBy("dept_id", "grade").agg(F.min("bonus").alias("bonus"))
    rows = (employees_now(spark, data_dir).join(table(spark, data_dir, "departments"), "dept_id", "left")
            .join(grades, "title", "left").join(bonuses, ["dept_id", "grade"], "left"))
    return FD.discover_dependencies(rows, ["emp_id", "full_name", "salary", "dept_id", "title", "security_level", "dept_name",
                                           "grade", "bonus"])
