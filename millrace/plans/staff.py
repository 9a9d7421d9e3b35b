"""Staff list jobs over ``employees``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.tables import delete_where, insert_rows, update_where
from millrace.session import job_folder
from millrace.sources.files import read_if_exists, replace_table
from millrace.sources.tables import read_table

LOADED = ["emp_id", "emp_name", "dept_id", "salary", "job_satisfaction", "attrition"]


def employee_skill_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per employee, figures of the skill list and the named details (``name:value`` entries parted by ``|``)."""
    skills = F.array_compact("skills")
    entries = F.filter(F.split("details", r"\|"), lambda e: F.contains(e, F.lit(":")))
    named = F.filter(entries, lambda e: F.startswith(e, F.lit("gender:")))
    return read_table(spark, base, "employees").select(
        "emp_id", F.get(skills, F.lit(0)).alias("prime_skill"),
        F.when(F.col("skills").isNotNull(), F.size(skills)).alias("skill_count"),
        F.array_contains(skills, "HADOOP").alias("knows_hadoop"), F.array_sort(skills).alias("sorted_skills"),
        F.substring(F.get(named, F.lit(0)), len("gender:") + 1, 2**31 - 1).alias("gender"),
        F.array_sort(F.transform(entries, lambda e: F.substring_index(e, ":", 1))).alias("detail_names"))


EMPLOYEE_SKILL_PROFILE_SQL = """
WITH e AS (SELECT emp_id, details IS NULL AS no_details, skills IS NULL AS no_skills,
                  list_filter(skills, lambda x: x IS NOT NULL) AS s,
                  list_filter(string_split(details, '|'), lambda x: contains(x, ':')) AS d FROM employees)
SELECT emp_id, s[1] AS prime_skill, CASE WHEN NOT no_skills THEN CAST(len(s) AS INTEGER) END AS skill_count,
       CASE WHEN NOT no_skills THEN list_contains(s, 'HADOOP') END AS knows_hadoop, list_sort(s) AS sorted_skills,
       substr(list_filter(d, lambda x: starts_with(x, 'gender:'))[1], 8) AS gender,
       list_sort(list_transform(d, lambda x: split_part(x, ':', 1))) AS detail_names
FROM e
"""


def employee_target_loads(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """High earners appended to one table, unhappy leavers written to another; returns both.

    A rerun appends only employees that the first table lacks, and replaces the second.
    """
    root = warehouse or job_folder(spark, "employee_loads")
    staff = read_table(spark, base, "employees").select(*LOADED)
    earners, path = staff.filter("salary >= 60000"), f"{root}/high_earners"
    known = read_if_exists(spark, path)
    if known is not None:
        earners = earners.join(known.select("emp_id"), "emp_id", "left_anti")
    earners.write.mode("append").parquet(path)
    leavers = staff.filter("attrition = 'Yes' AND job_satisfaction < 3")
    leavers.write.mode("overwrite").parquet(f"{root}/unhappy_leavers")
    return spark.read.parquet(path).select(F.lit("high_earners").alias("target"), *LOADED).unionByName(
        spark.read.parquet(f"{root}/unhappy_leavers").select(F.lit("unhappy_leavers").alias("target"), *LOADED))


EMPLOYEE_TARGET_LOADS_SQL = """
SELECT 'high_earners' AS target, emp_id, emp_name, dept_id, salary, job_satisfaction, attrition
FROM employees WHERE salary >= 60000
UNION ALL
SELECT 'unhappy_leavers', emp_id, emp_name, dept_id, salary, job_satisfaction, attrition
FROM employees WHERE attrition = 'Yes' AND job_satisfaction < 3
"""


def employee_table_changes(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Stores the employees as a table, then inserts, updates and deletes rows of it, and returns the stored result."""
    path = f"{warehouse or job_folder(spark, 'staff')}/employees"
    salary = F.col("salary").cast("decimal(14,2)").alias("salary")
    staff = read_table(spark, base, "employees").select(*[salary if c == "salary" else c for c in LOADED])
    staff.write.mode("overwrite").parquet(path)

    table = spark.read.parquet(path)
    hired = table.agg((F.max("emp_id") + 1).alias("emp_id")).withColumn("emp_name", F.lit("New Hire"))
    table = insert_rows(table, hired)
    table = update_where(table, F.lit(True), {"salary": F.col("salary") * F.lit("1.2").cast("decimal(2,1)")})
    table = update_where(table, F.col("dept_id") == "DEP001", {"salary": 80000})
    table = update_where(table, F.col("dept_id") == "DEP003", {"job_satisfaction": 4, "dept_id": "DEP002"})
    return replace_table(delete_where(table, F.col("attrition") == "Yes"), path)


EMPLOYEE_TABLE_CHANGES_SQL = """
WITH t AS (SELECT emp_id, emp_name, dept_id, CAST(salary AS BIGINT) * 120 AS cents, job_satisfaction, attrition FROM employees
           UNION ALL SELECT MAX(emp_id) + 1, 'New Hire', NULL, NULL, NULL, NULL FROM employees)
SELECT emp_id, emp_name, CASE WHEN dept_id = 'DEP003' THEN 'DEP002' ELSE dept_id END AS dept_id,
       CAST(CASE WHEN dept_id = 'DEP001' THEN 80000 ELSE CAST(cents AS DECIMAL(18, 2)) / 100 END AS DECIMAL(14, 2)) AS salary,
       CASE WHEN dept_id = 'DEP003' THEN 4 ELSE job_satisfaction END AS job_satisfaction, attrition
FROM t WHERE attrition IS DISTINCT FROM 'Yes'
"""


def employee_extracts(spark: SparkSession, base: str, salary_floor: int = 50000) -> DataFrame:
    """Employees who earn more than ``salary_floor``, with the headcount and mean salary of their department."""
    staff = read_table(spark, base, "employees").select("emp_id", "emp_name", "dept_id", "salary")
    departments = staff.groupBy("dept_id").agg(F.count(F.lit(1)).alias("dept_headcount"), F.avg("salary").alias("dept_salary"))
    return staff.filter(F.col("salary") > salary_floor).join(departments, "dept_id").select(*staff.columns, "dept_headcount", "dept_salary")


EMPLOYEE_EXTRACTS_SQL = """
WITH d AS (SELECT dept_id, COUNT(*) AS dept_headcount, AVG(salary) AS dept_salary FROM employees GROUP BY dept_id)
SELECT e.emp_id, e.emp_name, e.dept_id, e.salary, d.dept_headcount, d.dept_salary
FROM employees e JOIN d USING (dept_id) WHERE e.salary > 50000
"""
