"""Keyed-record operators: equi-joins, grouped means and department reports.

Joins are left to Catalyst and adaptive query execution: a side whose measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` is broadcast (the engine
checks the size at run time), anything larger is a shuffled sort-merge join, and
AQE splits skewed partitions.  Counts are aggregated before they meet a join so
that a department holding a tenth of all employees contributes one row, not a
tenth of the table, to the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphmat.operators.degree import utc_day


def equi_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    columns: Sequence[Column],
    how: str = "inner",
) -> DataFrame:
    """Many-to-many single-key join; NULL keys never match.

    ``columns`` are expressions over ``F.col("l.<name>")`` and ``F.col("r.<name>")``."""
    cond = F.col(f"l.{left_key}") == F.col(f"r.{right_key}")
    return left.alias("l").join(right.alias("r"), cond, how).select(*columns)


def employee_department_pairs(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """(dno, ename, dname): every employee row with every department row of its number.

    Repeated rows are not merged and names are passed through untouched."""
    return equi_join(
        employees,
        departments,
        "dno",
        "dno",
        [F.col("l.dno").alias("dno"), F.col("l.name").alias("ename"), F.col("r.name").alias("dname")],
    )


def group_mean(df: DataFrame, key: str, value: str, mean_name: str = "mean") -> DataFrame:
    """(key, mean): sum of the non-null values over their count; NULL if none."""
    return df.groupBy(key).agg(F.avg(value).alias(mean_name))


def mean_per_key_per_day(measures: DataFrame) -> DataFrame:
    """(key, day, mean) with day the UTC date of ``recorded_at``."""
    return measures.groupBy("key", utc_day(F.col("recorded_at")).alias("day")).agg(
        F.avg("value").alias("mean")
    )


def department_headcount(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """(dno, dname, employees) for every distinct department row with a number.

    Employees are counted per number before the join; a number held by two
    names reports the same count under each, and a department without
    employees reports 0."""
    counts = employees.filter(F.col("dno").isNotNull()).groupBy("dno").agg(F.count(F.lit(1)).alias("employees"))
    depts = departments.filter(F.col("dno").isNotNull()).select("dno", F.col("name").alias("dname")).distinct()
    return depts.join(counts, "dno", "left").select(
        "dno", "dname", F.coalesce(F.col("employees"), F.lit(0)).alias("employees")
    )


def employees_without_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """(emp_id, name, dno) of employee rows that the department join drops."""
    numbers = departments.filter(F.col("dno").isNotNull()).select("dno").distinct()
    return employees.join(numbers, "dno", "left_anti").select("emp_id", "name", "dno")
