"""Row-level changes to the employees table, each kept as a table version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.operators.versioned import VersionedTable
from tarn.session import new_work_dir, read_table

RAISE = 100


def employees_as_table(spark: SparkSession, sf_dir: str, label: str = "employees") -> VersionedTable:
    """The employees rows stored as a new versioned table (version 0)."""
    rows = read_table(spark, sf_dir, "employees").select("id", "name", "salary")
    return VersionedTable.create_from(rows, f"{new_work_dir(spark, label)}/employees")


def raise_salary(table: VersionedTable, name_pattern: str, amount: int = RAISE):
    """``UPDATE employees SET salary = salary + amount WHERE name LIKE pattern``.

    LIKE is case-sensitive and a NULL name never matches; a NULL salary stays NULL.
    """
    cond: Column = F.col("name").like(name_pattern)
    return table.update({"salary": F.col("salary") + F.lit(amount)}, cond, predicate=f"name LIKE '{name_pattern}'")


def employees_salary_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raise salaries of names starting with a capital A, as a new version."""
    t = employees_as_table(spark, sf_dir)
    raise_salary(t, "A%")
    return t.read()


EMPLOYEES_SALARY_UPDATE_SQL = """
SELECT id, name, CASE WHEN name LIKE 'A%' THEN salary + 100 ELSE salary END AS salary FROM employees
"""


def employees_infix_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raise salaries of names containing 'Jan', as a new version."""
    t = employees_as_table(spark, sf_dir)
    raise_salary(t, "%Jan%")
    return t.read()


EMPLOYEES_INFIX_UPDATE_SQL = """
SELECT id, name, CASE WHEN name LIKE '%Jan%' THEN salary + 100 ELSE salary END AS salary FROM employees
"""


def employees_delete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete every row as a new version; earlier versions stay readable."""
    t = employees_as_table(spark, sf_dir)
    t.delete()
    if t.read(0).limit(1).count() == 0 and t.entry(0).rows_after > 0:
        raise RuntimeError("the version before the delete is no longer readable")
    return t.read()


EMPLOYEES_DELETE_SQL = "SELECT id, name, salary FROM employees WHERE false"
