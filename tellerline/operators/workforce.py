"""Employee reports. All ignore ``employees.status`` and use exact string comparison."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerline import policy
from tellerline.functions.dates import timestamp_literal, months_before, tenure_cutoff
from tellerline.functions.money import SALARY, TOTAL
from tellerline.scale.joins import lookup

_NAME_COLUMNS = ("first_name", "last_name")


def department_names(departments: DataFrame) -> DataFrame:
    """Return the name of every department."""
    return departments.select("name")


def employee_salaries(employees: DataFrame) -> DataFrame:
    """Return every employee's name and salary."""
    return employees.select(*_NAME_COLUMNS, "salary")


def employee_emails(
    employees: DataFrame, domain: str = policy.EMAIL_DOMAIN
) -> DataFrame:
    """Build ``first.last@domain`` from lowercased names. Identical names get the same address."""
    first, last = (F.lower(F.coalesce(name, F.lit(""))) for name in _NAME_COLUMNS)
    email = F.concat(first, F.lit("."), last, F.lit(f"@{domain}"))
    return employees.select(*_NAME_COLUMNS, email.alias("email"))


def tenured_employees(
    employees: DataFrame, as_of: datetime, years: int = policy.TENURE_YEARS
) -> DataFrame:
    """Return employees with at least ``years`` of service, counted in calendar months."""
    return employees.filter(
        F.col("start_date") < timestamp_literal(tenure_cutoff(as_of, years))
    )


def employees_name_contains(employees: DataFrame, text: str) -> DataFrame:
    """Return employees whose first, middle or last name contains ``text``, ignoring case."""
    substring = F.lower(F.lit(text))
    first, last, middle = (
        F.lower(name).contains(substring) for name in (*_NAME_COLUMNS, "middle_name")
    )
    return employees.filter(first | last | middle)


def employees_without_manager(employees: DataFrame) -> DataFrame:
    """Return employees whose ``manager_id`` is null."""
    return employees.filter(F.isnull("manager_id")).select(
        "employee_id", *_NAME_COLUMNS
    )


def senior_high_earners(
    employees: DataFrame,
    as_of: datetime,
    salary: Decimal = policy.HIGH_SALARY,
    years: int = policy.TENURE_YEARS,
) -> DataFrame:
    """Return tenured employees paid more than ``salary``.

    Rows are sorted by first name descending, with null and empty names first.
    """
    return (
        tenured_employees(employees, as_of, years)
        .filter(F.col("salary") > salary)
        .select(*_NAME_COLUMNS, "salary")
        # The extra sort keys avoid skew by splitting a common first name across partitions.
        .orderBy(
            F.nullif("first_name", F.lit("")).desc_nulls_first(), "last_name", "salary"
        )
    )


def top_earners_per_department(
    employees: DataFrame, departments: DataFrame, count: int = policy.TOP_EARNERS
) -> DataFrame:
    """Return the ``count`` highest-paid employees per department, breaking ties by lowest ID.

    Spark also applies the rank filter before the shuffle, so large departments do not cause skew.
    """
    salary_window = Window.partitionBy("department_id").orderBy(
        F.desc("salary"), "employee_id"
    )
    ranked = employees.withColumn("rank", F.row_number().over(salary_window))
    top_earners = _with_department(ranked.filter(F.col("rank") <= count), departments)
    return top_earners.select("department", *_NAME_COLUMNS, "salary")


def lowest_payroll_department(
    employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return the staffed department with the lowest payroll, breaking ties by department name."""
    return (
        _sum_payroll_by_department(employees, departments)
        .select("department", F.col("payroll").cast(TOTAL).alias("total_salary"))
        .orderBy("total_salary", "department")
        .limit(1)
    )


def average_salary_by_department(
    employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return each staffed department's average salary, rounded to cents.

    Departments with the same name are aggregated together.
    """
    # ``avg`` rounds to six decimal places, and rounding again to two can be off by a cent.
    mean = (F.sum("payroll").cast("decimal(20,2)") / F.sum("staff")).cast(SALARY)
    return (
        _sum_payroll_by_department(employees, departments)
        .groupBy("department")
        .agg(mean.alias("avg_salary"))
    )


def recent_multi_department(
    movements: DataFrame, as_of: datetime, months: int = policy.RECENT_MONTHS
) -> DataFrame:
    """Return employees moved to more than one department since ``months`` before ``as_of``."""
    return (
        movements.filter(
            F.col("movement_date") >= timestamp_literal(months_before(as_of, months))
        )
        .groupBy("employee_id")
        .agg(F.count_distinct("new_department_id").alias("dept_count"))
        .filter("dept_count > 1")
    )


def single_department_employees(movements: DataFrame) -> DataFrame:
    """Return employees only ever moved to one department, excluding those with no movements."""
    has_one_department = F.min("new_department_id") == F.max("new_department_id")
    return (
        movements.groupBy("employee_id")
        .agg(has_one_department.alias("one"))
        .filter("one")
        .drop("one")
    )


def employee_movements(movements: DataFrame, employee_ids: DataFrame) -> DataFrame:
    """Return the distinct movement records of the given employees."""
    distinct_ids = employee_ids.toDF("employee_id").distinct()
    matched = lookup(movements, distinct_ids, "employee_id", "left_semi")
    return matched.select(*movements.columns).distinct()


def dismissed_employees(employees: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per dismissal, with or without an end date."""
    return _get_status_periods(employees, history, F.col("status") == policy.DISMISSED)


def employees_on_maternity(employees: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per maternity leave that has no end date."""
    return _get_status_periods(
        employees, history, _has_open_status(policy.MATERNITY)
    ).select("employee_id", *_NAME_COLUMNS)


def employees_on_leave(employees: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per vacation or sick leave that has no end date."""
    return _get_status_periods(
        employees, history, _has_open_status(policy.VACATION, policy.SICK)
    )


def _has_open_status(*statuses: str) -> Column:
    return F.col("status").isin(*statuses) & F.isnull("end_date")


def _get_status_periods(
    employees: DataFrame, history: DataFrame, condition: Column
) -> DataFrame:
    joined = history.filter(condition).join(
        employees.select("employee_id", *_NAME_COLUMNS), "employee_id"
    )
    return joined.select("employee_id", *_NAME_COLUMNS, "status", "start_date")


def _sum_payroll_by_department(
    employees: DataFrame, departments: DataFrame
) -> DataFrame:
    totals = employees.groupBy("department_id").agg(
        F.sum("salary").alias("payroll"), F.count("salary").alias("staff")
    )
    return _with_department(totals, departments)


def _with_department(df: DataFrame, departments: DataFrame) -> DataFrame:
    return df.join(departments.withColumnRenamed("name", "department"), "department_id")
