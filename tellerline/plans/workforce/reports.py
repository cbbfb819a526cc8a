"""Read-only workforce reports."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tellerline import policy
from tellerline.operators import workforce
from tellerline.policy import DEFAULT_RUN_TIME
from tellerline.sources.books import read_table, read_tables
from tellerline.sources.tables import (
    CHANGE_REQUESTS,
    DEPARTMENTS,
    EMPLOYEES,
    MOVEMENTS,
    STATUS_HISTORY,
)


def department_names(spark: SparkSession, source: str) -> DataFrame:
    """Return the name of each department."""
    return workforce.department_names(read_table(spark, source, DEPARTMENTS))


def employee_salaries(spark: SparkSession, source: str) -> DataFrame:
    """Return each employee's name and salary."""
    return workforce.employee_salaries(read_table(spark, source, EMPLOYEES))


def employee_emails(
    spark: SparkSession, source: str, *, domain: str = policy.EMAIL_DOMAIN
) -> DataFrame:
    """Generate a company email address from each employee's name."""
    return workforce.employee_emails(read_table(spark, source, EMPLOYEES), domain)


def tenured_employees(
    spark: SparkSession,
    source: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    years: int = policy.TENURE_YEARS,
) -> DataFrame:
    """Return employees with at least the given number of years of tenure."""
    return workforce.tenured_employees(
        read_table(spark, source, EMPLOYEES), run_time, years
    )


def employees_name_contains(
    spark: SparkSession, source: str, *, text: str = policy.NAME_SEARCH
) -> DataFrame:
    """Return employees with ``text`` in any part of their name (case-insensitive)."""
    return workforce.employees_name_contains(read_table(spark, source, EMPLOYEES), text)


def employees_without_manager(spark: SparkSession, source: str) -> DataFrame:
    """Return employees with no manager assigned."""
    return workforce.employees_without_manager(read_table(spark, source, EMPLOYEES))


def senior_high_earners(
    spark: SparkSession,
    source: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    salary: Decimal = policy.HIGH_SALARY,
) -> DataFrame:
    """Return long-tenured employees paid more than ``salary``, sorted by first name descending."""
    return workforce.senior_high_earners(
        read_table(spark, source, EMPLOYEES), run_time, salary
    )


def top_earners_per_department(
    spark: SparkSession, source: str, *, count: int = policy.TOP_EARNERS
) -> DataFrame:
    """Return the highest-paid employees in each department."""
    employees, departments = read_tables(spark, source, EMPLOYEES, DEPARTMENTS)
    return workforce.top_earners_per_department(employees, departments, count)


def lowest_payroll_department(spark: SparkSession, source: str) -> DataFrame:
    """Return the department with the lowest total payroll, excluding those with no employees."""
    return workforce.lowest_payroll_department(
        *read_tables(spark, source, EMPLOYEES, DEPARTMENTS)
    )


def average_salary_by_department(spark: SparkSession, source: str) -> DataFrame:
    """Return the average salary per department, excluding those with no employees."""
    employees, departments = read_tables(spark, source, EMPLOYEES, DEPARTMENTS)
    return workforce.average_salary_by_department(employees, departments)


def recent_multi_department(
    spark: SparkSession,
    source: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    months: int = policy.RECENT_MONTHS,
) -> DataFrame:
    """Return employees assigned to more than one department in the last ``months`` months."""
    return workforce.recent_multi_department(
        read_table(spark, source, MOVEMENTS), run_time, months
    )


def single_department_employees(spark: SparkSession, source: str) -> DataFrame:
    """Return employees whose logged movements all have the same destination department."""
    return workforce.single_department_employees(read_table(spark, source, MOVEMENTS))


def employee_movements(spark: SparkSession, source: str) -> DataFrame:
    """Return the movement history of employees with a move request in the change feed."""
    movements, changes = read_tables(spark, source, MOVEMENTS, CHANGE_REQUESTS)
    employee_ids = changes.filter("kind = 'move_employee'").select("employee_id")
    return workforce.employee_movements(movements, employee_ids)


def dismissed_employees(spark: SparkSession, source: str) -> DataFrame:
    """Return each dismissal with the employee's name."""
    return workforce.dismissed_employees(
        *read_tables(spark, source, EMPLOYEES, STATUS_HISTORY)
    )


def employees_on_maternity(spark: SparkSession, source: str) -> DataFrame:
    """Return employees with an open maternity leave record."""
    return workforce.employees_on_maternity(
        *read_tables(spark, source, EMPLOYEES, STATUS_HISTORY)
    )


def employees_on_leave(spark: SparkSession, source: str) -> DataFrame:
    """Return employees with an open vacation or sick leave record."""
    return workforce.employees_on_leave(
        *read_tables(spark, source, EMPLOYEES, STATUS_HISTORY)
    )
