"""Department reassignments, and reports on staffing history and the management hierarchy."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tellerline.functions.dates import month_start
from tellerline.models import salaries
from tellerline.operators import staffing
from tellerline.plans.steps import read_feed_inputs
from tellerline.policy import DEFAULT_RUN_TIME
from tellerline.sources.books import Books, Step, read_table, read_tables
from tellerline.sources.tables import (
    CHANGE_OUTCOMES,
    CHANGE_REQUESTS,
    DEPARTMENTS,
    EMPLOYEES,
    MOVEMENTS,
    STATUS_HISTORY,
)


def reassign_departments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply department reassignment requests and append each assignment to the movement log."""
    store = Books(spark, source, target)

    def run_step(step: Step) -> None:
        inputs = read_feed_inputs(
            store, (EMPLOYEES, DEPARTMENTS), CHANGE_REQUESTS, keyed=MOVEMENTS
        )
        result = staffing.reassign_departments(*inputs)
        step.replace(EMPLOYEES, result.employees)
        step.append(MOVEMENTS, result.movements)
        step.mark(MOVEMENTS.name, result.high_water)
        step.append(CHANGE_OUTCOMES, result.outcomes)
        movement_cols = (
            "movement_id",
            "old_department_id",
            "new_department_id",
            "movement_date",
        )
        step.report(
            result.outcomes.select("seq", "code", "employee_id", *movement_cols)
        )

    return store.run_once(
        "reassign_departments", store.delivery(CHANGE_REQUESTS), run_step
    )


def department_stints(spark: SparkSession, source: str) -> DataFrame:
    """Return each employee's department assignments with their start and end dates."""
    return staffing.department_stints(*read_tables(spark, source, EMPLOYEES, MOVEMENTS))


def monthly_department_headcount(
    spark: SparkSession,
    source: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    months: int = 12
) -> DataFrame:
    """Return headcount and absences per department on the first day of each recent month."""
    tables = read_tables(
        spark, source, EMPLOYEES, DEPARTMENTS, STATUS_HISTORY, MOVEMENTS
    )
    month_starts = [month_start(run_time, months_ago) for months_ago in range(months)]
    return staffing.monthly_department_headcount(*tables, month_starts)


def employee_leave_days(
    spark: SparkSession, source: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return leave days per employee and year, counting overlapping periods once."""
    return staffing.employee_leave_days(
        read_table(spark, source, STATUS_HISTORY), run_time
    )


def management_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Return each employee's top manager, hierarchy depth and subordinate headcount and payroll."""
    return staffing.management_rollup(read_table(spark, source, EMPLOYEES))


def salary_benchmark(
    spark: SparkSession, source: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compare each salary with the value predicted from position, department and tenure."""
    return salaries.salary_benchmark(read_table(spark, source, EMPLOYEES), run_time)
