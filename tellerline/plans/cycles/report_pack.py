"""The standard set of workforce and client reports, published together."""

from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tellerline.operators import clients, workforce
from tellerline.policy import DEFAULT_RUN_TIME, NAME_SEARCH
from tellerline.scale.parallel import concurrently
from tellerline.sources.books import Books, Step
from tellerline.sources.tables import (
    ACCOUNTS,
    CLIENTS,
    DEPARTMENTS,
    EMPLOYEES,
    MOVEMENTS,
    STATUS_HISTORY,
)


def publish_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write each standard report to its own directory. Returns the row count per report.

    Rerunning with the same ``run_time`` atomically replaces that run's reports.
    """
    store = Books(spark, source, target)
    reports = _build_reports(store, run_time)

    def stage_writes(step: Step) -> None:
        writes = [
            partial(step.publish_now, report_name(report, run_time), df)
            for report, df in reports.items()
        ]
        counts = [result.rows for result in concurrently(spark, writes)]
        summary = pa.table({"report": list(reports), "row_count": counts})
        step.report(spark.createDataFrame(summary).coalesce(1))

    return store.run("publish_reports", stage_writes)


def report_name(report: str, run_time: datetime) -> str:
    """Return a report's path within the target, also used as its name in ``Books.output``."""
    return f"reports/{run_time:%Y%m%dT%H%M%S}/{report}"


def _build_reports(store: Books, run_time: datetime) -> dict[str, DataFrame]:
    departments, employees, movements, history, clients_df, accounts = store.read_all(
        DEPARTMENTS, EMPLOYEES, MOVEMENTS, STATUS_HISTORY, CLIENTS, ACCOUNTS
    )
    return {
        "department_names": workforce.department_names(departments),
        "employee_salaries": workforce.employee_salaries(employees),
        "employee_emails": workforce.employee_emails(employees),
        "tenured_employees": workforce.tenured_employees(employees, run_time),
        "employees_name_contains": workforce.employees_name_contains(
            employees, NAME_SEARCH
        ),
        "recent_multi_department": workforce.recent_multi_department(
            movements, run_time
        ),
        "single_department_employees": workforce.single_department_employees(movements),
        "dismissed_employees": workforce.dismissed_employees(employees, history),
        "employees_on_maternity": workforce.employees_on_maternity(employees, history),
        "employees_on_leave": workforce.employees_on_leave(employees, history),
        "employees_without_manager": workforce.employees_without_manager(employees),
        "senior_high_earners": workforce.senior_high_earners(employees, run_time),
        "top_earners_per_department": workforce.top_earners_per_department(
            employees, departments
        ),
        "lowest_payroll_department": workforce.lowest_payroll_department(
            employees, departments
        ),
        "average_salary_by_department": workforce.average_salary_by_department(
            employees, departments
        ),
        "foreign_currency_clients": clients.foreign_currency_clients(
            clients_df, accounts
        ),
        "zero_balance_clients": clients.zero_balance_clients(clients_df, accounts),
    }
