"""Jobs that add employees and departments."""

from pyspark.sql import DataFrame, SparkSession

from tellerline.operators import maintenance
from tellerline.plans.steps import apply_feed
from tellerline.scale.scratch import pin
from tellerline.sources.books import Books, Step
from tellerline.sources.tables import CHANGE_REQUESTS, DEPARTMENTS, EMPLOYEES

READABLE_HIRINGS = "readable_hirings"
UNREADABLE_HIRINGS = "quarantine/hirings"


def add_employees(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert new employees. Returns each request's outcome code, key, salary and start date."""
    return apply_feed(
        Books(spark, source, target),
        maintenance.add_employees,
        tables=(EMPLOYEES, DEPARTMENTS),
        feed=CHANGE_REQUESTS,
        inserts=True,
        report=("seq", "code", "employee_id", "salary", "start_date"),
    )


def add_departments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Create the requested departments. Returns each request's outcome code and new row."""
    return apply_feed(
        Books(spark, source, target),
        maintenance.add_departments,
        tables=(DEPARTMENTS,),
        feed=CHANGE_REQUESTS,
        inserts=True,
        report=("seq", "code", *DEPARTMENTS.columns),
    )


def conform_employee_rows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse hiring requests into typed rows without inserting any employees.

    Rows that fail to parse are quarantined with their raw text.
    """
    store = Books(spark, source, target)
    raw_columns = ("salary_text", "start_text")

    def stage_writes(step: Step) -> None:
        parsed = pin(
            maintenance.conform_employee_rows(store.read(CHANGE_REQUESTS))
        ).frame
        step.publish(
            READABLE_HIRINGS, parsed.filter("NOT unreadable").drop(*raw_columns)
        )
        step.publish(UNREADABLE_HIRINGS, parsed.filter("unreadable"))

    store.run("conform_employee_rows", stage_writes)
    quarantined = store.output(UNREADABLE_HIRINGS).drop(*raw_columns)
    return store.output(READABLE_HIRINGS).unionByName(quarantined)
