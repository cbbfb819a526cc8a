"""Streaming updates to employees' departments and the movement log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.operators import staffing
from tellerline.operators.edits import update_from_latest
from tellerline.operators.keys import assign_keys
from tellerline.scale.scratch import pin
from tellerline.sources.books import Books, Step
from tellerline.sources.schema import Field, Table
from tellerline.sources.tables import (
    CHANGE_OUTCOMES,
    CHANGE_REQUESTS,
    DEPARTMENTS,
    EMPLOYEES,
    MOVEMENTS,
)
from tellerline.streaming.runner import run_stream

# Movements logged by this stream, with the ``seq`` needed to order late-arriving requests.
LIVE_MOVEMENTS = Table(
    "live_department_movements",
    (Field("seq", "bigint"), *MOVEMENTS.fields),
    starts_empty=True,
)


def stream_department_movements(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Apply and log reassignments, which may arrive out of order. Return the logged movements.

    A late request is inserted into the history by ``seq``. The employee's current department is
    unchanged, and the next movement is corrected to start from the late request's destination.
    Its surrogate key is still allocated after those already assigned.
    """
    store = Books(spark, source, target)

    def process_batch(step: Step, batch: DataFrame) -> None:
        employees, departments, _ = store.read_all(EMPLOYEES, DEPARTMENTS, MOVEMENTS)
        requests = store.unanswered(CHANGE_REQUESTS, batch)
        outcomes = pin(
            staffing.validate_reassignments(employees, departments, requests)
        ).frame
        merged = staffing.merge_movements(
            store.read(LIVE_MOVEMENTS), outcomes.filter("logged")
        )
        keyed = assign_keys(
            merged, "new_key", store.high_water(MOVEMENTS), where=F.col("logged")
        )
        movements = keyed.rows.withColumn(
            MOVEMENTS.key, F.coalesce("new_key", MOVEMENTS.key)
        )
        on_time = movements.filter("logged AND NOT is_late")
        department_updates = on_time.withColumnRenamed(
            "new_department_id", "department_id"
        )
        updated = update_from_latest(
            employees, department_updates, EMPLOYEES.key, ["department_id"]
        )

        step.patch(EMPLOYEES, updated.filter("edited"))
        step.patch(MOVEMENTS, movements)
        step.patch(LIVE_MOVEMENTS, movements)
        step.mark(MOVEMENTS.name, keyed.high_water)
        step.append(CHANGE_OUTCOMES, outcomes)

    changes = store.stream(CHANGE_REQUESTS, files_per_batch)
    move_requests = changes.filter("kind = 'move_employee'")
    move_requests = move_requests.select(
        "seq", "ts", "kind", "employee_id", "department_id"
    )
    run_stream(
        store, "stream_department_movements", move_requests, process_batch, poll_seconds
    )
    return store.read(LIVE_MOVEMENTS).drop(MOVEMENTS.key)
