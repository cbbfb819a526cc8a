"""Replay department and employee requests, which are independent of the other tables."""

from collections.abc import Iterator, Mapping
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerline.functions.outcomes import accepted
from tellerline.operators import edits, maintenance, staffing
from tellerline.operators.lifetimes import CREATED_AT, union_accepted_inserts
from tellerline.operators.replay.timeline import ReplayEffects
from tellerline.scale.joins import with_presence
from tellerline.scale.ordering import BlockPlan
from tellerline.scale.scratch import Pin, pin, read_checkpoints
from tellerline.sources.schema import Table
from tellerline.sources.tables import DEPARTMENTS, EMPLOYEES, MOVEMENTS


def replay_staff(
    stored_tables: Mapping[Table, DataFrame],
    high_water_marks: Mapping[Table, int],
    changes: DataFrame,
    effects: ReplayEffects,
) -> None:
    """Apply department inserts, hires and reassignments. New rows are visible to later requests."""
    created = maintenance.add_departments(
        stored_tables[DEPARTMENTS], changes, high_water_marks[DEPARTMENTS]
    )
    departments = union_accepted_inserts(stored_tables[DEPARTMENTS], created.outcomes)
    hired = hire_in_order(
        stored_tables[EMPLOYEES], departments, changes, high_water_marks[EMPLOYEES]
    )
    employees = union_accepted_inserts(stored_tables[EMPLOYEES], hired.outcomes)
    reassigned = staffing.reassign_departments(
        employees, departments, changes, high_water_marks[MOVEMENTS]
    )

    effects.tables.update({DEPARTMENTS: created.table, EMPLOYEES: reassigned.employees})
    effects.appended[MOVEMENTS] = reassigned.movements
    for table, result in (
        (DEPARTMENTS, created),
        (EMPLOYEES, hired),
        (MOVEMENTS, reassigned),
    ):
        effects.high_water[table] = result.high_water
        effects.record(result.outcomes, table.key)


def hire_in_order(
    employees: DataFrame, departments: DataFrame, changes: DataFrame, high_water: int
) -> edits.Applied:
    """Insert employees whose manager may be an earlier hire in the batch, in at most two passes.

    New keys are consecutive, so a new manager exists if enough earlier hires have succeeded. The
    first pass assumes that all new managers exist. A hire's ``slack`` is the number of earlier
    rejections it can tolerate with its manager's key still assigned. Only these slack values are
    scanned sequentially.
    """
    hire_batch = maintenance.build_request_batch(changes, "add_employee")
    has_new_manager = F.col("manager_id") > high_water

    def insert_employees(requests: DataFrame) -> edits.Applied:
        assumed_manager_id = F.when(
            has_new_manager & ~F.col("refused"), F.col("manager_id")
        )
        manager_columns = {
            "new_manager": assumed_manager_id,
            "manager_id": F.nullif("manager_id", assumed_manager_id),
        }
        batch = hire_batch._replace(requests=requests.withColumns(manager_columns))
        parents = {DEPARTMENTS: departments}
        return edits.append_rows(employees, EMPLOYEES, batch, high_water, parents)

    hired = insert_employees(hire_batch.requests.withColumn("refused", F.lit(False)))
    unverified_hires = hired.outcomes.filter(accepted() & F.isnotnull("new_manager"))
    rejections = _find_rejected_hires(
        pin(
            unverified_hires.selectExpr("seq", "employee_id - 1 - new_manager AS slack")
        )
    )
    if any(part.rows for part in rejections):
        hired = insert_employees(
            with_presence(
                hire_batch.requests, "seq", read_checkpoints(rejections), "refused"
            )
        )

    manager_id = F.coalesce("manager_id", F.when(accepted(), F.col("new_manager")))
    outcomes = hired.outcomes.withColumn("manager_id", manager_id).drop(
        "new_manager", "refused"
    )
    table = union_accepted_inserts(employees, outcomes).drop(CREATED_AT)
    return replace(hired, table=table, outcomes=outcomes)


def _find_rejected_hires(unverified_hires: Pin) -> list[Pin]:
    """Return, per block, the ``seq`` of each hire with more earlier rejections than its slack."""
    block_plan = BlockPlan.plan(
        unverified_hires.frame, [], ["seq"], unverified_hires.rows
    )
    parts = []
    for block_index in range(len(block_plan) if unverified_hires.rows else 0):
        block = unverified_hires.frame.filter(block_plan.holds(block_index))
        parts.append(
            pin(
                _scan_block_for_rejections(
                    block, refused_before=sum(part.rows for part in parts)
                )
            )
        )
    return parts


def _scan_block_for_rejections(block: DataFrame, refused_before: int) -> DataFrame:
    def filter_rejected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rejected_count = refused_before
        for batch in batches:
            rejected_mask = []
            for slack in batch["slack"].to_pylist():
                rejected_mask.append(rejected_count > slack)
                rejected_count += rejected_mask[-1]
            yield batch.select(["seq"]).filter(pa.array(rejected_mask, pa.bool_()))

    return (
        block.repartition(1)
        .sortWithinPartitions("seq")
        .mapInArrow(filter_rejected, "seq bigint")
    )
