"""Employee reassignments, department histories, absences and the management hierarchy."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline import codes, policy
from tellerline.functions.dates import timestamp_array_literal, whole_seconds
from tellerline.functions.money import TOTAL, coalesce_zero
from tellerline.functions.outcomes import Rule, accepted, with_outcome
from tellerline.graphs.chains import aggregate_hierarchy
from tellerline.operators.edits import NO_SUCH_ROW, update_from_latest, select_requests
from tellerline.operators.keys import assign_keys
from tellerline.operators.lifetimes import with_exists_flag
from tellerline.scale.joins import lookup
from tellerline.scale.ordering import (
    BlockPlan,
    preceding_count,
    next_non_null,
    previous_non_null,
    scan_by_key,
)
from tellerline.scale.scratch import pin
from tellerline.sources.tables import MOVEMENTS


@dataclass(frozen=True)
class ReassignmentResult:
    """Updated employees, new movement rows with ids up to ``high_water``, and all outcomes."""

    employees: DataFrame
    movements: DataFrame
    outcomes: DataFrame
    high_water: int


def reassign_departments(
    employees: DataFrame, departments: DataFrame, changes: DataFrame, high_water: int
) -> ReassignmentResult:
    """Reassign employees, logging every assignment even if the department is unchanged."""
    moves = pin(validate_reassignments(employees, departments, changes))
    logged_moves = moves.frame.filter("logged")
    keyed = assign_keys(
        with_old_department(logged_moves, moves.rows), "movement_id", high_water
    )
    skipped_moves = moves.frame.filter("NOT logged").drop(
        "new_department_id", "movement_date"
    )
    updates = logged_moves.withColumnRenamed("new_department_id", "department_id")
    updated_employees = update_from_latest(
        employees, updates, "employee_id", ["department_id"]
    )
    return ReassignmentResult(
        employees=updated_employees.select(*employees.columns),
        movements=keyed.rows.select(*MOVEMENTS.columns),
        outcomes=keyed.rows.unionByName(skipped_moves, allowMissingColumns=True),
        high_water=keyed.high_water,
    )


def validate_reassignments(
    employees: DataFrame, departments: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each reassignment with its outcome, ``logged`` flag and ``stored_department_id``.

    A request for an unknown employee is a no-op rather than an error.
    """
    columns = (
        "employee_id",
        "department_id AS new_department_id",
        "ts AS movement_date",
    )
    moves = select_requests(changes, "move_employee", *columns)
    moves = moves.withColumn("movement_date", whole_seconds("movement_date"))
    moves = with_exists_flag(
        moves, "new_department_id", departments, "department_id", "has_place"
    )
    join_key = "employee_id"
    moves = with_exists_flag(
        moves, join_key, employees, join_key, "known", carry=["department_id"]
    )
    validated = with_outcome(
        moves.withColumnRenamed("department_id", "stored_department_id"),
        Rule(~F.col("known"), codes.OK, NO_SUCH_ROW),
        Rule(~F.col("has_place"), codes.INVALID, "department_id is missing or unknown"),
    )
    return validated.withColumn("logged", F.col("known") & accepted()).drop(
        "known", "has_place"
    )


def with_old_department(
    logged_moves: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Add ``old_department_id``: the previous destination by ``seq``, or the stored department."""
    scanned = scan_by_key(
        logged_moves,
        ["employee_id"],
        ["seq"],
        row_count,
        came_from=previous_non_null("new_department_id"),
    )
    old_department = F.coalesce("came_from", "stored_department_id")
    return scanned.withColumn("old_department_id", old_department).drop("came_from")


def merge_movements(existing_moves: DataFrame, new_moves: DataFrame) -> DataFrame:
    """Merge ``new_moves`` into ``existing_moves`` in order. Both must have a ``seq`` column.

    Returns the new moves with their ``old_department_id``, plus existing moves that now directly
    follow a new one, with that column corrected. A new move ``is_late`` if an existing move has a
    higher ``seq``.
    """
    employee_ids = new_moves.select("employee_id").distinct()
    history = lookup(
        existing_moves, employee_ids, "employee_id", "left_semi"
    ).withColumn("logged", F.lit(False))
    moves = pin(new_moves.unionByName(history, allowMissingColumns=True))
    scanned = scan_by_key(
        moves.frame,
        ["employee_id"],
        ["seq"],
        moves.rows,
        before=previous_non_null("struct(logged, new_department_id)"),
        next_written=next_non_null("IF(logged, NULL, struct(old_department_id))"),
    )
    old_department = (
        F.when(F.col("before.logged"), F.col("before.new_department_id"))
        .when(F.isnotnull("next_written"), F.col("next_written.old_department_id"))
        .otherwise(F.col("stored_department_id"))
    )
    upserts = scanned.filter("logged OR before.logged")
    columns = {
        "old_department_id": old_department,
        "is_late": F.isnotnull("next_written"),
    }
    return upserts.withColumns(columns).drop("before", "next_written")


def department_stints(employees: DataFrame, movements: DataFrame) -> DataFrame:
    """Return each employee's contiguous periods in a department, from their start date onward."""
    first_moves = movements.groupBy("employee_id").agg(_first_movement())
    # Hire events have a null movement date and id, so they sort before the employee's movements.
    hire_events = employees.join(first_moves, "employee_id", "left").select(
        "employee_id",
        _initial_department().alias("department_id"),
        F.col("start_date").alias("from_date"),
    )
    matched_moves = lookup(
        movements, employees.select("employee_id"), "employee_id", "left_semi"
    )
    move_events = matched_moves.selectExpr(
        "employee_id",
        "new_department_id AS department_id",
        "movement_date AS from_date",
        "movement_date",
        "movement_id",
    )
    events = move_events.distinct().unionByName(hire_events, allowMissingColumns=True)

    block_plan = BlockPlan.plan(
        movements, ["employee_id"], ["movement_date", "movement_id"]
    )
    scanned = block_plan.scan(events, before=previous_non_null("department_id"))
    stint_starts = scanned.filter("before IS NULL OR before != department_id")
    stints = block_plan.scan(
        stint_starts, earlier=preceding_count(), to_date=next_non_null("from_date")
    )
    return stints.selectExpr(
        "employee_id",
        "int(earlier + 1) AS stint_no",
        "department_id",
        "from_date",
        "to_date",
    )


def monthly_department_headcount(
    employees: DataFrame,
    departments: DataFrame,
    status_history: DataFrame,
    movements: DataFrame,
    month_starts: Sequence[datetime],
) -> DataFrame:
    """Return each department's headcount and number on leave at each of ``month_starts``.

    Movements and status history are each aggregated first to one row per employee, holding an array
    with one entry per month.
    """

    def aggregate_per_month(sql_template: str) -> Column:
        entries = (
            sql_template.format(at=f"TIMESTAMP_NTZ '{start}'") for start in month_starts
        )
        return F.expr(f"array({', '.join(entries)})")

    move_struct = "(movement_date, movement_id, new_department_id)"
    last_move_sql = f"max(IF(movement_date <= {{at}}, {move_struct}, NULL))"
    monthly_departments = movements.groupBy("employee_id").agg(
        _first_movement(),
        aggregate_per_month(last_move_sql)["new_department_id"].alias("moved_to"),
    )
    # Dismissal takes precedence over absence: true if dismissed, false if absent, null if at work.
    in_period_sql = "start_date <= {at} AND (end_date IS NULL OR end_date > {at})"
    dismissed_sql = f"max(IF({in_period_sql}, status = '{policy.DISMISSED}', NULL))"
    monthly_statuses = (
        status_history.filter(F.col("status").isin(policy.DISMISSED, *policy.ABSENCES))
        .groupBy("employee_id")
        .agg(aggregate_per_month(dismissed_sql).alias("dismissed"))
    )

    months = F.posexplode(timestamp_array_literal(month_starts)).alias("month", "at")
    counts = (
        employees.join(monthly_departments, "employee_id", "left")
        .join(monthly_statuses, "employee_id", "left")
        .select("*", months)
        .filter("start_date <= at AND dismissed[month] IS NOT TRUE")
        .withColumn(
            "department_id",
            F.coalesce(F.expr("moved_to[month]"), _initial_department()),
        )
        .groupBy("at", "department_id")
        .agg(
            F.count("*").alias("headcount"),
            F.expr("count(dismissed[month]) AS on_leave"),
        )
    )
    return (
        departments.select("department_id", months)
        .join(counts, ["at", "department_id"], "left")
        .selectExpr("date(at) AS month_start", "department_id", "headcount", "on_leave")
        .fillna(0, ["headcount", "on_leave"])
    )


def employee_leave_days(status_history: DataFrame, as_of: datetime) -> DataFrame:
    """Count absence days by type per employee and year, up to and including the ``as_of`` date.

    Each period is encoded as one bitmask of days per month. A bitwise OR of the masks deduplicates
    overlapping days and allows partial aggregation before the shuffle.
    """
    as_of_date = F.lit(as_of.date())
    periods = status_history.filter(F.col("status").isin(*policy.ABSENCES)).select(
        "employee_id",
        "status",
        F.col("start_date").cast("date").alias("first_day"),
        F.least(F.col("end_date").cast("date"), as_of_date).alias("final_day"),
    )
    months_sql = "explode(sequence(trunc(first_day, 'month'), final_day, INTERVAL 1 MONTH)) AS month"
    end_bit_sql = "shiftleft(1L, day(least(final_day, last_day(month))))"
    start_bit_sql = "shiftleft(1L, day(greatest(first_day, month)) - 1)"
    masks = {
        f"{kind}_days": f"IF(status = '{kind}', days, 0)" for kind in policy.ABSENCES
    }
    masks["absent_days"] = "days"
    return (
        periods.filter("first_day <= final_day")
        .selectExpr("*", months_sql)
        .withColumn("days", F.expr(f"{end_bit_sql} - {start_bit_sql}"))
        .groupBy("employee_id", "month")
        .agg(*(F.expr(f"bit_or({mask}) AS {name}") for name, mask in masks.items()))
        .groupBy("employee_id", F.year("month").alias("leave_year"))
        .agg(*(F.expr(f"int(sum(bit_count({name}))) AS {name}") for name in masks))
    )


def management_rollup(employees: DataFrame) -> DataFrame:
    """Return each employee's position in the hierarchy, report counts and team payroll."""
    edges = employees.selectExpr(
        "employee_id AS node",
        "manager_id AS parent",
        "1L AS team_size",
        f"CAST(salary AS {TOTAL}) AS team_payroll",
    )
    direct_reports = (
        edges.filter("parent != node").groupBy(F.col("parent").alias("node")).count()
    )
    return (
        aggregate_hierarchy(edges, ["team_size", "team_payroll"])
        .join(direct_reports, "node", "left")
        .select(
            F.col("node").alias("employee_id"),
            F.col("top").alias("top_id"),
            F.col("depth").cast("int"),
            coalesce_zero("count").alias("direct_reports"),
            (F.col("team_size") - 1).alias("all_reports"),
            "team_payroll",
        )
    )


def _first_movement() -> Column:
    return F.min(F.struct("movement_date", "movement_id", "old_department_id")).alias(
        "first_move"
    )


def _initial_department() -> Column:
    """Return the first move's source department, or the current one if there are no moves."""
    return F.expr("IF(first_move IS NULL, department_id, first_move.old_department_id)")
