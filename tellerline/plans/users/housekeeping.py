"""Daily maintenance jobs for online users. Each job is idempotent for a given run time."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tellerline.functions.dates import daily_timestamps
from tellerline.operators import housekeeping
from tellerline.operators.keys import KeyAssignment
from tellerline.policy import DEFAULT_RUN_TIME
from tellerline.scale.joins import union_all
from tellerline.sources.books import Books, Step
from tellerline.sources.tables import PASSWORD_NOTICES, USER_ARCHIVE, USERS

_ARCHIVE_JOB = "archive_inactive_users"
_PASSWORD_EXPIRY_JOB = "flag_password_expiry"


def archive_inactive_users(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Archive users inactive for three months and return both current and archived users."""
    store = Books(spark, source, target)
    archive(store, run_time)
    all_users = union_all(store.read_all(USERS, USER_ARCHIVE), fill_missing=True)
    user_cols = ("user_id", "username", "client_id", "last_login")
    return all_users.selectExpr(
        *user_cols, "archive_date IS NOT NULL AS archived", "archive_date"
    )


def flag_password_expiry(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Create expiry notices for three-month-old passwords and return all notices to date."""
    store = Books(spark, source, target)
    commit_password_notices(store, run_time)
    return store.read(PASSWORD_NOTICES)


def housekeeping_catch_up(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    first_night: date = DEFAULT_RUN_TIME.date() - timedelta(days=14),
    last_night: date = DEFAULT_RUN_TIME.date(),
) -> DataFrame:
    """Backfill archival and password notices over a date range and return a per-user summary.

    All missed midnight runs are written in one commit. Completed runs are skipped.
    """
    store = Books(spark, source, target)

    def run_step(step: Step) -> None:
        run_times = daily_timestamps(first_night, last_night)
        missed_runs = [
            ts for ts in run_times if not store.finished(_PASSWORD_EXPIRY_JOB, ts)
        ]
        users = store.read(USERS)
        high_water_mark = store.high_water(PASSWORD_NOTICES)
        archival, notices = housekeeping.backfill_nightly_runs(
            users, missed_runs, high_water_mark
        )
        _write_archival(step, archival)
        _write_notices(step, notices)
        for ts in missed_runs:
            step.finish(_ARCHIVE_JOB, ts)
            step.finish(_PASSWORD_EXPIRY_JOB, ts)
        step.report(
            archival.users.selectExpr(
                "user_id",
                "archive_date",
                "size(warned_on) AS notices",
                "array_min(warned_on) AS first_notice",
                "array_max(warned_on) AS last_notice",
            )
        )

    return store.run_once(
        "housekeeping_catch_up", f"{first_night} to {last_night}", run_step
    )


def archive(store: Books, run_time: datetime) -> None:
    """Move inactive users to the archive, updating both tables in one commit."""

    def run_step(step: Step) -> None:
        _write_archival(
            step, housekeeping.archive_inactive_users(store.read(USERS), run_time)
        )

    store.run_once(_ARCHIVE_JOB, run_time, run_step)


def commit_password_notices(store: Books, run_time: datetime) -> None:
    """Commit the password expiry notices for this run."""

    def run_step(step: Step) -> None:
        users = store.read(USERS)
        high_water_mark = store.high_water(PASSWORD_NOTICES)
        _write_notices(
            step, housekeeping.flag_password_expiry(users, run_time, high_water_mark)
        )

    store.run_once(_PASSWORD_EXPIRY_JOB, run_time, run_step)


def _write_archival(step: Step, archival: housekeeping.Archival) -> None:
    step.replace(USERS, archival.remaining)
    step.append(USER_ARCHIVE, archival.archived)
    # Persist the high-water mark so that new users never reuse an archived user's key.
    step.mark(USERS.name, step.books.high_water(USERS))


def _write_notices(step: Step, notices: KeyAssignment) -> None:
    step.append(PASSWORD_NOTICES, notices.rows)
    step.mark(PASSWORD_NOTICES.name, notices.high_water)
