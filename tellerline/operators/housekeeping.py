"""Nightly maintenance of online users: inactive user archival and password expiry notices.

A date qualifies only if it is strictly before the run's cutoff. Null dates never qualify.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline import policy
from tellerline.functions.dates import (
    timestamp_literal,
    timestamp_array_literal,
    months_before,
)
from tellerline.operators.keys import KeyAssignment, assign_keys
from tellerline.sources.tables import PASSWORD_NOTICES, USER_ARCHIVE, USERS


@dataclass(frozen=True)
class Archival:
    """All users, split into disjoint archived and remaining sets by whether ``archive_date`` is set."""

    users: DataFrame

    @property
    def remaining(self) -> DataFrame:
        return self.users.filter(F.isnull("archive_date")).select(*USERS.columns)

    @property
    def archived(self) -> DataFrame:
        """The newly archived rows, excluding the password hash."""
        return self.users.filter(F.isnotnull("archive_date")).select(
            *USER_ARCHIVE.columns
        )


def archive_inactive_users(
    users: DataFrame, run_time: datetime, months: int = policy.INACTIVITY_MONTHS
) -> Archival:
    """Mark users for archival if their last login was more than ``months`` months ago."""
    is_inactive = F.col("last_login") < timestamp_literal(
        months_before(run_time, months)
    )
    return Archival(
        users.withColumn(
            "archive_date", F.when(is_inactive, timestamp_literal(run_time))
        )
    )


def flag_password_expiry(
    users: DataFrame,
    run_time: datetime,
    high_water: int,
    months: int = policy.PASSWORD_MONTHS,
) -> KeyAssignment:
    """Create a notice for each user whose password is older than ``months``, even if already notified."""
    is_expired = F.col("last_password_change") < timestamp_literal(
        months_before(run_time, months)
    )
    return create_notices(
        users.filter(is_expired), timestamp_literal(run_time), high_water
    )


def backfill_nightly_runs(
    users: DataFrame, run_times: Sequence[datetime], high_water: int
) -> tuple[Archival, KeyAssignment]:
    """Backfill archival followed by password expiry notices for all ``run_times`` in one pass.

    Cutoffs never decrease between runs, so a user is notified on consecutive runs from password
    expiry until archival. Those run times are added to each user as the ``warned_on`` array.
    """
    run_times = sorted(run_times)

    def count_runs_before_expiry(column: str, months: int) -> Column:
        cutoffs = timestamp_array_literal(
            months_before(run_time, months) for run_time in run_times
        )
        date = F.col(column)
        return F.size(
            F.filter(cutoffs, lambda cutoff: date.isNull() | (cutoff <= date))
        )

    active_runs = count_runs_before_expiry("last_login", policy.INACTIVITY_MONTHS)
    valid_password_runs = count_runs_before_expiry(
        "last_password_change", policy.PASSWORD_MONTHS
    )
    scheduled = users.withColumns(
        {
            "archive_date": F.get(timestamp_array_literal(run_times), active_runs),
            "warned_on": F.slice(
                timestamp_array_literal(run_times),
                valid_password_runs + 1,
                F.greatest(active_runs - valid_password_runs, F.lit(0)),
            ),
        }
    )
    return Archival(scheduled), create_notices(
        scheduled, F.explode("warned_on"), high_water
    )


def create_notices(
    users: DataFrame, notification_date: Column, high_water: int
) -> KeyAssignment:
    """Create a notice for each row, assigning ids in order of ``notification_date``, then user."""
    notices = users.select(
        "user_id", "username", notification_date.alias("notification_date")
    )
    key_assignment = assign_keys(
        notices, "notification_id", high_water, ["notification_date", "user_id"]
    )
    return KeyAssignment(
        key_assignment.rows.select(*PASSWORD_NOTICES.columns), key_assignment.high_water
    )
