"""Nightly jobs interleaved with the requests of a replay.

Each nightly run gets a sequence number, like a request. Only archiving affects later requests, so
only archivals are resolved iteratively. Password notices and promotions are computed afterwards,
for all nights at once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline import policy
from tellerline.functions.dates import timestamp_array_literal, months_before
from tellerline.functions.outcomes import accepted
from tellerline.operators import housekeeping, reviews, users, vip
from tellerline.operators.edits import Applied
from tellerline.operators.lifetimes import (
    CREATED_AT,
    DELETED_AT,
    with_exists_flag,
    union_accepted_inserts,
)
from tellerline.operators.replay.timeline import ReplayEffects, find_first_difference
from tellerline.operators.users import UserActivity
from tellerline.scale.joins import broadcast_if_small, lookup
from tellerline.scale.scratch import Pin, pin, temporary_pins
from tellerline.sources.schema import Table
from tellerline.sources.tables import CLIENTS, PASSWORD_NOTICES, USER_ARCHIVE, USERS

# This name sorts before the feed names, so a nightly run precedes requests with the same timestamp.
NIGHTLY_RUNS = Table("_nights", ())

# Maps each nightly run's timestamp to its sequence number, in chronological order.
Schedule = Mapping[datetime, int]


@dataclass(frozen=True)
class UserReplayState:
    """Sign-up results and all ``users`` with lifetimes. Only nightly jobs need the other fields."""

    signed_up: Applied
    users: DataFrame
    activity: UserActivity | None = None
    archivals: Pin | None = None


def build_nightly_feed(spark: SparkSession, run_times: Sequence[datetime]) -> DataFrame:
    """Build a feed with one row per nightly run."""
    return spark.range(1).select(
        F.posexplode(timestamp_array_literal(sorted(run_times))).alias("seq", "ts")
    )


def replay_sign_ups_and_archivals(
    stored_users: DataFrame,
    clients: DataFrame,
    requests: DataFrame,
    high_water: int,
    schedule: Schedule,
    estimate: Pin | None = None,
) -> UserReplayState:
    """Compute user lifetimes from sign-ups and archivals, given the client lifetimes.

    The ``archivals`` of an earlier result are a good initial ``estimate``. This function may
    release that checkpoint.
    """
    if estimate is None:
        user_inserts = users.create_users(stored_users, clients, requests, high_water)
        all_users = union_accepted_inserts(stored_users, user_inserts.outcomes)
        if not schedule:
            return UserReplayState(user_inserts, all_users)
        with temporary_pins() as retain:
            estimate = retain(
                pin(
                    _find_archivals(users.judge_activity(all_users, requests), schedule)
                )
            )

    while True:
        deletions = estimate.frame.select("user_id", DELETED_AT)
        released_keys = estimate.frame.filter(
            F.isnotnull(CREATED_AT)
        ).withColumnRenamed(DELETED_AT, "seq")
        released_keys = None if released_keys.isEmpty() else released_keys
        with temporary_pins() as retain:
            existing_users = stored_users.join(deletions, "user_id", "left")
            user_inserts = users.create_users(
                existing_users, clients, requests, high_water, released_keys
            )
            all_users = union_accepted_inserts(
                stored_users, user_inserts.outcomes
            ).join(deletions, "user_id", "left")
            activity = users.judge_activity(pin(all_users).frame, requests)
            previous_estimate, estimate = estimate, retain(
                pin(_find_archivals(activity, schedule))
            )
            if find_first_difference(previous_estimate.frame, estimate.frame) is None:
                retain.everything()
                return UserReplayState(user_inserts, activity.users, activity, estimate)
        previous_estimate.release()


def record_housekeeping(
    activity: UserActivity,
    schedule: Schedule,
    high_water_marks: Mapping[Table, int],
    effects: ReplayEffects,
) -> None:
    """Move archived users to the archive table and create password notices with new keys."""
    run_seqs = _schedule_seq_array(schedule)
    run_times = timestamp_array_literal(schedule)
    archive_date = F.try_element_at(
        F.map_from_arrays(run_seqs, run_times), F.col(DELETED_AT)
    )
    archive_dates = activity.users.select("user_id", archive_date.alias("archive_date"))
    archival = housekeeping.Archival(
        effects.tables[USERS].join(archive_dates, "user_id")
    )

    password_changes = activity.changes.filter(accepted())
    months = policy.PASSWORD_MONTHS
    expired = _find_overdue_users(
        activity.users, password_changes, "last_password_change", months, schedule
    )
    recipients = expired.withColumn("night", F.explode("nights"))
    recipients = recipients.filter(
        F.isnull(DELETED_AT) | (F.get(run_seqs, "night") < F.col(DELETED_AT))
    )
    notices = housekeeping.create_notices(
        recipients, F.get(run_times, "night"), high_water_marks[PASSWORD_NOTICES]
    )

    effects.tables[USERS] = archival.remaining
    effects.appended.update(
        {USER_ARCHIVE: archival.archived, PASSWORD_NOTICES: notices.rows}
    )
    effects.high_water[PASSWORD_NOTICES] = notices.high_water
    effects.actions += [
        _build_actions("archive", archival.archived, "archive_date", "user_id"),
        _build_actions("password_notice", notices.rows, "notification_date", "user_id"),
    ]


def record_promotions(
    clients: DataFrame,
    balance_changes: DataFrame,
    rates: DataFrame,
    quotes: DataFrame,
    schedule: Schedule,
    effects: ReplayEffects,
) -> None:
    """Promote each client to VIP on their first qualifying night, using that night's latest rates."""
    night_index = reviews.count_boundaries_reached(schedule.values())
    rate_series = pin(
        reviews.build_rate_series(rates, quotes, night_index, len(schedule))
    )
    deltas = balance_changes.withColumn("night", night_index).filter(
        F.col("night") < len(schedule)
    )
    deltas = deltas.groupBy("client_id", "currency", "night").agg(
        F.sum("balance").alias("balance")
    )
    # Repartition the few deltas per client now to avoid shuffling them once exploded per night.
    deltas = deltas.repartition("client_id")
    qualifying = (
        lookup(
            deltas,
            broadcast_if_small(rate_series.frame, rate_series.rows * len(schedule)),
            "currency",
        )
        .withColumn("night", F.explode(F.sequence("night", F.lit(len(schedule) - 1))))
        .withColumn("rate", F.get("series", "night"))
        .groupBy("client_id", "night")
        .agg(vip.sum_converted_balances("rate").alias("total"))
        .filter(F.col("total") >= policy.VIP_THRESHOLD)
        .withColumn("seq", F.get(_schedule_seq_array(schedule), "night"))
    )
    non_vip_clients = clients.filter(~F.col("status").eqNullSafe(policy.VIP_STATUS))
    eligible = with_exists_flag(
        qualifying, "client_id", non_vip_clients, "client_id", "found"
    ).filter("found")
    promoted_on = F.get(timestamp_array_literal(schedule), F.min("night")).alias(
        "promoted_on"
    )
    promoted = pin(eligible.groupBy("client_id").agg(promoted_on)).frame

    status = F.nvl2(F.col("promoted_on"), F.lit(policy.VIP_STATUS), F.col("status"))
    clients = effects.tables[CLIENTS].join(promoted, "client_id", "left")
    effects.tables[CLIENTS] = clients.withColumn("status", status)
    effects.actions.append(
        _build_actions("vip_promotion", promoted, "promoted_on", "client_id")
    )


def _find_archivals(activity: UserActivity, schedule: Schedule) -> DataFrame:
    """Return users past the inactivity limit, with the sequence number of the archiving run."""
    logins = users.filter_successful_logins(activity.logins)
    months = policy.INACTIVITY_MONTHS
    inactive_users = _find_overdue_users(
        activity.users, logins, "last_login", months, schedule
    )
    archive_seq = F.get(_schedule_seq_array(schedule), F.array_min("nights")).alias(
        DELETED_AT
    )
    return inactive_users.select(
        "user_id", *USERS.unique_columns, CREATED_AT, archive_seq
    )


def _find_overdue_users(
    all_users: DataFrame,
    updates: DataFrame,
    date_column: str,
    months: int,
    schedule: Schedule,
) -> DataFrame:
    """Return users whose ``date_column`` is older than ``months`` at any nightly run.

    The ``nights`` column holds the indexes of those runs.
    """
    initial_dates = all_users.select(
        "user_id", F.col(CREATED_AT).alias("seq"), date_column
    )
    date_history = (
        initial_dates.unionByName(updates.select(*initial_dates.columns))
        .withColumn("night", reviews.count_boundaries_reached(schedule.values()))
        .groupBy("user_id", "night")
        .agg(F.max(F.struct("night", "seq", date_column)).alias("last"))
        .groupBy("user_id")
        .agg(F.collect_list("last").alias("dates"))
    )
    cutoffs = timestamp_array_literal(
        months_before(run_time, months) for run_time in schedule
    )

    def is_overdue(night_index: Column) -> Column:
        prior_entries = F.filter("dates", lambda entry: entry["night"] <= night_index)
        return F.array_max(prior_entries)[date_column] < F.get(cutoffs, night_index)

    overdue_nights = F.filter(
        F.sequence(F.lit(0), F.lit(len(schedule) - 1)), is_overdue
    ).alias("nights")
    return all_users.join(
        date_history.select("user_id", overdue_nights).filter("size(nights) > 0"),
        "user_id",
    )


def _schedule_seq_array(schedule: Schedule) -> Column:
    return F.lit(list(schedule.values())).cast("array<bigint>")


def _build_actions(
    event: str, df: DataFrame, time_column: str, subject_column: str
) -> DataFrame:
    return df.select(F.lit(event), time_column, subject_column).toDF(
        "event", "event_time", "subject_id"
    )
