"""Online users: sign-ups, logins and password changes.

Requests carry ``password_digest`` and ``new_password_digest`` instead of plaintext. The feed reader
does the hashing; for other DataFrames, use ``functions.passwords.hash_secrets``. A missing password
never matches. A username shared by several users resolves to the one with the lowest id.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerline import codes
from tellerline.functions.dates import whole_seconds
from tellerline.functions.outcomes import (
    Rule,
    accepted,
    nullify_if_rejected,
    with_outcome,
)
from tellerline.operators.claims import resolve_unique_claims
from tellerline.operators.conform import UNREADABLE, conform_table
from tellerline.operators.edits import Applied, update_from_latest, select_requests
from tellerline.operators.integrity import first_validation_error
from tellerline.operators.keys import assign_keys
from tellerline.operators.lifetimes import (
    CREATED_AT,
    DELETED_AT,
    with_exists_flag,
    union_accepted_inserts,
)
from tellerline.operators.password_chains import successful_changes
from tellerline.operators.precedence import get_column_versions
from tellerline.scale.joins import lookup, union_all, with_presence
from tellerline.scale.ordering import preceding_max, previous_non_null, scan_by_key
from tellerline.scale.scratch import pin
from tellerline.sources.tables import USERS

REQUEST_KINDS = ("create_user", "login", "change_password")

_CREDENTIAL_COLUMNS = ("hashed_password", "last_password_change")
_BEFORE_ANY_REQUEST, _NEVER = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class UserActivity:
    """The initial state of all stored and new ``users``, with login and password change outcomes."""

    users: DataFrame
    logins: DataFrame
    changes: DataFrame


def create_users(
    users: DataFrame,
    clients: DataFrame,
    requests: DataFrame,
    high_water: int,
    releases: DataFrame | None = None,
) -> Applied:
    """Insert users, at most one per client and per username. Outcomes include the new row.

    ``releases`` holds the ``client_id`` and ``username`` values later freed by users created in
    this batch, each with the ``seq`` at which it is freed.
    """
    columns = ("password_digest AS hashed_password", "ts AS last_password_change")
    sign_ups = select_requests(
        requests, "create_user", "client_id", "username", *columns
    )
    sign_ups = conform_table(sign_ups, USERS).drop(UNREADABLE)
    sign_ups = with_exists_flag(
        sign_ups, "client_id", clients, "client_id", "client_exists"
    )
    sign_ups = sign_ups.withColumns(
        {"fault": first_validation_error(USERS.value_fields), "taken": F.lit(False)}
    )
    existing_users = users.withColumn("seq", F.lit(_BEFORE_ANY_REQUEST))
    sign_ups = pin(
        _flag_unique_conflicts(sign_ups, existing_users, USERS.unique_columns)
    ).frame

    unique_columns = USERS.unique_columns
    if releases is not None:
        sign_ups, unique_columns = _with_versioned_unique_keys(sign_ups, releases)
    candidates = sign_ups.filter("fault IS NULL AND client_exists AND NOT taken")
    validated = with_outcome(
        _flag_unique_conflicts(
            sign_ups, resolve_unique_claims(candidates, unique_columns), unique_columns
        ),
        Rule(F.isnotnull("fault"), codes.INVALID, F.col("fault")),
        Rule(F.col("taken"), codes.USER_TAKEN, "username or client already has a user"),
        Rule(~F.col("client_exists"), codes.INVALID, "client_id is unknown"),
    )
    validated = nullify_if_rejected(
        validated.drop("fault", "taken", "client_exists"), *USERS.value_columns
    )
    keyed = assign_keys(validated, "user_id", high_water, where=accepted())
    new_users = keyed.rows.filter(accepted()).select(*USERS.columns)
    return Applied(
        users.drop(DELETED_AT).unionByName(new_users), keyed.rows, keyed.high_water
    )


def verify_logins(users: DataFrame, requests: DataFrame) -> Applied:
    """Validate logins against the stored digests, updating ``last_login`` only on success."""
    outcomes = pin(
        validate_logins(users, filter_login_attempts(requests).distinct()).drop(
            "username"
        )
    ).frame
    return Applied(
        _with_last_logins(users, outcomes),
        outcomes,
        stamps=_get_login_write_versions(outcomes),
    )


def change_passwords(users: DataFrame, requests: DataFrame) -> Applied:
    """Apply password changes in order. Outcomes include the resulting digest and change date."""
    columns = ("ts", "user_id", "password_digest", "new_password_digest")
    attempts = select_requests(requests, "change_password", *columns)
    attempts = pin(
        with_exists_flag(
            attempts, "user_id", users, "user_id", "found", _CREDENTIAL_COLUMNS
        )
    )
    digest_columns = ["hashed_password", "password_digest", "new_password_digest"]
    complete_attempts = attempts.frame.dropna(subset=digest_columns)
    successful = pin(successful_changes(complete_attempts)).frame

    new_credentials = F.struct(
        F.col("new_password_digest").alias("hashed_password"),
        whole_seconds("ts").alias("last_password_change"),
    )
    matched = with_presence(attempts.frame.filter("found"), "seq", successful, "taken")
    matched = matched.withColumn("update", F.when(F.col("taken"), new_credentials))
    matched = scan_by_key(
        matched, ["user_id"], ["seq"], attempts.rows, before=previous_non_null("update")
    )
    unmatched = attempts.frame.filter("NOT found")

    old_credentials = F.coalesce("before", F.struct(*_CREDENTIAL_COLUMNS))
    mismatch = ~F.col("password_digest").eqNullSafe(old_credentials["hashed_password"])
    validated = with_outcome(
        matched.unionByName(unmatched, allowMissingColumns=True),
        Rule(~F.col("found"), codes.INVALID, "user does not exist"),
        Rule(mismatch, codes.WRONG_OLD_PASSWORD, "wrong old password"),
        Rule(
            F.isnull("new_password_digest"), codes.INVALID, "new password is required"
        ),
    )
    outcomes = validated.withColumn(
        "after", F.coalesce("update", old_credentials)
    ).select("seq", "kind", "user_id", "code", "reason", "after.*")
    changes = attempts.frame.join(successful, "seq").select(
        "seq", "user_id", new_credentials.alias("update")
    )
    updated_users = update_from_latest(
        users, changes.select("*", "update.*"), "user_id", _CREDENTIAL_COLUMNS
    )
    return Applied(updated_users.select(*users.columns), outcomes)


def replay_user_activity(
    users: DataFrame, clients: DataFrame, requests: DataFrame, high_water: int
) -> Applied:
    """Apply all user requests, validating each login against the password as of its ``seq``.

    New users can log in once created. Password changes apply only to stored users.
    """
    sign_up_result = create_users(users, clients, requests, high_water)
    activity = judge_activity(
        union_accepted_inserts(users, sign_up_result.outcomes),
        requests,
        changeable=users,
    )
    return apply_activity(sign_up_result, activity, requests)


def judge_activity(
    users: DataFrame, requests: DataFrame, changeable: DataFrame | None = None
) -> UserActivity:
    """Validate password changes, restricted to ``changeable`` users if given, and then logins."""
    changes = change_passwords(
        users if changeable is None else changeable, requests
    ).outcomes
    changes = pin(changes).frame
    logins = _validate_logins_with_password_changes(
        users, requests, changes.filter(accepted())
    )
    return UserActivity(users, pin(logins).frame, changes)


def apply_activity(
    sign_up_result: Applied, activity: UserActivity, requests: DataFrame
) -> Applied:
    """Return the users after applying sign-ups and activity, with outcomes for the whole feed."""
    all_users = activity.users
    logins = activity.logins
    changes = activity.changes
    unsupported = (
        requests.filter(~F.col("kind").isin(*REQUEST_KINDS))
        .select("seq", "kind")
        .distinct()
    )
    unsupported = with_outcome(
        unsupported, Rule(F.lit(True), codes.INVALID, "unknown kind")
    )
    outcome_dfs = (sign_up_result.outcomes, changes, logins, unsupported)
    updated_users = update_from_latest(
        all_users, changes.filter(accepted()), "user_id", _CREDENTIAL_COLUMNS
    )
    return Applied(
        _with_last_logins(updated_users, logins).select(*USERS.columns),
        union_all(df.select("seq", "kind", "code", "reason") for df in outcome_dfs),
        sign_up_result.high_water,
        stamps=_get_login_write_versions(logins),
    )


def filter_login_attempts(requests: DataFrame) -> DataFrame:
    """Select the login attempts from a feed or stream without deduplicating them."""
    return requests.filter("kind = 'login'").selectExpr(
        "seq", "kind", "ts", "nullif(username, '') AS username", "password_digest"
    )


def validate_logins(users: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add ``user_id`` and the outcome to login attempts, which may be a streaming DataFrame."""
    return _with_login_outcomes(_with_owner(attempts, users))


def filter_successful_logins(logins: DataFrame) -> DataFrame:
    """Return ``seq``, ``user_id`` and ``last_login`` for each accepted login."""
    last_login = whole_seconds("ts").alias("last_login")
    return logins.filter(accepted()).select("seq", "user_id", last_login)


def _validate_logins_with_password_changes(
    users: DataFrame, requests: DataFrame, changes: DataFrame
) -> DataFrame:
    """Validate each login against the user's password digest as of its ``seq``."""
    attempts = _with_owner(filter_login_attempts(requests).distinct(), users).drop(
        "username"
    )
    password_updates = changes.selectExpr(
        "seq", "user_id", "hashed_password AS reset_to"
    )
    events = pin(attempts.unionByName(password_updates, allowMissingColumns=True))
    matched, unmatched = (
        events.frame.filter(predicate("user_id"))
        for predicate in (F.isnotnull, F.isnull)
    )
    resolved_attempts = (
        scan_by_key(
            matched,
            ["user_id"],
            ["seq"],
            events.rows,
            latest=previous_non_null("reset_to"),
        )
        .filter("reset_to IS NULL")
        .withColumn("hashed_password", F.coalesce("latest", "hashed_password"))
        .drop("latest")
    )
    return _with_login_outcomes(resolved_attempts.unionByName(unmatched))


def _flag_unique_conflicts(
    sign_ups: DataFrame, owners: DataFrame, columns: list[str]
) -> DataFrame:
    """Set ``taken`` where an owner with a lower ``seq`` still has the same unique column value."""
    validity_bounds = F.min("seq").alias("since"), F.max(
        F.expr(_end_seq_sql(owners))
    ).alias("until")
    has_conflict = F.expr("taken OR coalesce(since < seq AND seq <= until, false)")
    for column in columns:
        sign_ups = lookup(
            sign_ups, owners.groupBy(column).agg(*validity_bounds), column
        )
        sign_ups = sign_ups.withColumn("taken", has_conflict).drop("since", "until")
    return sign_ups


def _end_seq_sql(users: DataFrame) -> str:
    return (
        f"coalesce({DELETED_AT}, {_NEVER}L)"
        if DELETED_AT in users.columns
        else f"{_NEVER}L"
    )


def _with_versioned_unique_keys(
    sign_ups: DataFrame, releases: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Add a column per unique key that pairs its value with the ``seq`` of its last release.

    Returns the DataFrame and the names of the new columns.
    """
    versioned_columns = [f"{column}_tenancy" for column in USERS.unique_columns]
    for column, versioned_column in zip(USERS.unique_columns, versioned_columns):
        release_events = releases.selectExpr(column, "seq", "seq AS release")
        events = sign_ups.unionByName(release_events, allowMissingColumns=True)
        scanned = scan_by_key(
            events, [column], ["seq"], freed=previous_non_null("release")
        )
        versioned_key = F.to_json(F.struct(column, "freed"))
        versioned_sign_ups = scanned.filter("release IS NULL").withColumn(
            versioned_column, versioned_key
        )
        sign_ups = pin(versioned_sign_ups.drop("release", "freed")).frame
    return sign_ups, versioned_columns


def _with_owner_as_of(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Like ``_with_owner``, but a user gets a username once its lower-id owners are all deleted."""
    candidates = scan_by_key(
        users, ["username"], ["user_id"], ahead=preceding_max(_end_seq_sql(users))
    )
    ownership_periods = candidates.selectExpr(
        "username",
        f"greatest(ahead, {CREATED_AT}, {_BEFORE_ANY_REQUEST}L) AS seq",
        f"struct(user_id, hashed_password, {_end_seq_sql(users)} AS until) AS tenure",
    ).filter("seq < tenure.until")
    events = pin(attempts.unionByName(ownership_periods, allowMissingColumns=True))
    scanned = scan_by_key(
        events.frame,
        ["username"],
        ["seq"],
        events.rows,
        last=previous_non_null("tenure"),
    )
    owner_exprs = (
        f"IF(seq < last.until, last.{c}, NULL) AS {c}"
        for c in ("user_id", "hashed_password")
    )
    return scanned.filter("tenure IS NULL").selectExpr(*attempts.columns, *owner_exprs)


def _with_owner(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Add the id and digest of the username's owner as of each attempt, or nulls if it has none."""
    if DELETED_AT in users.columns:
        return _with_owner_as_of(attempts, users)
    lookup_columns = ["user_id", "hashed_password"]
    owner_columns = [
        name for name in (*lookup_columns, CREATED_AT) if name in users.columns
    ]
    owners = users.groupBy("username").agg(
        *(F.min_by(c, "user_id").alias(c) for c in owner_columns)
    )
    return with_exists_flag(
        attempts, "username", owners, "username", "found", lookup_columns
    ).drop("found")


def _with_login_outcomes(attempts: DataFrame) -> DataFrame:
    mismatch = ~F.col("password_digest").eqNullSafe(F.col("hashed_password"))
    validated = with_outcome(
        attempts,
        Rule(F.isnull("user_id"), codes.UNKNOWN_USER, "user does not exist"),
        Rule(mismatch, codes.WRONG_PASSWORD, "wrong password"),
    )
    return validated.drop("password_digest", "hashed_password")


def _with_last_logins(users: DataFrame, logins: DataFrame) -> DataFrame:
    updated_users = update_from_latest(
        users, filter_successful_logins(logins), "user_id", ["last_login"]
    )
    return updated_users.select(*users.columns)


def _get_login_write_versions(logins: DataFrame) -> DataFrame:
    return get_column_versions(USERS, filter_successful_logins(logins))
