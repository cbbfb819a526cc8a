"""Sign-up, login and password change jobs. Passwords are hashed on read."""

from pyspark.sql import Column, DataFrame, SparkSession

from tellerline.functions.passwords import as_hex
from tellerline.operators import users
from tellerline.plans.steps import apply_feed
from tellerline.sources.books import Books
from tellerline.sources.tables import CLIENTS, USER_REQUESTS, USERS


def create_users(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Create the requested users and return each request's result code and new user record."""
    return apply_feed(
        Books(spark, source, target),
        users.create_users,
        tables=(USERS, CLIENTS),
        feed=USER_REQUESTS,
        inserts=True,
        report=(
            "seq",
            "code",
            "user_id",
            "client_id",
            "username",
            *_credential_columns(),
        ),
    )


def verify_logins(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Verify logins against stored passwords and record each user's last successful login."""
    return apply_feed(
        Books(spark, source, target),
        users.verify_logins,
        tables=(USERS,),
        feed=USER_REQUESTS,
        report=("seq", "user_id", "code"),
    )


def change_passwords(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply password changes in order and return the result code and user state after each."""
    return apply_feed(
        Books(spark, source, target),
        users.change_passwords,
        tables=(USERS,),
        feed=USER_REQUESTS,
        report=("seq", "user_id", "code", *_credential_columns()),
    )


def replay_user_activity(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the full user feed in order, so logins see earlier sign-ups and password changes."""
    return apply_feed(
        Books(spark, source, target),
        users.replay_user_activity,
        tables=(USERS, CLIENTS),
        feed=USER_REQUESTS,
        inserts=True,
        report=("seq", "kind", "code"),
    )


def _credential_columns() -> tuple[Column, str]:
    return as_hex("hashed_password").alias("password_hex"), "last_password_change"
