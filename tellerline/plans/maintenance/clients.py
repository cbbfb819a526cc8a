"""Jobs that register, update and delete clients."""

from pyspark.sql import DataFrame, SparkSession

from tellerline.operators import maintenance
from tellerline.plans.steps import apply_feed
from tellerline.sources.books import Books
from tellerline.sources.tables import ACCOUNTS, CHANGE_REQUESTS, CLIENTS, USERS


def add_clients(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Register the requested clients. Returns each request's outcome code and new row."""
    return apply_feed(
        Books(spark, source, target),
        maintenance.add_clients,
        tables=(CLIENTS,),
        feed=CHANGE_REQUESTS,
        inserts=True,
        report=("seq", "code", *CLIENTS.columns),
    )


def update_clients(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite personal details as requested. Returns the updated client table."""
    return apply_feed(
        Books(spark, source, target),
        maintenance.update_clients,
        tables=(CLIENTS,),
        feed=CHANGE_REQUESTS,
    )


def delete_clients(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Delete the requested clients unless they have an account or user. Keys are never reused."""
    return apply_feed(
        Books(spark, source, target),
        maintenance.delete_clients,
        tables=(CLIENTS, ACCOUNTS, USERS),
        feed=CHANGE_REQUESTS,
        report=("seq", "client_id", "code", "deleted"),
    )


def apply_client_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply client inserts, updates and deletes in order. Returns the updated client table."""
    return apply_feed(
        Books(spark, source, target),
        maintenance.apply_client_changes,
        tables=(CLIENTS, ACCOUNTS, USERS),
        feed=CHANGE_REQUESTS,
        inserts=True,
    )
