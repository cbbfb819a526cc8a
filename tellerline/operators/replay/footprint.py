"""Prune stored tables to the rows that a batch of requests can read or modify.

A request can only access a row by referencing one of its values, such as its key or a unique
name. Replaying a batch on the referenced rows therefore gives the same outcomes and changes as on
the full tables. This does not apply to the nightly jobs, which scan every row.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline.scale.joins import broadcast_if_small, lookup
from tellerline.scale.parallel import concurrently
from tellerline.scale.scratch import pin
from tellerline.sources.schema import Table
from tellerline.sources.tables import (
    ACCOUNTS,
    ACCOUNTS_IN_USE,
    CLIENTS,
    DEPARTMENTS,
    EMPLOYEES,
    USERS,
)

# Maps each table's lookup columns to the request arguments that reference them.
LOOKUP_COLUMNS = {
    DEPARTMENTS: {"department_id": ["department_id"], "name": ["department_name"]},
    EMPLOYEES: {"employee_id": ["employee_id", "manager_id"]},
    CLIENTS: {"client_id": ["client_id"]},
    USERS: {
        "user_id": ["user_id"],
        "client_id": ["client_id"],
        "username": ["username"],
    },
    ACCOUNTS: {
        "account_id": ["account_id", "from_account_id", "to_account_id"],
        "account_number": ["account_number"],
        "client_id": ["IF(kind = 'delete_client', client_id, NULL)"],
    },
    ACCOUNTS_IN_USE: {"account_id": ["account_id"]},
}


def select_referenced_rows(
    stored_tables: Mapping[Table, DataFrame], requests: DataFrame
) -> dict[Table, DataFrame]:
    """Return the rows of each table that ``requests`` reference through ``LOOKUP_COLUMNS``.

    ``requests`` must have the columns of all feeds. Each table is scanned once, and is not shuffled
    if the lookup keys are few enough to broadcast. Keys are hashed to keep the join column narrow.
    A hash collision only adds a row that no request touches.
    """
    key_exprs = [
        _name(table, column, argument)
        for table in stored_tables
        for column, arguments in LOOKUP_COLUMNS[table].items()
        for argument in arguments
    ]
    key_hashes = pin(
        requests.select(F.explode(F.array(*key_exprs)).alias("named")).distinct()
    )
    lookup_keys = broadcast_if_small(key_hashes.frame, key_hashes.rows)

    def prune_table(table: Table) -> DataFrame:
        row_keys = F.array(
            *(_name(table, column, column) for column in LOOKUP_COLUMNS[table])
        )
        matched = lookup(
            stored_tables[table].withColumn("named", F.explode(row_keys)),
            lookup_keys,
            "named",
            "semi",
        )
        return pin(matched.select(*table.columns).distinct()).frame

    scans = [partial(prune_table, table) for table in stored_tables]
    return dict(zip(stored_tables, concurrently(requests.sparkSession, scans)))


def _name(table: Table, column: str, value_expr: str) -> Column:
    return F.xxhash64(F.lit(f"{table.name}.{column}"), F.expr(value_expr))
