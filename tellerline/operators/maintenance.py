"""Operators that apply change requests to accounts, clients, employees and departments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerline import codes, policy
from tellerline.operators import edits
from tellerline.operators.conform import UNREADABLE, conform_table
from tellerline.operators.edits import Applied, RequestBatch, select_requests
from tellerline.sources.tables import (
    ACCOUNTS,
    CLIENTS,
    DEPARTMENTS,
    EMPLOYEES,
    PERSONAL_COLUMNS,
)

_NEW_EMPLOYEE_COLUMNS = (
    *PERSONAL_COLUMNS,
    "position",
    "department_id",
    "manager_id",
    "salary_text AS salary",
    "start_text AS start_date",
)

# Maps each request kind to its rejection code and the feed columns it uses.
_REQUEST_SPECS = {
    "add_account": (codes.ACCOUNT_NOT_ADDED, ACCOUNTS.value_columns),
    "update_account": (
        codes.ACCOUNT_NOT_UPDATED,
        ("account_id", "balance", "currency", "account_name"),
    ),
    "set_balance": (codes.INVALID, ("account_id", "balance")),
    "delete_account": (codes.ACCOUNT_NOT_DELETED, ("account_id",)),
    "add_client": (codes.CLIENT_NOT_ADDED, PERSONAL_COLUMNS),
    "update_client": (codes.CLIENT_NOT_UPDATED, ("client_id", *PERSONAL_COLUMNS)),
    "delete_client": (codes.CLIENT_NOT_DELETED, ("client_id",)),
    "add_employee": (codes.INVALID, _NEW_EMPLOYEE_COLUMNS),
    "add_department": (codes.INVALID, ("department_name AS name",)),
    "set_rate": (
        codes.RATE_NOT_SET,
        ("currency_from", "currency_to", "effective_date", "rate"),
    ),
}

ACCOUNT_KINDS = ("add_account", "update_account", "set_balance", "delete_account")


def build_request_batch(changes: DataFrame, kind: str) -> RequestBatch:
    """Select change requests of one kind, with columns renamed to match the target table."""
    rejection_code, columns = _REQUEST_SPECS[kind]
    return RequestBatch(select_requests(changes, kind, *columns), rejection_code)


def add_accounts(
    accounts: DataFrame, clients: DataFrame, changes: DataFrame, high_water: int
) -> Applied:
    """Insert accounts. Each needs an existing client, an unused number, a balance and a currency."""
    inserts = build_request_batch(changes, "add_account")
    return edits.append_rows(
        accounts, ACCOUNTS, inserts, high_water, {CLIENTS: clients}
    )


def update_accounts(accounts: DataFrame, changes: DataFrame) -> Applied:
    """Overwrite balance, currency and name. Changing the currency does not convert the balance."""
    return edits.update_by_key(
        accounts, ACCOUNTS, build_request_batch(changes, "update_account")
    )


def set_balances(accounts: DataFrame, changes: DataFrame) -> Applied:
    """Overwrite balances, leaving other columns unchanged."""
    return edits.update_by_key(
        accounts, ACCOUNTS, build_request_batch(changes, "set_balance")
    )


def delete_accounts(
    accounts: DataFrame, ledger: DataFrame, changes: DataFrame
) -> Applied:
    """Delete accounts regardless of balance, unless the ledger references them."""
    deletes = build_request_batch(changes, "delete_account")
    return edits.delete_by_key(accounts, ACCOUNTS, deletes, accounts_in_use(ledger))


def apply_account_changes(
    accounts: DataFrame,
    clients: DataFrame,
    ledger: DataFrame,
    changes: DataFrame,
    high_water: int,
) -> Applied:
    """Apply all four kinds of account request together."""
    return edit_accounts(
        accounts, clients, accounts_in_use(ledger), changes, high_water
    )


def edit_accounts(
    accounts: DataFrame,
    clients: DataFrame,
    referenced_ids: DataFrame,
    changes: DataFrame,
    high_water: int,
    max_editable_id: int | None = None,
) -> Applied:
    """Like ``apply_account_changes``, but take the referenced account ids instead of the ledger.

    When a feed is applied in batches, ``max_editable_id`` is the highest key before the first
    batch. Accounts added since then cannot be edited, which matches single-batch behavior.
    """
    return edits.apply_changes(
        accounts,
        ACCOUNTS,
        inserts=build_request_batch(changes, "add_account"),
        updates=[
            build_request_batch(changes, "update_account"),
            build_request_batch(changes, "set_balance"),
        ],
        deletes=build_request_batch(changes, "delete_account"),
        in_use=referenced_ids,
        high_water=high_water,
        parents={CLIENTS: clients},
        editable=(
            None if max_editable_id is None else F.col("account_id") <= max_editable_id
        ),
    )


def merge_account_names(
    accounts: DataFrame, clients: DataFrame, label: str = policy.ACCOUNT_LABEL
) -> DataFrame:
    """Rename each account to "first last label currency", unless it has no matching client."""
    name_parts = [F.coalesce(name, F.lit("")) for name in ("first_name", "last_name")]
    client_prefixes = clients.select(
        "client_id", F.concat_ws(" ", *name_parts, F.lit(label)).alias("prefix")
    )
    new_name = F.coalesce(F.concat("prefix", F.lit(" "), "currency"), "account_name")
    return (
        accounts.join(client_prefixes, "client_id", "left")
        .withColumn("account_name", new_name)
        .select(*accounts.columns)
    )


def add_clients(clients: DataFrame, changes: DataFrame, high_water: int) -> Applied:
    """Insert clients with the standard status. The same person may be registered twice."""
    return edits.append_rows(
        clients, CLIENTS, build_request_batch(changes, "add_client"), high_water
    )


def update_clients(clients: DataFrame, changes: DataFrame) -> Applied:
    """Overwrite all personal details together, keeping the status."""
    return edits.update_by_key(
        clients, CLIENTS, build_request_batch(changes, "update_client")
    )


def delete_clients(
    clients: DataFrame, accounts: DataFrame, users: DataFrame, changes: DataFrame
) -> Applied:
    """Delete clients unless an account or user references them. Archived users are ignored."""
    deletes = build_request_batch(changes, "delete_client")
    return edits.delete_by_key(
        clients, CLIENTS, deletes, _referenced_client_ids(accounts, users)
    )


def apply_client_changes(
    clients: DataFrame,
    accounts: DataFrame,
    users: DataFrame,
    changes: DataFrame,
    high_water: int,
) -> Applied:
    """Apply all three kinds of client request together."""
    return edits.apply_changes(
        clients,
        CLIENTS,
        inserts=build_request_batch(changes, "add_client"),
        updates=[build_request_batch(changes, "update_client")],
        deletes=build_request_batch(changes, "delete_client"),
        in_use=_referenced_client_ids(accounts, users),
        high_water=high_water,
    )


def conform_employee_rows(changes: DataFrame) -> DataFrame:
    """Cast employee inserts to the table schema, with raw strings and an ``unreadable`` flag."""
    requests = select_requests(
        changes, "add_employee", *_NEW_EMPLOYEE_COLUMNS, "salary_text", "start_text"
    )
    is_unreadable = F.col(UNREADABLE).isNotNull().alias("unreadable")
    return conform_table(requests, EMPLOYEES).select(
        "seq", *EMPLOYEES.value_columns, is_unreadable, "salary_text", "start_text"
    )


def add_employees(
    employees: DataFrame, departments: DataFrame, changes: DataFrame, high_water: int
) -> Applied:
    """Insert employees as active. A referenced manager must already exist in ``employees``."""
    inserts = build_request_batch(changes, "add_employee")
    return edits.append_rows(
        employees, EMPLOYEES, inserts, high_water, {DEPARTMENTS: departments}
    )


def add_departments(
    departments: DataFrame, changes: DataFrame, high_water: int
) -> Applied:
    """Insert departments, rejecting duplicate names."""
    inserts = build_request_batch(changes, "add_department")
    return edits.append_rows(departments, DEPARTMENTS, inserts, high_water)


def accounts_in_use(ledger: DataFrame) -> DataFrame:
    """Return the source and destination account ids of every ledger row."""
    return ledger.selectExpr(
        "explode(array(from_account_id, to_account_id)) AS account_id"
    )


def _referenced_client_ids(accounts: DataFrame, users: DataFrame) -> DataFrame:
    return accounts.select("client_id").union(users.select("client_id"))
