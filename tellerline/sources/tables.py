"""The bank's tables and request feeds, with their types, byte limits, keys and defaults."""

from tellerline import policy
from tellerline.functions.dates import TIMESTAMP
from tellerline.functions.money import MONEY, RATE, SALARY
from tellerline.sources.schema import RUN_TIME, Field, Table


def _key(name: str) -> Field:
    return Field(name, "bigint", required=True)


def _id(name: str, parent: str | None = None, **rules) -> Field:
    return Field(name, "bigint", parent=parent, **rules)


def _text(name: str, max_bytes: int | None = None, **rules) -> Field:
    return Field(name, "string", max_bytes=max_bytes, **rules)


def _date(name: str, **rules) -> Field:
    return Field(name, TIMESTAMP, whole_seconds=True, **rules)


_PERSON_FIELDS = (
    _text("first_name", 50, required=True),
    _text("last_name", 50, required=True),
    _text("middle_name", 50),
    _text("address", required=True),
    _text("mobile_phone", 20, required=True),
    _text("email", 100),
)
PERSONAL_COLUMNS = tuple(field.name for field in _PERSON_FIELDS)

DEPARTMENTS = Table(
    "departments",
    (_key("department_id"), _text("name", 100, required=True, unique=True)),
)

EMPLOYEES = Table(
    "employees",
    (
        _key("employee_id"),
        *_PERSON_FIELDS,
        _text("position", 100, required=True),
        _id("department_id", "departments"),
        _id("manager_id", "employees"),
        Field("salary", SALARY, required=True),
        _date("start_date", required=True),
        _text("status", 50, default=policy.ACTIVE),
    ),
)

MOVEMENTS = Table(
    "employee_department_movements",
    (
        _key("movement_id"),
        _id("employee_id", "employees", required=True),
        _id("old_department_id", "departments"),
        _id("new_department_id", "departments", required=True),
        _date("movement_date", required=True),
    ),
)

STATUS_HISTORY = Table(
    "employee_status_history",
    (
        _key("status_id"),
        _id("employee_id", "employees", required=True),
        _text("status", 50, required=True),
        _date("start_date", required=True),
        _date("end_date"),
    ),
)

CLIENTS = Table(
    "bank_clients",
    (
        _key("client_id"),
        *_PERSON_FIELDS,
        _text("status", 50, default=policy.STANDARD_STATUS),
    ),
)

ACCOUNTS = Table(
    "accounts",
    (
        _key("account_id"),
        _id("client_id", "bank_clients", required=True),
        _text("account_number", 50, required=True, unique=True),
        Field("balance", MONEY, required=True, default=0),
        _text("currency", 3, required=True, default=policy.BASE_CURRENCY),
        _text("account_name", 200),
    ),
)

RATES = Table(
    "exchange_rates",
    (
        _text("currency_from", 3, required=True),
        _text("currency_to", 3, required=True),
        _date("effective_date", required=True),
        Field("rate", RATE, required=True),
    ),
    key_length=3,
)

LEDGER = Table(
    "bank_transactions",
    (
        _key("transaction_id"),
        _id("from_account_id", "accounts", required=True),
        _id("to_account_id", "accounts", required=True),
        Field("amount", MONEY, required=True),
        _text("currency_from", 3, required=True),
        _text("currency_to", 3, required=True),
        Field("exchange_rate", RATE, required=True),
        Field("transaction_date", TIMESTAMP, default=RUN_TIME),
    ),
)

# Accounts referenced by the ledger. These cannot be closed.
ACCOUNTS_IN_USE = Table("accounts_in_use", ACCOUNTS.key_fields, starts_empty=True)

USERS = Table(
    "bank_users",
    (
        _key("user_id"),
        _id("client_id", "bank_clients", required=True, unique=True),
        _text("username", 100, required=True, unique=True),
        Field("hashed_password", "binary", required=True),
        _date("last_login"),
        _date("last_password_change"),
    ),
)

USER_ARCHIVE = Table(
    "inactive_users",
    (
        _key("user_id"),
        _text("username", 100),
        _id("client_id"),
        _date("last_login"),
        _date("archive_date", default=RUN_TIME),
    ),
    starts_empty=True,
)

PASSWORD_NOTICES = Table(
    "password_notifications",
    (
        _key("notification_id"),
        _id("user_id", required=True),
        _text("username", 100),
        _date("notification_date", default=RUN_TIME),
    ),
    starts_empty=True,
)

# In foreign key dependency order: parent tables before child tables.
EXPORTS = (
    DEPARTMENTS,
    EMPLOYEES,
    MOVEMENTS,
    STATUS_HISTORY,
    CLIENTS,
    ACCOUNTS,
    RATES,
    LEDGER,
    USERS,
)

_OUTCOME_FIELDS = (Field("code", "int", required=True), _text("reason", required=True))
_KIND_FIELD = _text("kind", required=True)

TRANSFER_OUTCOMES = Table(
    "transfer_outcomes",
    (_key("seq"), _id("from_account_id"), *_OUTCOME_FIELDS),
    starts_empty=True,
)
USER_OUTCOMES = Table(
    "user_outcomes", (_key("seq"), _KIND_FIELD, *_OUTCOME_FIELDS), starts_empty=True
)
CHANGE_OUTCOMES = Table(
    "change_outcomes", (_key("seq"), _KIND_FIELD, *_OUTCOME_FIELDS), starts_empty=True
)

# ``seq`` is the order in which a feed's requests are applied, and ``ts`` is the request timestamp.
_REQUEST_FIELDS = (_key("seq"), Field("ts", TIMESTAMP, required=True))

TRANSFER_REQUESTS = Table(
    "transfer_requests",
    (
        *_REQUEST_FIELDS,
        _id("from_account_id"),
        _id("to_account_id"),
        Field("amount", MONEY),
    ),
    outcomes=TRANSFER_OUTCOMES,
)

USER_REQUESTS = Table(
    "user_requests",
    (
        *_REQUEST_FIELDS,
        _KIND_FIELD,
        _id("user_id"),
        _id("client_id"),
        _text("username"),
        _text("password", secret=True),
        _text("new_password", secret=True),
    ),
    outcomes=USER_OUTCOMES,
)

CHANGE_REQUESTS = Table(
    "change_requests",
    (
        *_REQUEST_FIELDS,
        _KIND_FIELD,
        *map(
            _id,
            ("client_id", "account_id", "employee_id", "department_id", "manager_id"),
        ),
        *map(_text, (*PERSONAL_COLUMNS, "position", "salary_text", "start_text")),
        _text("department_name"),
        _text("account_number"),
        Field("balance", "decimal(18,4)"),
        *map(_text, ("currency", "account_name", "currency_from", "currency_to")),
        Field("rate", "decimal(18,8)"),
        Field("effective_date", TIMESTAMP),
    ),
    outcomes=CHANGE_OUTCOMES,
)

FEEDS = (TRANSFER_REQUESTS, USER_REQUESTS, CHANGE_REQUESTS)


def get_export_by_name(name: str) -> Table:
    """Return the exported table with the given name."""
    return {table.name: table for table in EXPORTS}[name]


def parent_of(field: Field) -> Table:
    """Return the table referenced by a foreign key."""
    return get_export_by_name(field.parent)
