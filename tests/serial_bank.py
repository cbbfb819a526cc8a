"""Sequential pure-Python reference implementation of the bank. The batch jobs must match it."""

import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from hashlib import sha256

from tellerline.functions.dates import months_before
from tellerline.sources import tables
from tellerline.sources.schema import Table
from tests.building import read_rows

_PERSON_LIMITS = {
    "first_name": 50,
    "last_name": 50,
    "middle_name": 50,
    "address": 10**9,
    "mobile_phone": 20,
    "email": 100,
}
_OPTIONAL_COLUMNS = ("middle_name", "email", "account_name")
_VIP_STATUS = "VIP клиент"


def try_cast_decimal(
    value: Decimal | None, precision: int = 15, places: int = 2
) -> Decimal | None:
    """Cast the value to DECIMAL(precision, places), returning None on overflow."""
    if value is None:
        return None
    rounded = value.quantize(Decimal(10) ** -places, ROUND_HALF_UP)
    return rounded if abs(rounded) < 10 ** (precision - places) else None


def read_requests(data_dir: str, feed: Table, *kinds: str) -> list[dict]:
    """Read a feed's requests, deduplicated and sorted by ``seq``, with empty strings as None."""
    by_seq = {
        row["seq"]: {"kind": "transfer", **row} for row in read_rows(data_dir, feed)
    }
    requests = [
        {k: None if v == "" else v for k, v in by_seq[seq].items()}
        for seq in sorted(by_seq)
    ]
    return [request for request in requests if not kinds or request["kind"] in kinds]


def read_merged_requests(
    data_dir: str, feeds: Iterable[Table], *scheduled_events: dict
) -> list[dict]:
    """Merge the feeds' requests and ``scheduled_events`` in ``clock`` order.

    A request's ``clock`` is the running maximum of ``ts`` in its feed. Scheduled events sort
    first on ties.
    """
    requests = [{**event, "feed": "", "seq": 0} for event in scheduled_events]
    for feed in feeds:
        clock = datetime.min
        for request in read_requests(data_dir, feed):
            clock = max(clock, request["ts"])
            requests.append({**request, "feed": feed.name, "clock": clock})
    return sorted(
        requests,
        key=lambda request: (request["clock"], request["feed"], request["seq"]),
    )


def _digest(password: str | None) -> bytes | None:
    return password and sha256(password.encode()).digest()


def _truncate_to_seconds(timestamp: datetime) -> datetime:
    return timestamp.replace(microsecond=0)


def _validate_text_fields(request: dict, **byte_limits: int) -> dict | None:
    """Return the named text fields, or None if any is too long or a required one is missing."""
    for name, limit in byte_limits.items():
        if len((request[name] or "").encode()) > limit or not (
            request[name] or name in _OPTIONAL_COLUMNS
        ):
            return None
    return {name: request[name] for name in byte_limits}


def _parse_salary(text: str | None) -> Decimal | None:
    match = re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text or "")
    return try_cast_decimal(Decimal(text), 10) if match else None


def _parse_date(text: str | None) -> datetime | None:
    if not re.fullmatch(r" *\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d(\.\d+)?)? *", text or ""):
        return None
    try:
        return datetime.fromisoformat(text.strip()[:19])
    except ValueError:
        return None


class SerialBank:
    """In-memory bank that processes one request at a time.

    Each request kind has a handler that returns the result code and stores any other results on
    the request. Only in a full replay may a request reference a manager or user created by an
    earlier request.
    """

    def __init__(self, data_dir: str, full_replay: bool = False):
        keyed_tables = [table for table in tables.EXPORTS if table is not tables.RATES]
        self.rows = {
            t: {row[t.key]: row for row in read_rows(data_dir, t)} for t in keyed_tables
        }
        self.marks = {table: max(rows, default=0) for table, rows in self.rows.items()}
        self.accounts, self.clients = (
            self.rows[tables.ACCOUNTS],
            self.rows[tables.CLIENTS],
        )
        self.users, self.employees = (
            self.rows[tables.USERS],
            self.rows[tables.EMPLOYEES],
        )
        self.departments, self.ledger = (
            self.rows[tables.DEPARTMENTS],
            self.rows[tables.LEDGER],
        )
        self._changeable_users = self.users if full_replay else set(self.users)
        self._managers = self.employees if full_replay else set(self.employees)
        self.rates = defaultdict(dict)
        for row in read_rows(data_dir, tables.RATES):
            quotes = self.rates[row["currency_from"], row["currency_to"]]
            quotes[row["effective_date"]] = row["rate"]

    def handle(self, requests: list[dict]) -> list[dict]:
        for request in requests:
            request["new_key"] = None
            request["code"] = getattr(self, request["kind"], lambda _: -1)(request)
        return requests

    def table(self, table: Table) -> list[dict | tuple]:
        if table is tables.RATES:
            return [
                (*pair, *quote)
                for pair in self.rates
                for quote in self.rates[pair].items()
            ]
        return list(self.rows[table].values())

    def rate(
        self, from_currency: str, to_currency: str, as_of: datetime
    ) -> Decimal | None:
        if from_currency == to_currency:
            return Decimal(1)
        quotes = self.rates[from_currency, to_currency]
        return quotes.get(max((date for date in quotes if date <= as_of), default=None))

    def totals(self, as_of: datetime, places: int = 2) -> dict[int, Decimal]:
        client_totals = defaultdict(Decimal)
        for account in self.accounts.values():
            rate = self.rate(account["currency"], "BGN", as_of)
            client_totals[account["client_id"]] += account["balance"] * (
                1 if rate is None else rate
            )
        return {
            client: try_cast_decimal(total, 38, places)
            for client, total in client_totals.items()
        }

    def night(self, event: dict) -> None:
        cutoff = months_before(event["clock"], 3)

        def find_stale_user_ids(column: str) -> list[int]:
            return sorted(
                key for key, u in self.users.items() if (u[column] or cutoff) < cutoff
            )

        event["archive"] = {
            key: self.users.pop(key) for key in find_stale_user_ids("last_login")
        }
        event["password_notice"] = {
            key: self.users[key] for key in find_stale_user_ids("last_password_change")
        }
        event["vip_promotion"] = []
        for key, total in self.totals(datetime.max, places=6).items():
            if (
                total >= 100_000
                and key in self.clients
                and self.clients[key]["status"] != _VIP_STATUS
            ):
                self.clients[key]["status"] = _VIP_STATUS
                event["vip_promotion"].append(key)

    def review(self, event: dict) -> None:
        event["transitions"] = []
        for key, total in self.totals(event["clock"]).items():
            status = _VIP_STATUS if total >= 100_000 else "standard"
            if (
                key in self.clients
                and (old_status := self.clients[key]["status"]) != status
            ):
                self.clients[key]["status"] = status
                event["transitions"].append(
                    (event["clock"], key, old_status, status, total)
                )

    def transfer(self, request: dict) -> int:
        request.update(exchange_rate=None, credited=None, source_balance=None)
        source, target = (
            self.accounts.get(request[f"{side}_account_id"]) for side in ("from", "to")
        )
        amount = request["amount"]
        if source is None:
            return -20001
        request["source_balance"] = source["balance"]
        if target is None:
            return -20002
        if amount is not None and source["balance"] < amount:
            return -20003
        rate = self.rate(source["currency"], target["currency"], request["ts"])
        if rate is None:
            return -20004
        if amount is None or (credit := try_cast_decimal(amount * rate)) is None:
            return -1
        source["balance"] -= amount
        target["balance"] += credit
        request.update(
            exchange_rate=rate, credited=credit, source_balance=source["balance"]
        )
        currencies = {
            "currency_from": source["currency"],
            "currency_to": target["currency"],
        }
        return self._insert(
            tables.LEDGER, request, transaction_date=request["ts"], **currencies
        )

    def create_user(self, request: dict) -> int:
        if (
            request["client_id"] is None
            or not request["password"]
            or not _validate_text_fields(request, username=100)
        ):
            return -1
        if any(
            self._holds(self.users, column, request)
            for column in ("client_id", "username")
        ):
            return -20023
        if request["client_id"] not in self.clients:
            return -1
        timestamps = {
            "last_login": None,
            "last_password_change": _truncate_to_seconds(request["ts"]),
        }
        return self._insert(
            tables.USERS,
            request,
            hashed_password=_digest(request["password"]),
            **timestamps,
        )

    def login(self, request: dict) -> int:
        user_ids = [
            key
            for key, user in self.users.items()
            if user["username"] == request["username"]
        ]
        if not user_ids:
            return -20021
        user = self.users[min(user_ids)]
        if _digest(request["password"]) != user["hashed_password"]:
            return -20020
        user["last_login"] = _truncate_to_seconds(request["ts"])
        return 0

    def change_password(self, request: dict) -> int:
        request.update(password_hex=None, last_password_change=None)
        if request["user_id"] not in self._changeable_users:
            return -1
        user = self.users[request["user_id"]]
        password_matches = _digest(request["password"]) == user["hashed_password"]
        if password_matches and request["new_password"]:
            user["hashed_password"] = _digest(request["new_password"])
            user["last_password_change"] = _truncate_to_seconds(request["ts"])
        request["password_hex"] = user["hashed_password"].hex()
        request["last_password_change"] = user["last_password_change"]
        return (0 if request["new_password"] else -1) if password_matches else -20022

    def add_client(self, request: dict) -> int:
        if not _validate_text_fields(request, **_PERSON_LIMITS):
            return -20013
        return self._insert(tables.CLIENTS, request, status="standard")

    def update_client(self, request: dict) -> int:
        return self._update(
            self.clients,
            request["client_id"],
            _validate_text_fields(request, **_PERSON_LIMITS),
            -20014,
        )

    def delete_client(self, request: dict) -> int:
        is_referenced = any(
            self._holds(rows, "client_id", request)
            for rows in (self.accounts, self.users)
        )
        if is_referenced and request["client_id"] in self.clients:
            return -20015
        self.clients.pop(request["client_id"], None)
        return 0

    def add_account(self, request: dict) -> int:
        balance = try_cast_decimal(request["balance"])
        text_fields = _validate_text_fields(
            request, account_number=50, currency=3, account_name=200
        )
        is_valid = balance is not None and text_fields
        is_duplicate = self._holds(self.accounts, "account_number", request)
        if not is_valid or is_duplicate or request["client_id"] not in self.clients:
            return -20010
        return self._insert(tables.ACCOUNTS, request, balance=balance)

    def update_account(self, request: dict) -> int:
        balance = try_cast_decimal(request["balance"])
        text_fields = _validate_text_fields(request, currency=3, account_name=200)
        values = (
            balance is not None and text_fields and {"balance": balance, **text_fields}
        )
        return self._update(self.accounts, request["account_id"], values, -20011)

    def set_balance(self, request: dict) -> int:
        balance = try_cast_decimal(request["balance"])
        values = balance is not None and {"balance": balance}
        return self._update(self.accounts, request["account_id"], values, -1)

    def delete_account(self, request: dict) -> int:
        key = request["account_id"]
        is_referenced = any(
            key in (t["from_account_id"], t["to_account_id"])
            for t in self.ledger.values()
        )
        if is_referenced and key in self.accounts:
            return -20012
        self.accounts.pop(key, None)
        return 0

    def set_rate(self, request: dict) -> int:
        rate = try_cast_decimal(request["rate"], 10, 4)
        date = request["effective_date"]
        if (
            rate is None
            or date is None
            or not _validate_text_fields(request, currency_from=3, currency_to=3)
        ):
            return -20016
        self.rates[request["currency_from"], request["currency_to"]][
            _truncate_to_seconds(date)
        ] = rate
        return 0

    def add_department(self, request: dict) -> int:
        request["name"] = request["department_name"]
        if not _validate_text_fields(request, name=100) or self._holds(
            self.departments, "name", request
        ):
            return -1
        return self._insert(tables.DEPARTMENTS, request)

    def add_employee(self, request: dict) -> int:
        salary = _parse_salary(request["salary_text"])
        start_date = _parse_date(request["start_text"])
        if (
            salary is None
            or start_date is None
            or not _validate_text_fields(request, **_PERSON_LIMITS, position=100)
        ):
            return -1
        foreign_keys = {"department_id": self.departments, "manager_id": self._managers}
        for column, parent_keys in foreign_keys.items():
            if request[column] is not None and request[column] not in parent_keys:
                return -1
        parsed_fields = {"salary": salary, "start_date": start_date}
        return self._insert(tables.EMPLOYEES, request, status="active", **parsed_fields)

    def move_employee(self, request: dict) -> int:
        employee = self.employees.get(request["employee_id"])
        new_department_id = request["department_id"]
        if employee is None:
            return 0
        if new_department_id not in self.departments:
            return -1
        movement = {
            "old_department_id": employee["department_id"],
            "new_department_id": new_department_id,
        }
        employee["department_id"] = new_department_id
        return self._insert(
            tables.MOVEMENTS,
            request,
            movement_date=_truncate_to_seconds(request["ts"]),
            **movement,
        )

    def _insert(self, table: Table, request: dict, **values) -> int:
        request["new_key"] = self.marks[table] = self.marks[table] + 1
        row = {**request, **values, table.key: request["new_key"]}
        self.rows[table][request["new_key"]] = {
            name: row[name] for name in table.columns
        }
        return 0

    @staticmethod
    def _update(
        rows: dict, key: int | None, values: dict | None, error_code: int
    ) -> int:
        if key in rows and not values:
            return error_code
        if key in rows:
            rows[key].update(values)
        return 0

    @staticmethod
    def _holds(rows: dict, column: str, request: dict) -> bool:
        return any(row[column] == request[column] for row in rows.values())
