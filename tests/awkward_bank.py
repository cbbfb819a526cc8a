"""Generate small bank datasets that cover the edge cases in a few hundred rows.

All names, passwords and invalid values are synthetic. Keys come from small ranges, so requests
often conflict, depend on each other, and reference unknown, deleted or newly created rows.
"""

import random
from collections.abc import Callable
from datetime import datetime, timedelta
from decimal import Decimal
from hashlib import sha256
from pathlib import Path

from tellerline.sources import tables
from tellerline.sources.schema import Table
from tests.building import write_bank

DEPARTMENT_COUNT = 5
EMPLOYEE_COUNT = 60
CLIENT_COUNT = 60
ACCOUNT_COUNT = 50
USER_COUNT = 20

_CURRENCIES = ["BGN"] * 6 + ["EUR"] * 3 + ["USD", "USD", "CHF", "bgn"]
_PASSWORDS = ["alpha", "бета", "gamma "]
_FEED_START = datetime(2024, 2, 15)
_EDGE_TIMES = [
    datetime(2019, 2, 28, 23, 59, 59),
    datetime(2019, 3, 1),
    datetime(2023, 3, 26, 3, 30),
    datetime(2023, 6, 1),
    datetime(2023, 11, 20),
    datetime(2023, 11, 29, 8),
    datetime(2023, 11, 30, 11, 59, 59),
    datetime(2023, 11, 30, 12),
    datetime(2023, 12, 31, 11, 59, 59),
    datetime(2023, 12, 31, 12),
    datetime(2024, 2, 1),
    datetime(2024, 2, 29, 12),
    datetime(2024, 3, 2),
]


def write_edge_case_bank(folder: Path, seed: int) -> str:
    """Write an edge-case dataset generated from ``seed`` and return its folder."""
    return write_bank(folder, _BankGenerator(seed).tables())


class _BankGenerator(random.Random):
    def tables(self) -> dict[Table, list[dict]]:
        names = ["Risk", "risk", "Каса", "Audit", "ж" * 51]
        quotes = [self.quote() for _ in range(40)]
        quotes_by_key = {
            (q["currency_from"], q["currency_to"], q["effective_date"]): q
            for q in quotes
        }
        return {
            tables.DEPARTMENTS: [
                {"department_id": i + 1, "name": name} for i, name in enumerate(names)
            ],
            tables.EMPLOYEES: self.rows(self.employee, EMPLOYEE_COUNT),
            tables.MOVEMENTS: self.delivered(self.rows(self.movement, 150)),
            tables.STATUS_HISTORY: self.rows(self.period, 150),
            tables.CLIENTS: self.rows(self.client, CLIENT_COUNT),
            tables.ACCOUNTS: self.rows(self.account, ACCOUNT_COUNT),
            tables.RATES: list(quotes_by_key.values()),
            tables.LEDGER: self.delivered(self.rows(self.transaction, 150)),
            tables.USERS: self.rows(self.user, USER_COUNT),
            tables.TRANSFER_REQUESTS: self.feed(self.transfer, 250),
            tables.USER_REQUESTS: self.feed(self.user_call, 400),
            tables.CHANGE_REQUESTS: self.feed(self.change, 400),
        }

    def rows(self, make_row: Callable[[int], dict], count: int) -> list[dict]:
        return [make_row(key) for key in range(1, count + 1)]

    def delivered(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(with_duplicates, len(with_duplicates))

    def feed(self, make_request: Callable[[], dict], count: int) -> list[dict]:
        requests, seq, clock = [], -5, _FEED_START
        for _ in range(count):
            seq += self.rarely(1, 10**12)
            gap_seconds = self.rarely(self.choice([0, 0.25, 20]), 60, 300, 600, 14_400)
            clock += timedelta(seconds=gap_seconds)
            timestamp = self.rarely(clock, clock - timedelta(hours=9))
            requests.append({"seq": seq, "ts": timestamp, **make_request()})
        return self.delivered(requests)

    def rarely(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.07 else default

    def key(self, count: int) -> int:
        """Return a random key, skewed toward 1 and sometimes greater than ``count``."""
        return 1 if self.random() < 0.3 else self.randint(1, count + count // 3)

    def asked_key(self, count: int) -> int | None:
        return self.rarely(self.key(count), None)

    def time(self) -> datetime:
        random_time = datetime(2023, 1, 1) + timedelta(hours=self.randrange(24 * 420))
        return self.choice([random_time, self.choice(_EDGE_TIMES)])

    def money(self) -> Decimal:
        amount = Decimal(self.choice([self.randrange(20_000), 1000, 5000, 0])) / 100
        return self.rarely(amount, -amount)

    def person(self) -> dict:
        return {
            "first_name": self.rarely(
                self.choice(["Ана", " АНА", "Lea"]), None, "", "я" * 26, " "
            ),
            "last_name": self.rarely(self.choice(["Зорева", "Łuk"]), "", "я" * 25),
            "middle_name": self.rarely(None, "", "Olev", "x" * 51),
            "address": self.rarely("ул. Първа 1", None, "two\nlines"),
            "mobile_phone": self.rarely(
                f"+999 {self.randrange(20)}", "n/a", "9991", "9" * 21
            ),
            "email": self.rarely(
                f"{self.choice('aA')}{self.randrange(20)}@x.example", None, ""
            ),
        }

    def employee(self, key: int) -> dict:
        manager_id = self.choice([max(key - 1, 1), self.randint(1, key), None])
        return {
            "employee_id": key,
            **self.person(),
            "position": self.rarely(self.choice(["Teller", "Analyst"]), "", "teller"),
            "department_id": self.rarely(self.randint(1, 4), None, 5, 9),
            "manager_id": {10: 12, 11: 10, 12: 11}.get(
                key, self.rarely(manager_id, key, 999)
            ),
            "salary": self.rarely(
                Decimal(self.choice(["5000", "5000.01", "1200.55"])), 0, -1
            ),
            "start_date": self.choice([self.time(), *_EDGE_TIMES[:2]]),
            "status": self.rarely("active", None, ""),
        }

    def movement(self, key: int) -> dict:
        return {
            "movement_id": key,
            "employee_id": self.key(EMPLOYEE_COUNT),
            "old_department_id": self.asked_key(DEPARTMENT_COUNT),
            "new_department_id": self.key(DEPARTMENT_COUNT),
            "movement_date": self.time(),
        }

    def period(self, key: int) -> dict:
        start = self.time()
        statuses = ["vacation", "sick", "maternity", "dismissed", "active"]
        return {
            "status_id": key,
            "employee_id": self.key(EMPLOYEE_COUNT),
            "status": self.rarely(self.choice(statuses), "Sick", "sick ", ""),
            "start_date": start,
            "end_date": self.choice(
                [None, start, start - timedelta(seconds=1), self.time()]
            ),
        }

    def client(self, key: int) -> dict:
        status = self.rarely(
            self.choice(["standard", "VIP клиент"]), None, "", "vip клиент"
        )
        return {
            "client_id": key,
            **self.person(),
            "status": "blocked" if key % 9 == 0 else status,
        }

    def account(self, key: int) -> dict:
        near_vip_balance = Decimal(
            self.choice(["51282.05", "51100", "100000", "99999.99"])
        )
        return {
            "account_id": key,
            "client_id": self.key(CLIENT_COUNT),
            "account_number": self.rarely(f"N{key}", f"N{key - 1}", "", "N" * 51),
            "balance": near_vip_balance if key % 4 == 0 else self.money(),
            "currency": self.rarely(self.choice(_CURRENCIES), "EURO", ""),
            "account_name": self.rarely("Текуща", None, "", "ю" * 101),
        }

    def quote(self) -> dict:
        near_feed_start = _FEED_START + timedelta(hours=self.randrange(-4, 30, 2))
        return {
            "currency_from": self.rarely(
                self.choice(["BGN", "EUR", "USD"]), "EURO", ""
            ),
            "currency_to": self.choice(["BGN", "BGN", "EUR"]),
            "rate": Decimal(
                self.rarely(self.choice(["1.95", "1.96", "0.5128", "1.005"]), 0, -1)
            ),
            "effective_date": self.choice([self.time(), near_feed_start]),
        }

    def transaction(self, key: int) -> dict:
        source_id = self.choice([self.key(9), self.randint(100, 160)])
        return {
            "transaction_id": 2**32 + 7 * key,
            "from_account_id": source_id,
            "to_account_id": (
                self.key(9) if source_id < 100 else source_id + self.randint(-1, 1)
            ),
            "amount": self.rarely(self.money(), Decimal("9999999999999.99")),
            "currency_from": self.rarely(self.choice(_CURRENCIES), ""),
            "currency_to": self.choice(_CURRENCIES),
            "exchange_rate": Decimal(
                self.choice(["1", "1", "1.95", "0.5128", "1.005"])
            ),
            "transaction_date": self.rarely(self.time(), None),
        }

    def user(self, key: int) -> dict:
        return {
            "user_id": key,
            "client_id": self.rarely(key, 1, 999),
            "username": self.rarely(
                f"user{key}", f"user{key - 1}", f"User{key}", "", "u" * 101
            ),
            "hashed_password": sha256(self.choice(_PASSWORDS).encode()).digest(),
            "last_login": self.rarely(self.time(), None),
            "last_password_change": self.rarely(self.time(), None),
        }

    def transfer(self) -> dict:
        return {
            "from_account_id": self.asked_key(ACCOUNT_COUNT),
            "to_account_id": self.asked_key(ACCOUNT_COUNT),
            "amount": self.rarely(self.money(), None, Decimal("9999999999999.99")),
        }

    def user_call(self) -> dict:
        kind = self.choice(["login", "login", "change_password", "create_user"])
        username_count = 3 * USER_COUNT if kind == "create_user" else USER_COUNT + 5
        return {
            "kind": self.rarely(kind, "Login"),
            "user_id": self.asked_key(USER_COUNT),
            "client_id": self.rarely(self.randint(15, CLIENT_COUNT + 15), None),
            "username": self.rarely(
                f"user{self.key(username_count)}", None, "", "ж" * 51
            ),
            "password": self.rarely(self.choice(_PASSWORDS), None, ""),
            "new_password": self.rarely(self.choice(_PASSWORDS), None, ""),
        }

    def change(self) -> dict:
        actions = ("add", "update", "delete")
        kinds = [
            f"{action}_{entity}"
            for action in actions
            for entity in ("account", "client")
        ]
        kinds += [
            "set_balance",
            "set_rate",
            "add_employee",
            "move_employee",
            "delete_account",
        ]
        valid_salaries = ["1200", " +1200.555 ", "-0.005", "99999999.994", "007"]
        invalid_salaries = [
            None,
            "",
            " ",
            "1e3",
            "12,5",
            "5.",
            ".5",
            "99999999.995",
            "12\n",
            "١٢",
        ]
        valid_start_dates = [
            "2024-02-29",
            " 2024-03-01 08:30:00 ",
            "2023-03-26 03:30:59.9999999",
        ]
        invalid_start_dates = [None, "", "2023-02-29", "2024-3-1"]
        invalid_start_dates += ["2024-03-01T08:30:00", "2024-03-01 25:00:00"]
        quote = self.quote()
        return {
            "kind": self.rarely(
                self.choice(kinds), "add_department", "add_department", "other"
            ),
            "client_id": self.rarely(self.randint(1, CLIENT_COUNT + 15), None),
            "account_id": self.rarely(self.randint(1, ACCOUNT_COUNT + 12), None, 1),
            "employee_id": self.asked_key(EMPLOYEE_COUNT),
            "department_id": self.asked_key(DEPARTMENT_COUNT),
            "manager_id": self.choice([None, 1, EMPLOYEE_COUNT + self.randint(1, 4)]),
            **self.person(),
            "position": self.rarely("Teller", ""),
            "salary_text": self.choice(valid_salaries * 6 + invalid_salaries),
            "start_text": self.choice(valid_start_dates * 8 + invalid_start_dates),
            "department_name": self.choice(
                ["Risk", "RISK", "Нов", "Нов ", "", None, "ж" * 51]
            ),
            "account_number": self.rarely(
                f"N{self.randint(35, ACCOUNT_COUNT + 15)}", None, ""
            ),
            "balance": self.rarely(
                self.money() + Decimal("0.005"),
                None,
                Decimal("9999999999999.995"),
                150_000,
            ),
            "currency": self.rarely(self.choice(_CURRENCIES), None, "", "лв"),
            "account_name": self.rarely("Нова", None, "", "ю" * 101),
            **quote,
            "rate": self.rarely(
                quote["rate"] + Decimal("0.00005"), None, Decimal("999999.99995")
            ),
            "effective_date": self.rarely(
                quote["effective_date"] + timedelta(seconds=0.5), None
            ),
        }
