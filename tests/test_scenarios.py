"""Small operator-level scenarios with manually calculated expected results."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tellerline.operators import (
    clients,
    edits,
    housekeeping,
    ledger,
    maintenance,
    rates,
    staffing,
    transfers,
    users,
    vip,
    workforce,
)
from tellerline.operators.conform import UNREADABLE, conform_table
from tellerline.scale.scratch import pin
from tellerline.sources.tables import (
    ACCOUNTS,
    CHANGE_REQUESTS,
    CLIENTS,
    DEPARTMENTS,
    EMPLOYEES,
    LEDGER,
    PASSWORD_NOTICES,
    RATES,
    TRANSFER_REQUESTS,
    USER_REQUESTS,
    USERS,
)
from tests.building import frame
from tests.comparing import collect_sorted

NOW = datetime(2024, 2, 29, 12)
TOMORROW = NOW + timedelta(days=1)
VIP = "VIP клиент"


def feed(spark, table, *requests):
    return frame(
        spark,
        table,
        [{"seq": n, "ts": NOW, **request} for n, request in enumerate(requests)],
    )


def make_accounts(spark, *balances):
    """Build accounts from (balance, currency) pairs. Account n belongs to client n, starting at 1."""
    rows = [
        {
            "account_id": n,
            "client_id": n,
            "balance": Decimal(balance),
            "currency": currency,
        }
        for n, (balance, currency) in enumerate(balances, start=1)
    ]
    return frame(spark, ACCOUNTS, rows)


def make_clients(spark, *statuses):
    rows = [
        {"client_id": n, "status": status} for n, status in enumerate(statuses, start=1)
    ]
    return frame(spark, CLIENTS, rows)


def quote(source, target, rate, effective_date=NOW):
    pair = {"currency_from": source, "currency_to": target}
    return {**pair, "rate": Decimal(rate), "effective_date": effective_date}


def make_transfer(source, target, amount):
    return {"from_account_id": source, "to_account_id": target, "amount": amount}


def collect_outcome_codes(outcomes):
    return [code for _, code in collect_sorted(outcomes, "seq", "code")]


def test_balance_increase_promotes_client_to_vip(spark):
    correction = {"kind": "set_balance", "account_id": 1, "balance": 150_000}
    changes = feed(spark, CHANGE_REQUESTS, correction)
    updated = maintenance.set_balances(
        make_accounts(spark, (50_000, "BGN"), (0, "EUR")), changes
    )
    clients_df = make_clients(spark, "standard", "standard")
    statuses = vip.recompute_vip_status(
        clients_df, updated.table, frame(spark, RATES, []), NOW
    )
    assert collect_sorted(statuses, "client_id", "status") == [
        (1, VIP),
        (2, "standard"),
    ]


def test_vip_rules_differ_on_rounding_future_rates_and_demotion(spark):
    balances = [("51282.05", "EUR"), (51_100, "USD"), (10, "BGN"), (100_000, "CHF")]
    accounts = make_accounts(spark, *balances)
    clients_df = make_clients(spark, "standard", "standard", VIP, None, VIP)
    quotes = [quote("EUR", "BGN", "1.95"), quote("USD", "BGN", "1.95")]
    rates_df = frame(spark, RATES, [*quotes, quote("USD", "BGN", "1.96", TOMORROW)])

    def collect_vip_ids(result):
        return [
            key
            for key, status in collect_sorted(result, "client_id", "status")
            if status == VIP
        ]

    assert collect_vip_ids(
        vip.recompute_vip_status(clients_df, accounts, rates_df, NOW)
    ) == [1, 4, 5]
    assert collect_vip_ids(vip.promote_vip_clients(clients_df, accounts, rates_df)) == [
        2,
        3,
        4,
        5,
    ]


def test_client_and_account_lifecycle(spark):
    # The personal details are synthetic test data.
    person = {
        "first_name": "Ана",
        "last_name": "Зорева",
        "address": "ул. 1",
        "mobile_phone": "1",
    }
    account = {"client_id": 1, "account_id": 1, "account_number": "N1"}
    changes = feed(
        spark,
        CHANGE_REQUESTS,
        {"kind": "add_client", **person},
        {"kind": "update_client", "client_id": 1, **person, "email": "ana@x.example"},
        {"kind": "add_account", **account, "balance": 1000, "currency": "BGN"},
        {"kind": "update_account", **account, "balance": 2000, "currency": "USD"},
        {"kind": "delete_account", **account},
    )
    clients_df = maintenance.add_clients(make_clients(spark), changes, 0).table
    matches = clients.lookup_records(clients_df, changes, "last_name", "client_id")
    assert collect_sorted(matches) == [("Зорева", 1, 1)]
    clients_df = maintenance.update_clients(clients_df, changes).table
    assert collect_sorted(clients_df, "email", "status") == [
        ("ana@x.example", "standard")
    ]

    accounts = maintenance.add_accounts(
        make_accounts(spark), clients_df, changes, 0
    ).table
    accounts = maintenance.update_accounts(accounts, changes).table
    assert collect_sorted(accounts) == [(1, 1, "N1", 2000, "USD", None)]
    assert maintenance.delete_accounts(
        accounts, frame(spark, LEDGER, []), changes
    ).table.isEmpty()


def test_every_department_assignment_is_logged(spark):
    employees = frame(spark, EMPLOYEES, [{"employee_id": 1, "department_id": 1}])
    departments = frame(spark, DEPARTMENTS, [{"department_id": n} for n in (1, 2)])
    moves = [
        {"kind": "move_employee", "employee_id": 1, "department_id": n}
        for n in (2, None, 2)
    ]
    changes = feed(spark, CHANGE_REQUESTS, *moves)
    result = staffing.reassign_departments(employees, departments, changes, 0)
    assert collect_outcome_codes(result.outcomes) == [0, -1, 0]
    history = workforce.employee_movements(
        result.movements, employees.select("employee_id")
    )
    assert collect_sorted(history) == [(1, 1, 1, 2, NOW), (2, 1, 2, 2, NOW)]


def test_cross_currency_round_trip_uses_effective_rates(spark):
    quotes = [quote("EUR", "BGN", "1.95"), quote("BGN", "EUR", "0.51282051")]
    quotes.append(quote("EUR", "BGN", "1.96", TOMORROW))
    changes = feed(
        spark, CHANGE_REQUESTS, *({"kind": "set_rate", **row} for row in quotes)
    )
    rates_df = rates.upsert_exchange_rates(frame(spark, RATES, []), changes).table
    history = rates.rate_history(rates_df, "EUR").collect()
    assert [row.rate for row in history] == [Decimal("1.96"), Decimal("1.95")]

    round_trip = [
        make_transfer(2, 1, 5_000),
        make_transfer(1, 2, 10_000),
        make_transfer(2, 1, 5_000),
    ]
    requests = feed(spark, TRANSFER_REQUESTS, *round_trip)
    accounts = make_accounts(spark, (150_000, "BGN"), (0, "EUR"))
    posting = transfers.settle_transfers(accounts, rates_df, requests, 0)
    assert collect_outcome_codes(posting.outcomes) == [-20003, 0, 0]
    assert collect_sorted(posting.accounts, "account_id", "balance") == [
        (1, 149_750),
        (2, 128),
    ]
    outgoing = ledger.outgoing_transfers(posting.ledger, spark.range(1, 2))
    assert collect_sorted(outgoing) == [(1, 1, 10_000, "BGN", "EUR", Decimal("0.5128"))]


def test_first_failed_validation_determines_transfer_code(spark):
    accounts = make_accounts(spark, (100, "BGN"), (100, "EUR"))
    cases = [
        (make_transfer(8, 9, 1), -20001),
        (make_transfer(1, 9, 500), -20002),
        (make_transfer(1, 2, 500), -20003),
        (make_transfer(1, 2, 100), -20004),
        (make_transfer(1, 1, None), -1),
        (make_transfer(2, 1, -9 * 10**12), -1),
        (make_transfer(2, 1, 100), 0),
        (make_transfer(1, 1, -5), 0),
    ]
    requests = feed(spark, TRANSFER_REQUESTS, *(request for request, _ in cases))
    rates_df = frame(spark, RATES, [quote("EUR", "BGN", "1.95")])
    screened = transfers.screen_transfers(accounts, rates_df, requests)
    assert collect_outcome_codes(screened) == [code for _, code in cases]


def test_user_lifecycle_from_signup_to_archival(spark):
    # The username and passwords are synthetic test data.
    user = {"username": "ana", "client_id": 1, "user_id": 1}
    requests = feed(
        spark,
        USER_REQUESTS,
        {"kind": "create_user", **user, "password": "old"},
        {"kind": "change_password", **user, "password": "old", "new_password": "нова"},
        *(
            {"kind": "login", **user, "password": password}
            for password in ("old", "нова", None)
        ),
    )
    users_df = users.create_users(
        frame(spark, USERS, []), make_clients(spark, None), requests, 0
    ).table
    assert collect_sorted(
        users_df.select(F.length("hashed_password"), "last_login")
    ) == [(32, None)]
    assert collect_outcome_codes(users.verify_logins(users_df, requests).outcomes) == [
        0,
        -20020,
        -20020,
    ]
    logins = users.verify_logins(
        pin(users.change_passwords(users_df, requests).table).frame, requests
    )
    assert collect_outcome_codes(logins.outcomes) == [-20020, 0, -20020]

    assert housekeeping.archive_inactive_users(logins.table, NOW).archived.isEmpty()
    backdate = spark.sql("SELECT 1L AS seq, 1L AS user_id, '2023-10-31' AS last_login")
    inactive_users = edits.update_by_key(
        logins.table, USERS, edits.RequestBatch(backdate)
    ).table
    archival = housekeeping.archive_inactive_users(inactive_users, NOW)
    assert collect_sorted(archival.archived) == [
        (1, "ana", 1, datetime(2023, 10, 31), NOW)
    ]
    assert archival.remaining.isEmpty()


def test_average_just_below_half_cent_rounds_to_zero(spark):
    salary_expr = "CAST(IF(id < 10000, 0.01, 0) AS decimal(10,2)) AS salary"
    employees = spark.range(20_001).selectExpr("1L AS department_id", salary_expr)
    departments = frame(spark, DEPARTMENTS, [{"department_id": 1, "name": "Risk"}])
    assert collect_sorted(
        workforce.average_salary_by_department(employees, departments)
    ) == [("Risk", 0)]


def test_senior_high_earners_are_sorted_in_descending_byte_order(spark):
    senior_employee = {"salary": 6000, "start_date": datetime(2019, 2, 28, 23)}
    names = ["Zoe", "", "ana", None, "Яна"]
    employees = frame(
        spark, EMPLOYEES, [{**senior_employee, "first_name": name} for name in names]
    )
    rows = workforce.senior_high_earners(employees, NOW).collect()
    actual = [row.first_name or "" for row in rows]
    assert actual == ["", "", "Яна", "ana", "Zoe"]


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    raw = spark.createDataFrame([("1.005",), (None,), ("many",)], "balance string")
    conformed = conform_table(raw, ACCOUNTS)
    assert collect_sorted(conformed, "balance", "currency", UNREADABLE) == [
        (None, "BGN", None),
        (None, "BGN", "balance"),
        (Decimal("1.01"), "BGN", None),
    ]
    notice = conform_table(spark.range(1), PASSWORD_NOTICES, TOMORROW)
    assert collect_sorted(notice, "notification_date") == [(TOMORROW,)]
