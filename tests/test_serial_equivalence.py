"""Batch jobs must produce the same results as processing a feed one request at a time."""

import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest

from tellerline.catalog import discover_jobs
from tellerline.policy import DEFAULT_RUN_TIME
from tellerline.sources.books import Books
from tellerline.sources.tables import (
    ACCOUNTS,
    CHANGE_REQUESTS,
    CLIENTS,
    DEPARTMENTS,
    EMPLOYEES,
    FEEDS,
    LEDGER,
    MOVEMENTS,
    RATES,
    TRANSFER_REQUESTS,
    USER_REQUESTS,
    USERS,
)
from tests.building import write_bank
from tests.comparing import assert_same_rows
from tests.conftest import selected_parameters
from tests.serial_bank import SerialBank, read_merged_requests, read_requests

JOBS = discover_jobs()

# Jobs that handle a single request kind, mapped to that kind and the table they modify.
SINGLE_KIND_JOBS = {
    "add_accounts": ("add_account", ACCOUNTS),
    "update_accounts": ("update_account", ACCOUNTS),
    "update_by_key": ("set_balance", ACCOUNTS),
    "delete_accounts": ("delete_account", ACCOUNTS),
    "add_clients": ("add_client", CLIENTS),
    "update_clients": ("update_client", CLIENTS),
    "delete_clients": ("delete_client", CLIENTS),
    "add_employees": ("add_employee", EMPLOYEES),
    "add_departments": ("add_department", DEPARTMENTS),
    "reassign_departments": ("move_employee", EMPLOYEES),
    "upsert_exchange_rates": ("set_rate", RATES),
    "verify_logins": ("login", USERS),
}


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    """Submit each selected job on its dataset. Small jobs mostly wait, so run them concurrently."""

    def run_job(job, source, target):
        return JOBS[job](spark, source, target), Books(spark, source, target)

    with ThreadPoolExecutor(5) as pool:
        futures = {}
        for params in reversed(selected_parameters(request)):
            if params["bank"] == "sample_bank" and not os.environ.get("TEST_DATA_DIR"):
                continue
            source = request.getfixturevalue(params["bank"])
            target = str(tmp_path_factory.mktemp("target"))
            futures[params["job"], source] = pool.submit(
                run_job, params["job"], source, target
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def finished(runs, job, bank):
    """Wait for the job, then return its result and the table store it wrote to."""
    return runs[job, bank].result()


def assert_store_matches(store, reference, feed, expected_outcomes, *tables):
    for table in tables:
        assert_same_rows(store.read(table), reference.table(table))
    outcomes = store.read(feed.outcomes)
    assert_same_rows(outcomes.select("seq", "code"), expected_outcomes)
    assert outcomes.filter("reason IS NULL OR (code != 0 AND reason = 'ok')").isEmpty()


@pytest.mark.parametrize("job", SINGLE_KIND_JOBS)
def test_written_tables_and_outcomes_match_reference(finished, job, bank):
    kind, table = SINGLE_KIND_JOBS[job]
    feed = USER_REQUESTS if kind == "login" else CHANGE_REQUESTS
    reference = SerialBank(bank)
    outcomes = reference.handle(read_requests(bank, feed, kind))
    assert_store_matches(finished[1], reference, feed, outcomes, table)


@pytest.mark.parametrize("job", ["settle_transfers"])
def test_balances_ledger_and_outcomes_match_reference(finished, bank):
    result, store = finished
    reference = SerialBank(bank)
    outcomes = reference.handle(read_requests(bank, TRANSFER_REQUESTS))
    assert_same_rows(result, outcomes)
    assert_store_matches(store, reference, TRANSFER_REQUESTS, outcomes, ACCOUNTS)
    assert_same_rows(store.read(LEDGER).distinct(), reference.table(LEDGER))


@pytest.mark.parametrize("job", ["create_users"])
def test_signup_conflicts_are_resolved_in_request_order(finished, bank):
    result, store = finished
    reference = SerialBank(bank)
    outcomes = reference.handle(read_requests(bank, USER_REQUESTS, "create_user"))
    null_row = dict.fromkeys(result.columns)
    users = {
        k: {**u, "password_hex": u["hashed_password"].hex()}
        for k, u in reference.users.items()
    }
    expected = (
        {**users.get(row["new_key"], null_row), "seq": row["seq"], "code": row["code"]}
        for row in outcomes
    )
    assert_same_rows(result, expected)
    assert_store_matches(store, reference, USER_REQUESTS, outcomes, USERS)


@pytest.mark.parametrize(
    ("job", "kinds"),
    [("change_passwords", ["change_password"]), ("replay_user_activity", [])],
)
def test_password_changes_apply_sequentially(finished, bank, kinds):
    result, store = finished
    reference = SerialBank(bank)
    outcomes = reference.handle(read_requests(bank, USER_REQUESTS, *kinds))
    assert_same_rows(result, outcomes)
    assert_store_matches(store, reference, USER_REQUESTS, outcomes, USERS)


@pytest.mark.parametrize("job", ["end_of_day_close"])
def test_end_of_day_stages_read_previous_stage_output(finished, bank):
    result, store = finished
    reference = SerialBank(bank)
    rate_outcomes = reference.handle(read_requests(bank, CHANGE_REQUESTS, "set_rate"))
    transfer_outcomes = reference.handle(read_requests(bank, TRANSFER_REQUESTS))
    owners = {key: account["client_id"] for key, account in reference.accounts.items()}
    counts = Counter(
        (owners.get(row["from_account_id"]), row["code"] == 0)
        for row in transfer_outcomes
    )
    totals = reference.totals(DEFAULT_RUN_TIME)
    for key in totals.keys() & reference.clients.keys():
        reference.clients[key]["status"] = (
            "VIP клиент" if totals[key] >= 100_000 else "standard"
        )

    expected = (
        (key, counts[key, True], counts[key, False], totals.get(key), client["status"])
        for key, client in reference.clients.items()
    )
    assert_same_rows(result, expected)
    assert_store_matches(store, reference, CHANGE_REQUESTS, rate_outcomes, RATES)
    assert_store_matches(
        store, reference, TRANSFER_REQUESTS, transfer_outcomes, ACCOUNTS, CLIENTS
    )


@pytest.mark.parametrize("job", ["replay_all_requests"])
def test_full_replay_matches_reference(finished, bank):
    check_full_replay(*finished, bank)


def test_replay_resolves_cross_feed_dependencies(spark, tmp_path, target):
    # All personal details and passwords are synthetic test data.
    person = {
        "first_name": "Ана",
        "last_name": "Зорева",
        "address": "x",
        "mobile_phone": "1",
    }
    account = {"account_number": "N", "balance": 10, "currency": "BGN"}
    scenario = [
        ("add_client", person, 0),
        ("add_client", person, 0),
        ("add_account", {**account, "client_id": 1}, 0),
        ("delete_client", {"client_id": 1}, -20015),
        ("transfer", {"from_account_id": 1, "to_account_id": 1, "amount": 11}, -20003),
        ("add_account", {**account, "client_id": 2}, -20010),
        ("delete_account", {"account_id": 1}, 0),
        ("delete_client", {"client_id": 1}, 0),
        ("add_account", {**account, "client_id": 1}, -20010),
        ("create_user", {"client_id": 1, "username": "ana", "password": "p"}, -1),
        ("add_account", {**account, "client_id": 2}, 0),
        ("transfer", {"from_account_id": 2, "to_account_id": 1, "amount": 1}, -20002),
        ("set_balance", {"account_id": 2, "balance": 11}, 0),
        ("transfer", {"from_account_id": 2, "to_account_id": 2, "amount": 11}, 0),
        ("delete_account", {"account_id": 2}, -20012),
        ("delete_client", {"client_id": 2}, -20015),
        ("create_user", {"client_id": 2, "username": "ana", "password": "p"}, 0),
        ("change_password", {"user_id": 1, "password": "p", "new_password": "q"}, 0),
        ("login", {"username": "ana", "password": "q"}, 0),
    ]
    feeds = {feed: [] for feed in FEEDS}
    for seq, (kind, payload, _) in enumerate(scenario):
        other_feed = USER_REQUESTS if "password" in payload else CHANGE_REQUESTS
        header = {
            "seq": seq,
            "ts": datetime(2024, 2, 20) + timedelta(minutes=seq),
            "kind": kind,
        }
        feeds[TRANSFER_REQUESTS if kind == "transfer" else other_feed].append(
            {**header, **payload}
        )
    source = write_bank(tmp_path / "bank", feeds)
    result = JOBS["replay_all_requests"](spark, source, target)
    outcomes = check_full_replay(result, Books(spark, source, target), source)
    assert [row["code"] for row in outcomes] == [code for *_, code in scenario]


def check_full_replay(result, store, source):
    requests = read_merged_requests(source, FEEDS)
    reference = SerialBank(source, full_replay=True)
    requests = reference.handle(
        [{**row, "turn": n} for n, row in enumerate(requests, start=1)]
    )

    assert_same_rows(result.drop("reason"), requests)
    for table in (DEPARTMENTS, EMPLOYEES, CLIENTS, ACCOUNTS, RATES, USERS):
        assert_same_rows(store.read(table), reference.table(table))
    for log_table in (MOVEMENTS, LEDGER):
        assert_same_rows(store.read(log_table).distinct(), reference.table(log_table))
    return requests
