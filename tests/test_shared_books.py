"""Tests for streaming and batch jobs that share a target, and for out-of-order data."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from decimal import Decimal
from hashlib import sha256
from pathlib import Path

import pytest

from tellerline.catalog import discover_jobs
from tellerline.sources import books as books_module
from tellerline.sources.books import Books, read_table
from tellerline.sources.tables import (
    ACCOUNTS,
    CHANGE_REQUESTS,
    CLIENTS,
    DEPARTMENTS,
    EMPLOYEES,
    LEDGER,
    MOVEMENTS,
    PASSWORD_NOTICES,
    RATES,
    TRANSFER_REQUESTS,
    USER_REQUESTS,
    USERS,
)
from tests.building import LiveFeed, frame, write_bank
from tests.comparing import assert_same_rows, collect_sorted
from tests.serial_bank import SerialBank, read_requests

JOBS = discover_jobs()
NOW = datetime(2024, 2, 29, 12)
MAX_BALANCE = Decimal("9999999999999.99")
EURO = {"currency_from": "EUR", "currency_to": "BGN"}


def account(account_id, balance, currency="BGN"):
    row = {
        "account_id": account_id,
        "client_id": 1,
        "account_number": f"N{account_id}",
        "currency": currency,
    }
    return {**row, "balance": Decimal(balance)}


def test_end_of_day_close_uses_streamed_rates(spark, awkward_bank, target):
    reference = SerialBank(awkward_bank)
    reference.handle(read_requests(awkward_bank, CHANGE_REQUESTS, "set_rate"))
    reference.handle(read_requests(awkward_bank, TRANSFER_REQUESTS))
    for name in ("stream_current_rates", "end_of_day_close"):
        JOBS[name](spark, awkward_bank, target)
    for table in (RATES, ACCOUNTS):
        assert_same_rows(read_table(spark, target, table), reference.table(table))


def test_streamed_moves_update_employees_and_movement_log(spark, awkward_bank, target):
    reference = SerialBank(awkward_bank)
    reference.handle(read_requests(awkward_bank, CHANGE_REQUESTS, "move_employee"))
    for name in ("stream_department_movements", "reassign_departments"):
        JOBS[name](spark, awkward_bank, target)
    for table in (EMPLOYEES, MOVEMENTS):
        assert_same_rows(
            read_table(spark, target, table).distinct(), reference.table(table)
        )


def test_late_move_corrects_log_without_updating_employee(spark, tmp_path, target):
    tables = {
        DEPARTMENTS: [{"department_id": key} for key in (1, 3, 5)],
        EMPLOYEES: [{"employee_id": 1, "department_id": 1}],
    }
    feed = LiveFeed(
        write_bank(tmp_path / "bank", tables), CHANGE_REQUESTS, tmp_path / "live"
    )
    for seq in (5, 3):
        move = {"kind": "move_employee", "employee_id": 1, "department_id": seq}
        feed.deliver([{**move, "seq": seq, "ts": NOW}])
        JOBS["stream_department_movements"](spark, feed.source, target)
    assert collect_sorted(read_table(spark, target, EMPLOYEES), "department_id") == [
        (5,)
    ]
    assert collect_sorted(read_table(spark, target, MOVEMENTS)) == [
        (1, 1, 3, 5, NOW),
        (2, 1, 1, 3, NOW),
    ]


@pytest.mark.parametrize(
    ("name", "kind", "table", "column", "standing"),
    [
        ("upsert_exchange_rates", "set_rate", RATES, "rate", 5),
        ("update_accounts", "update_account", ACCOUNTS, "balance", 5),
        ("update_by_key", "set_balance", ACCOUNTS, "balance", 5),
        ("update_clients", "update_client", CLIENTS, "address", "5"),
        ("verify_logins", "login", USERS, "last_login", NOW - timedelta(days=5)),
    ],
)
def test_highest_seq_takes_precedence(
    spark, tmp_path, target, name, kind, table, column, standing
):
    # The client details and password are synthetic test data.
    user = {"user_id": 1, "username": "ana", "hashed_password": sha256(b"pw").digest()}
    client = {
        "client_id": 1,
        "first_name": "Ана",
        "last_name": "Зорева",
        "mobile_phone": "1",
    }
    tables = {ACCOUNTS: [account(1, 0)], CLIENTS: [client], USERS: [user]}
    requests = []
    for seq in (5, 3):
        values = {
            "rate": seq,
            "effective_date": NOW,
            "address": str(seq),
            "password": "pw",
        }
        request = {"seq": seq, "ts": NOW - timedelta(days=seq), "kind": kind}
        requests.append(
            {**request, **account(1, seq), **client, **user, **EURO, **values}
        )
        feeds = {CHANGE_REQUESTS: requests, USER_REQUESTS: requests}
        JOBS[name](
            spark, write_bank(tmp_path / f"delivery{seq}", {**tables, **feeds}), target
        )
    assert collect_sorted(read_table(spark, target, table), column) == [(standing,)]


def test_late_update_applies_only_to_columns_without_newer_writes(
    spark, tmp_path, target
):
    changes = [
        {**account(1, 3, "EUR"), "seq": 3, "kind": "update_account"},
        {**account(1, 5), "seq": 5, "kind": "set_balance"},
    ]
    source = write_bank(
        tmp_path / "bank", {ACCOUNTS: [account(1, 0)], CHANGE_REQUESTS: changes}
    )
    JOBS["update_by_key"](spark, source, target)
    updated_df = JOBS["update_accounts"](spark, source, target)
    assert collect_sorted(updated_df, "balance", "currency") == [(5, "EUR")]


def test_vip_status_is_written_after_batch_of_unrelated_requests(
    spark, tmp_path, target
):
    tables = {
        CLIENTS: [{"client_id": 1, "status": "standard"}],
        ACCOUNTS: [account(1, 200_000)],
        CHANGE_REQUESTS: [{"seq": 1, "kind": "add_department"}],
    }
    result_df = JOBS["stream_vip_status"](
        spark, write_bank(tmp_path / "bank", tables), target
    )
    written_df = read_table(spark, target, CLIENTS)
    assert (
        collect_sorted(result_df, "status")
        == collect_sorted(written_df, "status")
        == [("VIP клиент",)]
    )


def test_transfer_between_runs_blocks_account_deletion(spark, tmp_path, target):
    transfer = {
        "seq": 1,
        "ts": NOW,
        "from_account_id": 1,
        "to_account_id": 2,
        "amount": 1,
    }
    tables = {
        ACCOUNTS: [account(key, 9) for key in (1, 2, 3)],
        TRANSFER_REQUESTS: [transfer],
    }
    feed = LiveFeed(
        write_bank(tmp_path / "bank", tables), CHANGE_REQUESTS, tmp_path / "live"
    )
    for name in ("stream_vip_status", "post_transfers"):
        JOBS[name](spark, feed.source, target)
    feed.deliver(
        [{"seq": key, "kind": "delete_account", "account_id": key} for key in (2, 3)]
    )
    JOBS["stream_vip_status"](spark, feed.source, target)
    assert collect_sorted(read_table(spark, target, ACCOUNTS), "account_id") == [
        (1,),
        (2,),
    ]


def test_future_rate_takes_effect_while_stream_polls(spark, tmp_path, target):
    tables = {
        CLIENTS: [{"client_id": 1, "status": "standard"}],
        ACCOUNTS: [account(1, 60_000, "EUR")],
        RATES: [{**EURO, "rate": 2, "effective_date": NOW + timedelta(seconds=2)}],
    }
    feed = LiveFeed(
        write_bank(tmp_path / "bank", tables), CHANGE_REQUESTS, tmp_path / "live"
    )
    with ThreadPoolExecutor(1) as pool:
        job = JOBS["stream_vip_status"]
        deadline = time.monotonic() + 120
        future = pool.submit(
            job, spark, feed.source, target, run_time=NOW, poll_seconds=1
        )
        try:
            while (
                Books(spark, feed.source, target).read(CLIENTS).first().status
                == "standard"
            ):
                assert not future.done() and time.monotonic() < deadline
                time.sleep(0.5)
        finally:
            for query in spark.streams.active:
                query.stop()


def test_settlement_handles_balance_overflow_and_missing_ledger(
    spark, tmp_path, target
):
    bank_dir = write_bank(
        tmp_path / "bank", {ACCOUNTS: [account(1, 7), account(2, MAX_BALANCE)]}
    )
    Path(bank_dir, f"{LEDGER.name}.parquet").unlink()
    feed = LiveFeed(bank_dir, TRANSFER_REQUESTS, tmp_path / "live")

    def settle_transfer(seq, source, amount):
        account_ids = {"from_account_id": source, "to_account_id": 3 - source}
        feed.deliver([{**account_ids, "seq": seq, "ts": NOW, "amount": amount}])
        result_df = JOBS["stream_settle_transfers"](spark, feed.source, target)
        return [
            max(collect_sorted(df, "balance"))[0]
            for df in (result_df, read_table(spark, target, ACCOUNTS))
        ]

    assert settle_transfer(1, source=1, amount=7) == [MAX_BALANCE + 7, MAX_BALANCE]
    assert settle_transfer(2, source=2, amount=10) == [MAX_BALANCE - 3, MAX_BALANCE - 3]
    assert collect_sorted(read_table(spark, target, LEDGER), "transaction_id") == [
        (1,),
        (2,),
    ]


def test_stream_uses_rocksdb_state_store_on_default_session(
    spark, awkward_bank, target
):
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    JOBS["stream_transfer_volume"](spark, awkward_bank, target)
    (offsets_file,) = Path(target).glob("_streams/*/offsets/0")
    assert "RocksDBStateStoreProvider" in offsets_file.read_text()


def test_compaction_limits_data_directory_count(spark, monkeypatch, tmp_path, target):
    monkeypatch.setattr(books_module, "MAX_PARTS", 3)
    monkeypatch.setattr(books_module, "MAX_PATCHES", 3)
    names_by_id = {key: f"department {key}" for key in range(20_000)}
    rows = [{"department_id": key, "name": name} for key, name in names_by_id.items()]
    store = Books(spark, write_bank(tmp_path / "bank", {DEPARTMENTS: rows}), target)
    for i in range(14):
        names_by_id[i % 5] = f"renamed {i}"
        updated_row = {"department_id": i % 5, "name": names_by_id[i % 5]}

        def apply_changes(step, updated_row=updated_row, notice={"notification_id": i}):
            step.patch(DEPARTMENTS, frame(spark, DEPARTMENTS, [updated_row]))
            step.append(PASSWORD_NOTICES, frame(spark, PASSWORD_NOTICES, [notice]))

        store.run("edit", apply_changes)

    for table, max_dirs in ((PASSWORD_NOTICES, 3), (DEPARTMENTS, 4)):
        assert (
            len({Path(file).parent for file in store.read(table).inputFiles()})
            <= max_dirs
        )
    assert collect_sorted(store.read(PASSWORD_NOTICES), "notification_id") == list(
        zip(range(14))
    )
    assert dict(collect_sorted(store.read(DEPARTMENTS))) == names_by_id
    assert store.folders(DEPARTMENTS.name) == [store.export(DEPARTMENTS)]
