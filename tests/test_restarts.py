"""Failure recovery, restarts and chaining of jobs that write tables."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tellerline.catalog import discover_jobs
from tellerline.scale import scratch
from tellerline.sources import books as books_module
from tellerline.sources.books import Books, read_table
from tellerline.sources.files import Location
from tellerline.sources.schema import TOMBSTONE_COLUMN
from tellerline.sources.tables import (
    ACCOUNTS,
    CHANGE_OUTCOMES,
    CHANGE_REQUESTS,
    CLIENTS,
    DEPARTMENTS,
    LEDGER,
    PASSWORD_NOTICES,
    RATES,
    TRANSFER_OUTCOMES,
    TRANSFER_REQUESTS,
    USER_ARCHIVE,
    USER_REQUESTS,
    USERS,
)
from tests.building import frame, write_bank
from tests.comparing import collect_sorted

JOBS = discover_jobs()
NOW = datetime(2024, 2, 29, 12)


def account(key, balance):
    row = {
        "account_id": key,
        "client_id": 1,
        "account_number": f"N{key}",
        "currency": "BGN",
    }
    return {**row, "balance": Decimal(balance)}


def transfer(seq, amount):
    return {
        "seq": seq,
        "ts": NOW,
        "from_account_id": 1,
        "to_account_id": 2,
        "amount": amount,
    }


def collect_tables(spark, source, target, tables):
    store = Books(spark, source, target)
    return {table.name: collect_sorted(store.read(table)) for table in tables}


@pytest.mark.parametrize(
    ("name", "written"),
    [
        ("nightly_housekeeping", [USERS, USER_ARCHIVE, PASSWORD_NOTICES, CLIENTS]),
        (
            "end_of_day_close",
            [RATES, ACCOUNTS, LEDGER, CLIENTS, TRANSFER_OUTCOMES, CHANGE_OUTCOMES],
        ),
    ],
)
def test_run_interrupted_at_every_stage_matches_uninterrupted_run(
    spark, monkeypatch, awkward_bank, tmp_path, target, name, written
):
    baseline_target = str(tmp_path / "unbroken")
    expected = collect_sorted(JOBS[name](spark, awkward_bank, baseline_target))
    commits = count()

    def fail_every_other_commit(location, text, publish=Location.publish_text):
        if next(commits) % 2 == 0:
            raise OSError("stopped")
        publish(location, text)

    monkeypatch.setattr(Location, "publish_text", fail_every_other_commit)
    for _ in range(3):
        with pytest.raises(OSError, match="stopped"):
            JOBS[name](spark, awkward_bank, target)
    for _ in range(2):
        assert collect_sorted(JOBS[name](spark, awkward_bank, target)) == expected
    actual = collect_tables(spark, awkward_bank, target, written)
    assert actual == collect_tables(spark, awkward_bank, baseline_target, written)


def test_incremental_run_applies_only_new_requests(spark, tmp_path, target):
    accounts = [account(1, 100), account(2, 0)]
    batches = {
        "monday": [transfer(1, 60)],
        "tuesday": [transfer(1, 60), transfer(2, 30)],
    }
    for day, requests in batches.items():
        source = write_bank(
            tmp_path / day, {ACCOUNTS: accounts, TRANSFER_REQUESTS: requests}
        )
        result = JOBS["settle_transfers"](spark, source, target)
    assert collect_sorted(result, "seq", "source_balance") == [(2, 10)]
    ledger = read_table(spark, target, LEDGER)
    assert collect_sorted(ledger, "transaction_id", "amount") == [(1, 60), (2, 30)]
    assert collect_sorted(JOBS["client_total_balances"](spark, target)) == [
        (1, 100, 2, 0)
    ]


@pytest.mark.parametrize("name", ["settle_transfers", "post_transfers"])
def test_balance_overflow_fails_job_and_posts_nothing(spark, tmp_path, target, name):
    accounts = [account(1, 1), account(2, "9999999999999.99")]
    tables = {ACCOUNTS: accounts, TRANSFER_REQUESTS: [transfer(1, 1)]}
    source = write_bank(tmp_path / "bank", tables)
    with pytest.raises(Exception, match="Closing balance out of range for account 2"):
        JOBS[name](spark, source, target)
    assert Books(spark, source, target).read(LEDGER).isEmpty()


def test_deleted_account_key_is_not_reused(spark, tmp_path, target):
    changes = [
        {"seq": 1, "kind": "delete_account", "account_id": 7},
        {**account(7, 0), "seq": 2, "kind": "add_account"},
    ]
    tables = {
        CLIENTS: [{"client_id": 1}],
        ACCOUNTS: [account(7, 0)],
        CHANGE_REQUESTS: changes,
    }
    source = write_bank(tmp_path / "bank", tables)
    JOBS["delete_accounts"](spark, source, target)
    assert collect_sorted(
        JOBS["add_accounts"](spark, source, target), "code", "account_id"
    ) == [(0, 8)]


def test_archived_user_key_is_not_reused(spark, tmp_path, target):
    # The username and password are synthetic test data.
    user = {"client_id": 1, "username": "ana"}
    tables = {
        CLIENTS: [{"client_id": 1}],
        USERS: [{**user, "user_id": 4, "last_login": datetime(2020, 1, 1)}],
        USER_REQUESTS: [
            {**user, "seq": 1, "ts": NOW, "kind": "create_user", "password": "pw"}
        ],
    }
    source = write_bank(tmp_path / "bank", tables)
    JOBS["archive_inactive_users"](spark, source, target)
    assert collect_sorted(
        JOBS["create_users"](spark, source, target), "code", "user_id"
    ) == [(0, 5)]


def test_reserved_ledger_keys_are_skipped(spark, tmp_path, target):
    tables = {
        ACCOUNTS: [account(1, 9), account(2, 0)],
        TRANSFER_REQUESTS: [transfer(5, 1)],
    }
    source = write_bank(tmp_path / "bank", tables)
    assert collect_sorted(JOBS["assign_keys"](spark, source, target)) == [(5, 1)]
    JOBS["post_transfers"](spark, source, target)
    assert collect_sorted(read_table(spark, target, LEDGER), "transaction_id") == [(2,)]


def test_password_notices_repeat_nightly_but_not_on_restart(
    spark, awkward_bank, target
):
    job = JOBS["flag_password_expiry"]
    first_notices = collect_sorted(job(spark, awkward_bank, target, run_time=NOW))
    assert (
        first_notices
        and collect_sorted(job(spark, awkward_bank, target, run_time=NOW))
        == first_notices
    )
    all_notices = collect_sorted(
        job(spark, awkward_bank, target, run_time=NOW + timedelta(days=1))
    )
    assert len(all_notices) >= 2 * len(first_notices)
    assert [row[0] for row in all_notices] == list(range(1, len(all_notices) + 1))


def test_backfill_matches_nightly_runs(spark, awkward_bank, tmp_path, target):
    def run_nightly_jobs(folder, day):
        for name in ("archive_inactive_users", "flag_password_expiry"):
            JOBS[name](
                spark,
                awkward_bank,
                folder,
                run_time=datetime(2024, 2, 28) + timedelta(day),
            )

    nightly_target = str(tmp_path / "nightly")
    for day in range(3):
        run_nightly_jobs(nightly_target, day)
    run_nightly_jobs(target, 0)
    period = {"first_night": date(2024, 2, 28), "last_night": date(2024, 3, 1)}
    JOBS["housekeeping_catch_up"](spark, awkward_bank, target, **period)
    run_nightly_jobs(target, 2)

    output_tables = [USERS, USER_ARCHIVE, PASSWORD_NOTICES]
    actual = collect_tables(spark, awkward_bank, target, output_tables)
    assert actual == collect_tables(spark, awkward_bank, nightly_target, output_tables)


def test_written_files_contain_no_plaintext_passwords(
    spark, monkeypatch, awkward_bank, target
):
    checkpoint_paths = []
    monkeypatch.setattr(
        scratch.Pin, "release", lambda pin: checkpoint_paths.append(pin.path)
    )
    JOBS["replay_user_activity"](spark, awkward_bank, target)
    folders = [target, *(path.removeprefix("file:") for path in checkpoint_paths)]
    files = [
        file for folder in folders for file in Path(folder).rglob("part-*.parquet")
    ]
    assert checkpoint_paths and not any(
        "alpha" in str(pq.read_table(file).to_pylist()) for file in files
    )


def test_patches_are_compacted_into_base_table(spark, monkeypatch, tmp_path, target):
    monkeypatch.setattr(books_module, "MAX_PATCHES", 2)
    expected = {1: "a", 2: "b"}
    rows = [{"department_id": key, "name": name} for key, name in expected.items()]
    store = Books(spark, write_bank(tmp_path / "bank", {DEPARTMENTS: rows}), target)
    for key, name in [(1, None), (1, "c"), (2, None), (3, "d")]:
        patch = frame(spark, DEPARTMENTS, [{"department_id": key, "name": name}])
        patch = patch.withColumn(TOMBSTONE_COLUMN, F.isnull("name"))
        store.run("edit", lambda step, df=patch: step.patch(DEPARTMENTS, df))
        expected[key] = name
        assert dict(collect_sorted(store.read(DEPARTMENTS))) == {
            k: v for k, v in expected.items() if v
        }
    assert store.folders(DEPARTMENTS.name)[0].startswith(store.target.uri)


def test_only_first_concurrent_writer_commits(spark, awkward_bank, target):
    first, second = (Books(spark, awkward_bank, target) for _ in range(2))
    first.run("one", lambda step: step.mark("winner", 1))
    with pytest.raises(FileExistsError):
        second.run("two", lambda step: step.mark("winner", 2))
    assert Books(spark, target).mark("winner") == 1
