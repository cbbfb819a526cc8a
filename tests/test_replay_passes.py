"""Replay does not need a full recomputation for each request in a dependency chain."""

from datetime import datetime, timedelta

from tellerline.catalog import discover_jobs
from tellerline.operators import edits
from tellerline.operators.replay import payments
from tellerline.operators.replay.staff import hire_in_order
from tellerline.scale.limits import TASK_ROWS_SETTING
from tellerline.session import overridden
from tellerline.sources.books import read_table, read_tables
from tellerline.sources.tables import (
    ACCOUNTS,
    CHANGE_REQUESTS,
    DEPARTMENTS,
    EMPLOYEES,
    TRANSFER_REQUESTS,
)
from tests.building import write_bank
from tests.comparing import assert_same_rows, collect_sorted
from tests.serial_bank import SerialBank, read_requests


def test_thousand_dependent_hires_take_two_passes(spark, monkeypatch, tmp_path):
    # The personal details are synthetic test data.
    person = {
        "first_name": "Ана",
        "last_name": "Зорева",
        "address": "x",
        "mobile_phone": "1",
    }
    terms = {"position": "Teller", "salary_text": "1", "start_text": "2024-01-01"}
    # Each hire reports to the previous one; a few requests use their own future key as manager_id.
    manager_ids = [None]
    for key in range(1, 1_000):
        manager_ids += [key + 1, key] if key % 97 == 0 else [key]
    hire_request = {**person, **terms, "kind": "add_employee"}
    changes = [
        {**hire_request, "seq": seq, "manager_id": key}
        for seq, key in enumerate(manager_ids)
    ]
    source = write_bank(tmp_path / "bank", {CHANGE_REQUESTS: changes})

    passes, append_rows = [], edits.append_rows
    monkeypatch.setattr(
        edits, "append_rows", lambda *args: passes.append(1) or append_rows(*args)
    )
    with overridden(spark, {TASK_ROWS_SETTING: "300"}):
        tables = read_tables(spark, source, EMPLOYEES, DEPARTMENTS, CHANGE_REQUESTS)
        result = hire_in_order(*tables, high_water=0)

    reference = SerialBank(source, full_replay=True)
    expected_outcomes = reference.handle(read_requests(source, CHANGE_REQUESTS))
    assert (len(passes), len(reference.employees)) == (2, 1_000)
    assert_same_rows(result.table, reference.table(EMPLOYEES))
    assert_same_rows(result.outcomes.select("seq", "code"), expected_outcomes)


def test_changed_deletion_outcome_does_not_reprocess_earlier_transfers(
    spark, monkeypatch, tmp_path, target
):
    def make_header(seq):
        return {"seq": seq, "ts": datetime(2024, 2, 20) + timedelta(minutes=seq)}

    account = {"client_id": 1, "account_number": "N", "balance": 4, "currency": "BGN"}
    payment = {"from_account_id": 1, "to_account_id": 2, "amount": 1}
    tables = {
        ACCOUNTS: [{**account, "account_id": key} for key in (1, 2)],
        TRANSFER_REQUESTS: [{**payment, **make_header(seq)} for seq in (1, 2, 3, 5, 6)],
        CHANGE_REQUESTS: [
            {**make_header(4), "kind": "delete_account", "account_id": 2}
        ],
    }
    batch_sizes = []
    original_fund = payments.fund_in_order

    def spy_fund(transfers, *account_cols):
        batch_sizes.append(transfers.count())
        return original_fund(transfers, *account_cols)

    monkeypatch.setattr(payments, "fund_in_order", spy_fund)
    result = discover_jobs()["replay_all_requests"](
        spark, write_bank(tmp_path / "bank", tables), target
    )
    assert batch_sizes == [5, 2]
    assert [code for _, code in collect_sorted(result, "turn", "code")] == [
        0,
        0,
        0,
        -20012,
        0,
        -20003,
    ]
    assert collect_sorted(read_table(spark, target, ACCOUNTS), "balance") == [
        (0,),
        (8,),
    ]
