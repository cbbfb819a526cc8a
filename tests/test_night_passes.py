"""Additional passes over the business days reuse the archivals already computed."""

from datetime import datetime

from tellerline.catalog import discover_jobs
from tellerline.operators import users
from tellerline.sources.tables import (
    ACCOUNTS,
    CHANGE_REQUESTS,
    TRANSFER_REQUESTS,
    USERS,
)
from tests.building import write_bank
from tests.comparing import collect_sorted


def test_changed_deletion_outcome_reevaluates_logins_once(
    spark, monkeypatch, tmp_path, target
):
    account = {"client_id": 1, "account_number": "N", "balance": 4, "currency": "BGN"}
    payment = {"from_account_id": 1, "to_account_id": 2, "amount": 1}
    deletion = {"kind": "delete_account", "account_id": 2}
    # The credentials are synthetic test data.
    user = {"user_id": 7, "client_id": 1, "username": "idle", "hashed_password": b"x"}
    tables = {
        ACCOUNTS: [{**account, "account_id": key} for key in (1, 2)],
        USERS: [{**user, "last_login": datetime(2023, 1, 1)}],
        TRANSFER_REQUESTS: [{**payment, "seq": 1, "ts": datetime(2024, 2, 20)}],
        CHANGE_REQUESTS: [{**deletion, "seq": 1, "ts": datetime(2024, 2, 21)}],
    }
    calls, original = [], users.judge_activity
    monkeypatch.setattr(
        users, "judge_activity", lambda *args: calls.append(1) or original(*args)
    )
    result = discover_jobs()["run_business_days"](
        spark, write_bank(tmp_path / "bank", tables), target
    )
    assert collect_sorted(result, "event", "subject_id", "code") == [
        ("archive", 7, None),
        ("change_requests", 1, -20012),
        ("transfer_requests", 1, 0),
    ]
    assert len(calls) == 3
