"""Tests that run jobs on small synthetic datasets with hand-calculated expected results."""

from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tellerline.catalog import discover_jobs
from tellerline.models import fitting
from tellerline.sources.books import Books, read_table
from tellerline.sources.parquet import SchemaError
from tellerline.sources.tables import (
    ACCOUNTS,
    CHANGE_OUTCOMES,
    CHANGE_REQUESTS,
    CLIENTS,
    DEPARTMENTS,
    EMPLOYEES,
    LEDGER,
    MOVEMENTS,
    RATES,
    STATUS_HISTORY,
    TRANSFER_REQUESTS,
    USERS,
)
from tests.building import write_bank
from tests.comparing import collect_sorted

JOBS = discover_jobs()
NOW = datetime(2024, 2, 29, 12)
PERSON = {
    "first_name": "Ана",
    "last_name": "Зорева",
    "address": "x",
    "mobile_phone": "1",
}


def rows(table, *values):
    return [dict(zip(table.columns, row)) for row in values]


def day(day_of_month, month=1, year=2024):
    return datetime(year, month, day_of_month)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, tables, *job_args):
        return JOBS[name](spark, write_bank(tmp_path / "bank", tables), *job_args)

    return run_job


def check_changes(spark, run, target, name, table, tables, cases):
    changes = [
        {"seq": n, "kind": kind, **values} for n, (kind, values, _) in enumerate(cases)
    ]
    result = collect_sorted(
        run(name, {**tables, CHANGE_REQUESTS: changes[::-1] + changes[:3]}, target)
    )
    outcomes = collect_sorted(read_table(spark, target, CHANGE_OUTCOMES), "seq", "code")
    assert outcomes == [(seq, code) for seq, (*_, code) in enumerate(cases)]
    assert collect_sorted(read_table(spark, target, table)) == result
    return result


def test_account_changes(spark, run, target):
    new_account = {
        "client_id": 1,
        "account_number": "B",
        "balance": Decimal("-0.005"),
        "currency": "EUR",
    }
    tables = {
        CLIENTS: [{"client_id": 1}],
        ACCOUNTS: rows(
            ACCOUNTS, (1, 1, "A", 5, "BGN", "old"), (7, 1, "B", 5, "BGN", "")
        ),
        LEDGER: rows(LEDGER, (1, 9, 1)),
    }
    cases = [
        ("add_account", new_account, -20010),
        ("delete_account", {"account_id": 1}, -20012),
        ("delete_account", {"account_id": 7}, 0),
        ("set_balance", {"account_id": 7, "balance": 1}, 0),
        ("add_account", {**new_account, "client_id": 2}, -20010),
        ("add_account", new_account, 0),
        ("set_balance", {"account_id": 8, "balance": 1}, 0),
        ("update_account", {**new_account, "account_id": 1, "account_name": ""}, 0),
        ("update_account", {**new_account, "account_id": 1, "currency": "лв"}, -20011),
        ("set_balance", {"account_id": 1, "balance": Decimal("2.345")}, 0),
        ("set_balance", {"account_id": 1, "balance": 10**13}, -1),
    ]
    assert check_changes(
        spark, run, target, "apply_account_changes", ACCOUNTS, tables, cases
    ) == [
        (1, 1, "A", Decimal("2.35"), "EUR", None),
        (8, 1, "B", Decimal("-0.01"), "EUR", None),
    ]


def test_client_changes(spark, run, target):
    tables = {
        CLIENTS: [
            {"client_id": key, "email": "old", "status": "blocked"} for key in (1, 2, 3)
        ],
        ACCOUNTS: rows(ACCOUNTS, (1, 1)),
        USERS: rows(USERS, (1, 2)),
    }
    cases = [
        ("delete_client", {"client_id": 1}, -20015),
        ("delete_client", {"client_id": 2}, -20015),
        ("delete_client", {"client_id": 3}, 0),
        ("update_client", {"client_id": 3}, 0),
        ("update_client", {**PERSON, "client_id": 1, "email": ""}, 0),
        ("update_client", {**PERSON, "client_id": 2, "first_name": "я" * 26}, -20014),
        ("add_client", {**PERSON, "address": ""}, -20013),
        ("add_client", PERSON, 0),
        ("delete_client", {"client_id": 4}, 0),
    ]
    assert check_changes(
        spark, run, target, "apply_client_changes", CLIENTS, tables, cases
    ) == [
        (1, "Ана", "Зорева", None, "x", "1", None, "blocked"),
        (2, None, None, None, None, None, "old", "blocked"),
        (4, "Ана", "Зорева", None, "x", "1", None, "standard"),
    ]


def test_account_names(spark, run, target):
    accounts = rows(ACCOUNTS, *((key, key, "N", 0, "eur", "old") for key in (1, 2, 3)))
    tables = {
        CLIENTS: [{**PERSON, "client_id": 1}, {"client_id": 2}],
        ACCOUNTS: accounts,
    }
    expected = [(1, "Ана Зорева сметка eur"), (2, "  сметка eur"), (3, "old")]
    for _ in range(2):
        run("merge_account_names", tables, target)
        assert (
            collect_sorted(
                read_table(spark, target, ACCOUNTS), "account_id", "account_name"
            )
            == expected
        )


def test_statement_running_balance_is_derived_from_current_balance(run, target):
    self_transfer = (2, 1, 1, Decimal("0.05"), "BGN", "BGN", Decimal("0.5"))
    ledger = rows(LEDGER, (1, 1, 9, 30, "BGN", "BGN", 1), self_transfer, self_transfer)
    tables = {ACCOUNTS: rows(ACCOUNTS, (1, 1, "A", 100)), LEDGER: ledger}
    statements_df = run("account_statements", tables, target)
    assert collect_sorted(
        statements_df, "line_no", "side", "delta", "balance_after"
    ) == [
        (1, "debit", -30, Decimal("100.02")),
        (2, "debit", Decimal("-0.05"), Decimal("99.97")),
        (3, "credit", Decimal("0.03"), 100),
    ]


def test_management_rollup_handles_chains_and_cycles(run):
    managers = {1: 99, 2: 1, 3: 2, 4: 5, 5: 4, 6: 5}
    employees = [
        {"employee_id": key, "manager_id": manager_id, "salary": key}
        for key, manager_id in managers.items()
    ]
    assert collect_sorted(run("management_rollup", {EMPLOYEES: employees})) == [
        (1, 1, 0, 1, 2, 6),
        (2, 1, 1, 1, 1, 5),
        (3, 1, 2, 0, 0, 3),
        (4, None, None, 1, 2, 15),
        (5, None, None, 2, 2, 15),
        (6, None, None, 0, 0, 6),
    ]


def test_department_stints_ignore_no_op_moves(run):
    moves = rows(
        MOVEMENTS, (3, 1, 4, 5, day(2)), (1, 1, 8, 5, day(3)), (2, 1, 8, 6, day(3))
    )
    employees = [
        {"employee_id": key, "department_id": 7, "start_date": day(1)} for key in (1, 2)
    ]
    assert collect_sorted(
        run("department_stints", {EMPLOYEES: employees, MOVEMENTS: moves * 2})
    ) == [
        (1, 1, 4, day(1), day(2)),
        (1, 2, 5, day(2), day(3)),
        (1, 3, 6, day(3), None),
        (2, 1, 7, day(1), None),
    ]


def test_leave_days_count_overlaps_once(run):
    periods = rows(
        STATUS_HISTORY,
        (1, 1, "vacation", day(30, 12, 2023), day(2)),
        (2, 1, "sick", day(2), day(3)),
        (3, 1, "maternity", day(28, 2), None),
        (4, 1, "sick", day(9), day(8)),
        (5, 1, "Sick", day(9), day(9)),
    )
    result = collect_sorted(run("employee_leave_days", {STATUS_HISTORY: periods}))
    assert result == [(1, 2023, 2, 0, 0, 2), (1, 2024, 2, 2, 2, 5)]


def test_headcount_at_move_and_absence_boundaries(run):
    hire_dates = {1: day(1, 1, 2020), 2: day(1, 12, 2023), 3: day(2, 2)}
    employees = [
        {"employee_id": key, "department_id": 1, "start_date": date}
        for key, date in hire_dates.items()
    ]
    moves = rows(
        MOVEMENTS, (2, 1, 9, 1, day(1)), (1, 1, 2, 9, day(1)), (3, 1, 1, 9, day(5))
    )
    periods = rows(
        STATUS_HISTORY,
        (1, 1, "sick", day(1, 12, 2023), day(1)),
        (2, 1, "vacation", day(20, 11, 2023), day(2, 12, 2023)),
        (3, 2, "dismissed", day(1), day(1, 2)),
        (4, 2, "maternity", day(1), None),
        (5, 2, "Sick", day(1, 12, 2023), None),
    )
    tables = {
        DEPARTMENTS: [{"department_id": key} for key in (1, 2, 3)],
        EMPLOYEES: employees,
        MOVEMENTS: moves * 2,
        STATUS_HISTORY: periods * 2,
    }
    headcounts = collect_sorted(run("monthly_department_headcount", tables))
    assert len(headcounts) == 12 * 3
    assert [(start.month, *rest) for start, *rest in headcounts if any(rest[1:])] == [
        *((month, 2, 1, 0) for month in range(3, 12)),
        (12, 1, 1, 0),
        (12, 2, 1, 1),
        (1, 1, 1, 0),
        (2, 1, 1, 1),
    ]


def test_revaluation_starts_at_par_and_rounds_each_total_once(run):
    rates = rows(
        RATES,
        ("EUR", "BGN", day(1), 2),
        ("EUR", "BGN", day(10) + timedelta(seconds=1), Decimal("1.5")),
        ("EUR", "BGN", day(29, 2), 3),
        ("EUR", "USD", day(20), 9),
        ("USD", "BGN", day(1, 1, 2020), Decimal("0.5")),
    )
    accounts = rows(
        ACCOUNTS,
        (1, 1, "A", 50_000, "EUR"),
        (2, 2, "B", Decimal("199999.99"), "USD"),
        (3, 3, "C", Decimal("99999.99"), "USD"),
        (4, 3, "D", Decimal("99999.99"), "USD"),
        (5, 4, "E", 50_000, "eur"),
    )
    history_df = run("vip_revaluation_history", {ACCOUNTS: accounts, RATES: rates})
    assert collect_sorted(history_df) == [
        (1, 11, 3, 50_000, 150_000),
        (2, 91, 0, 100_000, 100_000),
    ]


def test_rate_coverage_reports_missing_future_and_stale_rates(run):
    stale_cutoff = NOW - timedelta(days=4)
    one_second = timedelta(seconds=1)
    currencies = enumerate(["BGN", "EUR", "USD", "USD", "CHF"])
    requests = [(1, NOW, 0, 1), (2, NOW, 2, 0), (3, NOW, 2, 3), (4, NOW, 2, 99)]
    tables = {
        ACCOUNTS: [{"account_id": key, "currency": code} for key, code in currencies],
        RATES: rows(
            RATES,
            ("EUR", "BGN", stale_cutoff, 2),
            ("USD", "BGN", stale_cutoff - one_second, 2),
            ("USD", "BGN", NOW + one_second, 2),
            ("CHF", "BGN", NOW + one_second, 2),
        ),
        TRANSFER_REQUESTS: rows(TRANSFER_REQUESTS, *requests) * 2,
    }
    assert collect_sorted(run("rate_coverage_gaps", tables)) == [
        ("BGN", "EUR", 0, 1, "missing", None),
        ("CHF", "BGN", 1, 0, "not_yet_in_force", None),
        ("USD", "BGN", 2, 1, "stale", stale_cutoff - one_second),
    ]


def test_ledger_rate_audit(run):
    entries = enumerate([(2, day(5)), (3, day(5)), (2, day(4)), (2, None)])
    ledger = rows(
        LEDGER,
        *(
            (key, 1, 2, 10, "EUR", "BGN", *rate_and_date)
            for key, rate_and_date in entries
        ),
    )
    tables = {RATES: rows(RATES, ("EUR", "BGN", day(5), 2)), LEDGER: ledger}
    assert collect_sorted(run("ledger_rate_audit", tables)) == [
        (1, "wrong_rate", 3, 2, 10),
        (2, "no_rate", 2, None, None),
        (3, "no_date", 2, None, None),
    ]


def test_average_salary_groups_by_department_name(run):
    departments = rows(DEPARTMENTS, (1, "Risk"), (2, "Risk"), (3, "risk"))
    salaries = enumerate([(1, 1), (1, 1), (2, 3), (3, 9)])
    employees = [
        {"employee_id": n, "department_id": key, "salary": salary}
        for n, (key, salary) in salaries
    ]
    averages_df = run(
        "average_salary_by_department", {DEPARTMENTS: departments, EMPLOYEES: employees}
    )
    assert collect_sorted(averages_df) == [("Risk", Decimal("1.67")), ("risk", 9)]


def test_detects_repeated_transfer_after_backdated_request(run):
    minutes = [0, -2_880, 5, -60, 65, 126]
    requests = [
        (n, NOW + timedelta(minutes=m), 1, 2, 10) for n, m in enumerate(minutes)
    ]
    tables = {TRANSFER_REQUESTS: rows(TRANSFER_REQUESTS, *requests, (9, NOW, 1, 2, 11))}
    repeats_df = run("repeated_transfer_requests", tables)
    assert collect_sorted(repeats_df, "seq", "earlier_seq") == [(2, 0), (3, 0), (4, 2)]


def test_conforms_and_imports_files_with_mixed_schemas(spark, tmp_path, target):
    source = write_bank(tmp_path / "a bank", {})
    (accounts_dir := tmp_path / "a bank" / "accounts.parquet").unlink()
    accounts_dir.mkdir()

    def write_account_file(account_id, **columns):
        row = {"account_id": account_id, "client_id": 1, **columns}
        pq.write_table(
            pa.Table.from_pylist([row] * 2), accounts_dir / f"{account_id}.parquet"
        )

    write_account_file(1, account_number="A")
    write_account_file(2, account_number="B", balance=None, currency="")
    write_account_file(3, ACCOUNT_NUMBER="C", balance="many")
    conformed_df = JOBS["conform_table"](spark, source, table="accounts").distinct()
    assert collect_sorted(
        conformed_df, "account_number", "balance", "currency", "unreadable_column"
    ) == [
        ("A", 0, "BGN", None),
        ("B", None, None, None),
        ("C", None, "BGN", "balance"),
    ]

    for _ in range(2):
        imported_df = JOBS["import_exports"](spark, source, target)
    assert collect_sorted(imported_df, "row_id", "defaulted") == [(1, True), (2, False)]
    assert collect_sorted(read_table(spark, target, ACCOUNTS), "currency") == [
        (None,),
        ("BGN",),
    ]
    assert collect_sorted(
        Books(spark, target).output("unreadable/accounts"), "account_id"
    ) == [(3,)]
    write_account_file(4)
    with pytest.raises(SchemaError, match="account_number"):
        JOBS["conform_table"](spark, source, table="accounts")


def test_fit_retries_until_converged_or_raises(spark, monkeypatch):
    features = array_to_vector(F.array(F.col("id") / 9, F.col("id") % 4 / 1)).alias(
        "features"
    )
    train_df = spark.range(0, 40, 1, 1).select(
        features, F.expr("double(id > 9 * (id % 3)) label")
    )
    estimator = LogisticRegression(maxIter=3, regParam=0.1)
    assert fitting.fit_until_converged(estimator, train_df).summary.totalIterations > 3
    monkeypatch.setattr(fitting, "_ATTEMPTS", (1,))
    with pytest.raises(RuntimeError, match="did not converge"):
        fitting.fit_until_converged(estimator, train_df)
