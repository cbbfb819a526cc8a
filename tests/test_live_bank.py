"""Tests for replay and streaming jobs against the sequential reference implementation."""

from datetime import date, datetime, timedelta
from hashlib import sha256

from tellerline.catalog import discover_jobs
from tellerline.functions.dates import daily_timestamps
from tellerline.operators.maintenance import ACCOUNT_KINDS
from tellerline.plans.cycles.replay import OUTPUT_TABLES
from tellerline.sources.books import Books
from tellerline.sources.manifest import Manifest
from tellerline.sources.tables import (
    ACCOUNTS,
    ACCOUNTS_IN_USE,
    CHANGE_REQUESTS,
    CLIENTS,
    DEPARTMENTS,
    EMPLOYEES,
    FEEDS,
    LEDGER,
    PASSWORD_NOTICES,
    RATES,
    TRANSFER_REQUESTS,
    USER_ARCHIVE,
    USER_REQUESTS,
    USERS,
)
from tests.building import LiveFeed, read_rows, write_bank
from tests.comparing import assert_same_rows, collect_sorted
from tests.serial_bank import SerialBank, read_merged_requests

JOBS = discover_jobs()
START = datetime(2024, 2, 15)


def split_into_two_batches(data_dir, feed):
    rows = sorted(read_rows(data_dir, feed), key=lambda row: row["seq"])
    return rows[: len(rows) // 2][::-1], rows[len(rows) // 2 :] + rows[:9]


def assert_tables_match(store, reference, tables):
    for table in tables:
        assert_same_rows(store.read(table).distinct(), reference.table(table))


def check_business_days(spark, source, target):
    run_times = daily_timestamps(START.date(), date(2024, 2, 29))
    requests = read_merged_requests(
        source, FEEDS, *({"kind": "night", "clock": time} for time in run_times)
    )
    reference = SerialBank(source, full_replay=True)
    nightly_runs = [
        request for request in reference.handle(requests) if not request["feed"]
    ]
    expected = [
        (r["feed"], r["ts"], r["seq"], r["code"]) for r in requests if r["feed"]
    ]
    for event in ("archive", "password_notice", "vip_promotion"):
        expected += [
            (event, run["clock"], key, None)
            for run in nightly_runs
            for key in run[event]
        ]
    for _ in range(2):
        assert_same_rows(JOBS["run_business_days"](spark, source, target), expected)

    def build_event_rows(event, date_column):
        return [
            {**user, date_column: run["clock"]}
            for run in nightly_runs
            for user in run[event].values()
        ]

    store = Books(spark, source, target)
    assert_tables_match(store, reference, OUTPUT_TABLES)
    assert_same_rows(
        store.read(USER_ARCHIVE), build_event_rows("archive", "archive_date")
    )
    notices = enumerate(
        build_event_rows("password_notice", "notification_date"), start=1
    )
    expected_notices = [{**notice, "notification_id": key} for key, notice in notices]
    assert_same_rows(store.read(PASSWORD_NOTICES), expected_notices)
    return [request["code"] for request in requests if request["feed"]], nightly_runs


def test_business_days(spark, awkward_bank, target):
    _, nightly_runs = check_business_days(spark, awkward_bank, target)
    assert nightly_runs[0]["archive"] and any(
        run["vip_promotion"] for run in nightly_runs[1:]
    )


def test_username_is_reusable_after_user_is_archived(spark, tmp_path, target):
    # The usernames and passwords are synthetic test data.
    stale_ts = datetime(2020, 1, 1)
    password_hash = sha256(b"pw").digest()
    existing_user = {
        "username": "ana",
        "hashed_password": password_hash,
        "last_login": stale_ts,
    }
    scenario = [
        (0, "login", {"ts": START}, -20021),
        (0, "create_user", {"client_id": 1}, 0),
        (0, "login", {"ts": stale_ts}, 0),
        (0, "create_user", {"client_id": 2}, -20023),
        (1, "change_password", {"user_id": 2, "new_password": "other"}, -1),
        (1, "create_user", {"client_id": 1}, 0),
        (1, "login", {}, 0),
    ]
    requests = [
        {
            "seq": seq,
            "ts": START + timedelta(day, hours=1),
            "kind": kind,
            "password": "pw",
        }
        | {"username": "ana", **arguments}
        for seq, (day, kind, arguments, _) in enumerate(scenario)
    ]
    source_tables = {
        CLIENTS: [{"client_id": key} for key in (1, 2)],
        USERS: [{**existing_user, "user_id": 1, "client_id": 2}],
        USER_REQUESTS: requests,
        CHANGE_REQUESTS: [{**requests[-1], "kind": "delete_client", "client_id": 2}],
    }
    codes, _ = check_business_days(
        spark, write_bank(tmp_path / "bank", source_tables), target
    )
    assert codes[:4] + codes[5:] == [code for *_, code in scenario] and codes[4] == 0


def test_stream_waits_for_lagging_feed(spark, awkward_bank, tmp_path, target):
    live_feed = LiveFeed(awkward_bank, FEEDS[0], tmp_path / "live", *FEEDS[1:])
    first_batch, second_batch = split_into_two_batches(awkward_bank, CHANGE_REQUESTS)
    live_feed.deliver(first_batch, CHANGE_REQUESTS)
    for feed in (TRANSFER_REQUESTS, USER_REQUESTS):
        live_feed.deliver(read_rows(awkward_bank, feed), feed)
    JOBS["stream_live_books"](spark, live_feed.source, target, feeds_end=False)

    reference = SerialBank(awkward_bank, full_replay=True)
    initial_state = SerialBank(awkward_bank)
    requests = reference.handle(read_merged_requests(awkward_bank, FEEDS))
    delivered = (first_batch, *(read_rows(awkward_bank, feed) for feed in FEEDS))
    watermark = min(max(row["ts"] for row in rows) for rows in delivered)
    for feed in FEEDS:
        outcomes_df = (
            Books(spark, live_feed.source, target)
            .read(feed.outcomes)
            .select("seq", "code")
        )
        expected_outcomes = [
            r for r in requests if r["feed"] == feed.name and r["clock"] < watermark
        ]
        assert_same_rows(outcomes_df, expected_outcomes)

    live_feed.deliver(second_batch, CHANGE_REQUESTS)
    changes_df = JOBS["stream_live_books"](spark, live_feed.source, target)
    assert_tables_match(
        Books(spark, live_feed.source, target), reference, OUTPUT_TABLES
    )
    expected = []
    for key in initial_state.accounts.keys() | reference.accounts.keys():
        old = initial_state.accounts.get(key)
        new = reference.accounts.get(key)
        if old != new:
            change_type = "update" if old and new else "insert" if new else "delete"
            expected.append(
                ("accounts", str(key), change_type, new and new["balance"], *[None] * 3)
            )
    assert [
        row for row in collect_sorted(changes_df) if row[0] == "accounts"
    ] == sorted(expected)


def test_stream_reads_all_referenced_rows_and_writes_only_changes(
    spark, tmp_path, target
):
    # The personal details and passwords are synthetic test data.
    # Each request matches its rows through exactly one lookup path.
    person = {
        "first_name": "Ана",
        "last_name": "Зорева",
        "address": "x",
        "mobile_phone": "1",
    }
    employee_fields = {
        **person,
        "position": "Teller",
        "salary_text": "1",
        "start_text": "2024-01-01",
    }
    account_fields = {"balance": 9, "currency": "BGN"}
    credentials = {"hashed_password": sha256(b"pw").digest()}
    change_requests = [
        ("add_department", {"department_name": "D1"}),
        ("add_employee", {**employee_fields, "manager_id": 1, "department_id": 2}),
        ("move_employee", {"employee_id": 2, "department_id": 3}),
        ("add_account", {**account_fields, "client_id": 9, "account_number": "N1"}),
        ("delete_client", {"client_id": 2}),
        ("delete_client", {"client_id": 11}),
        ("delete_client", {"client_id": 21}),
        ("delete_account", {"account_id": 3}),
        ("delete_account", {"account_id": 4}),
    ]
    user_requests = [
        ("login", {"username": "U2"}),
        ("change_password", {"user_id": 3, "new_password": "other"}),
        ("create_user", {"client_id": 14, "username": "free"}),
        ("create_user", {"client_id": 22, "username": "U5"}),
    ]
    transfer_requests = [
        ("transfer", {"from_account_id": 5, "to_account_id": 6, "amount": 1})
    ]

    def build_feed(requests):
        defaults = {"ts": START, "password": "pw"}
        return [
            {**defaults, "seq": n, "kind": kind, **fields}
            for n, (kind, fields) in enumerate(requests)
        ]

    ids = range(1, 10)
    source_tables = {
        DEPARTMENTS: [{"department_id": n, "name": f"D{n}"} for n in ids],
        EMPLOYEES: [{"employee_id": n, "department_id": 9} for n in ids],
        CLIENTS: [{"client_id": n} for n in range(1, 30)],
        ACCOUNTS: [
            dict(account_fields, account_id=n, client_id=n, account_number=f"N{n}")
            for n in ids
        ],
        USERS: [
            dict(credentials, user_id=n, client_id=10 + n, username=f"U{n}")
            for n in ids
        ],
        LEDGER: [{"transaction_id": 1, "from_account_id": 8, "to_account_id": 3}],
        CHANGE_REQUESTS: build_feed(change_requests),
        USER_REQUESTS: build_feed(user_requests),
        TRANSFER_REQUESTS: build_feed(transfer_requests),
    }
    source = write_bank(tmp_path / "bank", source_tables)
    JOBS["stream_live_books"](spark, source, target)

    store = Books(spark, source, target)
    reference = SerialBank(source, full_replay=True)
    reference.handle(read_merged_requests(source, FEEDS))
    assert_tables_match(store, reference, OUTPUT_TABLES)
    assert collect_sorted(store.read(ACCOUNTS_IN_USE)) == [(3,), (5,), (6,), (8,)]
    patches = Manifest.of(store.target).patches
    expected_keys = {
        DEPARTMENTS: [],
        EMPLOYEES: [2, 10],
        CLIENTS: [21],
        ACCOUNTS: [4, 5, 6],
        USERS: [2, 3],
    }
    for table, changed_keys in expected_keys.items():
        assert store.folders(table.name) == [store.export(table)]
        assert collect_sorted(
            spark.read.parquet(*patches[table.name]), table.key
        ) == list(zip(changed_keys))


def test_hourly_vip_reviews(spark, bank, tmp_path, target):
    reference = SerialBank(bank)
    max_existing_id = reference.marks[ACCOUNTS]

    def is_relevant(request):
        is_account_edit = (
            request["kind"] in ACCOUNT_KINDS
            and (request["account_id"] or 0) <= max_existing_id
        )
        return (
            is_account_edit
            or request["kind"] in ("add_account", "set_rate")
            or not request["feed"]
        )

    reviews = [
        {"kind": "review", "clock": START + timedelta(hours=n)} for n in range(349)
    ]
    requests = reference.handle(
        list(
            filter(is_relevant, read_merged_requests(bank, [CHANGE_REQUESTS], *reviews))
        )
    )
    expected = [
        transition
        for request in requests
        for transition in request.get("transitions", [])
    ]
    assert len({time for time, *_ in expected}) > 3

    live_feed = LiveFeed(bank, CHANGE_REQUESTS, tmp_path / "live")
    first_batch, second_batch = split_into_two_batches(bank, CHANGE_REQUESTS)
    live_feed.deliver(first_batch)
    partial_df = JOBS["stream_vip_transitions"](
        spark, live_feed.source, target, feeds_end=False
    )
    watermark = max(row["ts"] for row in first_batch)
    assert_same_rows(partial_df, [row for row in expected if row[0] <= watermark])
    live_feed.deliver(second_batch)
    assert_same_rows(
        JOBS["stream_vip_transitions"](spark, live_feed.source, target), expected
    )
    assert_tables_match(
        Books(spark, live_feed.source, target), reference, (ACCOUNTS, RATES, CLIENTS)
    )
