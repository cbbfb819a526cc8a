"""Streams must reach the batch result, however the feed is cut up and wherever they are stopped."""

import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tellerline.catalog import discover_jobs, load_reference_queries
from tellerline.sources.books import Books, Step
from tellerline.sources.tables import (
    ACCOUNTS,
    CHANGE_REQUESTS,
    CLIENTS,
    LEDGER,
    TRANSFER_OUTCOMES,
    TRANSFER_REQUESTS,
    USER_REQUESTS,
)
from tellerline.streaming.volume import HOURLY_VOLUME
from tests.building import LiveFeed, read_rows, write_bank
from tests.comparing import assert_same_rows, collect_sorted
from tests.serial_bank import SerialBank, read_requests

JOBS = discover_jobs()
TWINS = load_reference_queries()


def split_interleaved(rows):
    random.Random(1).shuffle(rows)
    return [rows[0::3], rows[1::3], rows[2::3] + rows[:20]]


def split_into_ascending_ranges(rows):
    rows.sort(key=lambda row: row["seq"])
    third = len(rows) // 3
    return [rows[:third][::-1], rows[third : 2 * third], rows[2 * third :] + rows[:20]]


def run_with_a_crash(spark, monkeypatch, job, feed, pieces, target):
    """The second batch commits, but the stream dies before Spark can note that it did.

    The third file is a backfill that kept its original time.
    """
    first, second, third = pieces
    feed.deliver(first)
    job(spark, feed.source, target)

    def commit_and_die(step, commit=Step.commit):
        manifest = commit(step)
        if manifest.marks[step.books.stream_folder(job.__name__)] == 2:
            raise OSError("stopped")
        return manifest

    feed.deliver(second)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Step, "commit", commit_and_die)
        job(spark, feed.source, target)
    feed.deliver(third, age=timedelta(days=30))
    return job(spark, feed.source, target)


def test_transfers_are_posted_exactly_once(
    spark, monkeypatch, awkward_bank, tmp_path, target
):
    feed = LiveFeed(awkward_bank, TRANSFER_REQUESTS, tmp_path / "live")
    pieces = split_into_ascending_ranges(read_rows(awkward_bank, TRANSFER_REQUESTS))
    job = JOBS["stream_settle_transfers"]
    result = run_with_a_crash(spark, monkeypatch, job, feed, pieces, target)

    serial = SerialBank(awkward_bank)
    calls = serial.handle(read_requests(awkward_bank, TRANSFER_REQUESTS))
    counts = Counter((call["from_account_id"], call["code"] == 0) for call in calls)
    accounts = serial.accounts.items()
    expected = [
        (key, a["balance"], counts[key, True], counts[key, False])
        for key, a in accounts
    ]
    assert_same_rows(result, expected)
    books = Books(spark, feed.source, target)
    assert_same_rows(books.read(ACCOUNTS), serial.table(ACCOUNTS))
    assert_same_rows(books.read(LEDGER).distinct(), serial.table(LEDGER))
    assert_same_rows(books.read(TRANSFER_OUTCOMES).select("seq", "code"), calls)


def test_a_late_failure_joins_two_bursts(spark, tmp_path, target):
    start = datetime(2024, 2, 20)

    def guesses(*minutes):
        # The username and password are made up for the test.
        call = {"kind": "login", "username": "nobody", "password": "guess"}
        return [{**call, "seq": n, "ts": start + timedelta(minutes=n)} for n in minutes]

    feed = LiveFeed(write_bank(tmp_path / "bank", {}), USER_REQUESTS, tmp_path / "live")
    job = JOBS["stream_failed_login_bursts"]
    feed.deliver(guesses(0, 1, 21, 22, 33))
    assert job(spark, feed.source, target).isEmpty()
    feed.deliver(guesses(11))
    joined = ("nobody", start, start + timedelta(minutes=22), 5, False)
    assert collect_sorted(job(spark, feed.source, target)) == [joined]


def test_a_client_left_without_accounts_keeps_the_last_status(spark, tmp_path, target):
    account = {
        "account_id": 1,
        "client_id": 1,
        "account_number": "N1",
        "currency": "BGN",
    }
    client = {"client_id": 1, "status": "standard"}
    stored = {CLIENTS: [client], ACCOUNTS: [{**account, "balance": 5}]}
    feed = LiveFeed(
        write_bank(tmp_path / "bank", stored), CHANGE_REQUESTS, tmp_path / "live"
    )
    for seq, kind in enumerate(["set_balance", "delete_account"]):
        feed.deliver(
            [{"seq": seq, "kind": kind, "account_id": 1, "balance": Decimal(200_000)}]
        )
        holders = JOBS["stream_vip_status"](spark, feed.source, target)
    assert holders.isEmpty()
    assert collect_sorted(
        Books(spark, feed.source, target).read(CLIENTS), "status"
    ) == [("VIP клиент",)]


def test_a_future_quote_reaches_the_board_when_its_time_comes(spark, tmp_path, target):
    feed = LiveFeed(
        write_bank(tmp_path / "bank", {}), CHANGE_REQUESTS, tmp_path / "live"
    )
    quote = {"kind": "set_rate", "currency_from": "EUR", "currency_to": "BGN"}
    for month in (2, 3):
        since = datetime(2024, month, 1)
        feed.deliver([{**quote, "seq": month, "rate": month, "effective_date": since}])
    job = JOBS["stream_current_rates"]
    assert collect_sorted(
        job(spark, feed.source, target, files_per_batch=1), "rate"
    ) == [(2,)]
    assert collect_sorted(
        job(spark, feed.source, target, run_time=datetime(2024, 3, 1)), "rate"
    ) == [(3,)]


def test_a_polling_stream_picks_up_files_as_they_come(spark, tmp_path, target):
    feed = LiveFeed(write_bank(tmp_path / "bank", {}), LEDGER, tmp_path / "live")
    row = {
        "currency_from": "EUR",
        "currency_to": "BGN",
        "transaction_date": datetime(2024, 1, 1),
    }

    def written_total():
        return collect_sorted(
            Books(spark, feed.source, target).read(HOURLY_VOLUME), "total_amount"
        )

    with ThreadPoolExecutor(1) as pool:
        job = JOBS["stream_transfer_volume"]
        running = pool.submit(job, spark, feed.source, target, poll_seconds=1)
        deadline = time.monotonic() + 300
        try:
            for key in (1, 2):
                feed.deliver([{**row, "transaction_id": key, "amount": 5}] * 3)
                while written_total() != [(5 * key,)]:
                    assert not running.done() and time.monotonic() < deadline
                    time.sleep(0.5)
        finally:
            for query in spark.streams.active:
                query.stop()
