"""Replay writes full request rows once and sorts only transfers involving accounts that may lack funds."""

import random
from datetime import datetime, timedelta
from itertools import accumulate

from tellerline.operators.replay import payments
from tellerline.operators.replay.timeline import merge_feeds
from tellerline.scale import scratch
from tellerline.sources.tables import (
    ACCOUNTS,
    CHANGE_REQUESTS,
    RATES,
    TRANSFER_REQUESTS,
)
from tests.building import frame
from tests.comparing import collect_sorted

START = datetime(2024, 2, 20)


def test_full_request_rows_are_written_once_in_merged_order(
    spark, cramped, monkeypatch
):
    rng, feeds, sort_keys = random.Random(3), {}, []
    for feed in (TRANSFER_REQUESTS, CHANGE_REQUESTS):
        # Timestamps tie and arrive out of order; one outlier stays the running max for many blocks.
        hours = [
            70 if seq == 100 else seq // 4 - rng.randrange(3) for seq in range(400)
        ]
        rows = [
            {"seq": seq, "ts": START + timedelta(hours=hour)}
            for seq, hour in enumerate(hours)
        ]
        feeds[feed] = frame(spark, feed, rows[::-1] + rows[::7])
        sort_keys += [
            (hour, feed.name, seq) for seq, hour in enumerate(accumulate(hours, max))
        ]
    written_columns, original_pin = [], scratch.Pin

    def spy_pin(df, options, **metrics):
        written_columns.append(df.columns)
        return original_pin(df, options, **metrics)

    monkeypatch.setattr(scratch, "Pin", spy_pin)
    expected = [
        (position, feed, seq)
        for position, (_, feed, seq) in enumerate(sorted(sort_keys), 1)
    ]
    assert collect_sorted(merge_feeds(feeds), "seq", "feed", "feed_seq") == expected
    assert sum("amount" in columns for columns in written_columns) == 1


def test_transfers_between_well_funded_accounts_are_not_sorted(spark, monkeypatch):
    balances = {1: 100, 2: 100, 3: 1, 4: 5}
    rows = [
        {"account_id": n, "balance": balance, "currency": "BGN"}
        for n, balance in balances.items()
    ]
    lifecycle_exprs = ("bigint(NULL) AS created_at", "bigint(NULL) AS deleted_at")
    accounts = frame(spark, ACCOUNTS, rows).selectExpr("*", *lifecycle_exprs)
    values = [
        (1, 2, 9),
        (3, 1, 4),
        (1, 3, 3),
        (3, 1, 4),
        (2, 1, 9),
        (2, 4, -1),
        (4, 1, 5),
    ]
    columns = ("from_account_id", "to_account_id", "amount")
    requests = [
        {"seq": n, "ts": START, **dict(zip(columns, v))}
        for n, v in enumerate(values, 1)
    ]
    sorted_seqs = []
    original_fund = payments.fund_in_order

    def spy_fund(transfers, *account_cols):
        sorted_seqs.extend(seq for (seq,) in collect_sorted(transfers, "seq"))
        return original_fund(transfers, *account_cols)

    monkeypatch.setattr(payments, "fund_in_order", spy_fund)
    rates = frame(spark, RATES, [])
    outcomes = payments.settle_with_account_changes(
        frame(spark, TRANSFER_REQUESTS, requests),
        accounts,
        payments.build_account_versions(
            accounts, accounts.selectExpr("*", "0L AS seq").limit(0)
        ),
        rates,
        rates.selectExpr("*", "0L AS seq"),
        payments.SettledTransfers(),
    )
    assert [code for _, code in collect_sorted(outcomes, "seq", "code")] == [
        0,
        -20003,
        0,
        0,
        0,
        0,
        -20003,
    ]
    assert sorted_seqs == [2, 3, 4, 6, 7]
