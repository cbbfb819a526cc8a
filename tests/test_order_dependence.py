"""Worst-case inputs for operators in which each request depends on earlier requests."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tellerline.operators.claims import resolve_unique_claims
from tellerline.operators.funding import fund_in_order
from tellerline.operators.password_chains import successful_changes
from tellerline.operators.replay.payments import get_point_in_time_rates
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("cramped")


def check_funding(spark, opening_balances, transfers):
    """Assert that ``fund_in_order`` computes the same balances as sequential processing.

    ``transfers`` is an ordered list of (source, target, amount, credited) tuples.
    """
    balances = dict(opening_balances)
    rows = []
    expected = []
    for seq, (source, target, amount, credited) in enumerate(transfers):
        amounts = (opening_balances[source], amount, credited)
        rows.append(
            (seq, source, target, *(None if n is None else Decimal(n) for n in amounts))
        )
        expected.append((seq, balances[source]))
        if credited is not None and amount <= balances[source]:
            balances[source] -= amount
            balances[target] += credited
    money_fields = ", ".join(
        f"{name} decimal(15,2)" for name in ("balance", "amount", "credited")
    )
    df = spark.createDataFrame(
        rows, f"seq bigint, payer bigint, payee bigint, {money_fields}"
    )
    assert_same_rows(
        fund_in_order(df, "payer", "payee").select("seq", "balance"), expected
    )


def test_funds_propagate_through_long_transfer_chain(spark):
    opening_balances = {account: 0 for account in range(151)} | {0: 10}
    check_funding(spark, opening_balances, [(n, n + 1, 10, 10) for n in range(150)])


def test_hot_account_with_repeated_insufficient_funds(spark):
    rng = random.Random(5)
    opening_balances = {account: rng.randint(-5, 40) for account in range(12)}
    transfers = []
    for _ in range(300):
        source, target = (rng.choice([0, rng.randrange(12)]) for _ in range(2))
        amount = rng.randint(-5, 30)
        transfers.append(
            (source, target, amount, rng.choice([amount] * 6 + [0, -amount, None]))
        )
    check_funding(spark, opening_balances, transfers)


@pytest.mark.parametrize("poorest", [0, 10_000])
def test_well_funded_payers_credit_and_debit_other_accounts(spark, poorest):
    rng = random.Random(6)
    opening_balances = {0: 10_000, 1: 10_000, 2: poorest, 3: poorest + 5}
    transfers = [
        (rng.randrange(3), rng.randrange(3), n % 20, n % 20) for n in range(90)
    ]
    # The last account can fund its payment unless the preceding negative credit is counted.
    check_funding(
        spark,
        opening_balances,
        [*transfers, (0, 3, -1, -1), (3, 0, 5, 5), (3, 0, 0, 0)],
    )


def test_rejected_claim_does_not_reserve_its_other_unique_value(spark):
    rng = random.Random(7)
    chained = [(n // 2, (n + 1) // 2) for n in range(120)]
    skewed = [
        (rng.choice([100, rng.randint(100, 140)]), rng.randint(100, 140))
        for _ in range(150)
    ]
    claims = [(seq, *pair) for seq, pair in enumerate(chained + skewed)]
    expected = []
    for seq, client, name in claims:
        if all(client != c and name != n for _, c, n in expected):
            expected.append((seq, client, name))
    df = spark.createDataFrame(claims, "seq bigint, client bigint, name bigint")
    assert_same_rows(
        resolve_unique_claims(df, ["client", "name"]).select(*df.columns), expected
    )


def test_password_changes_with_skewed_user_ids(spark):
    rng = random.Random(9)
    # Synthetic one-byte placeholders for password digests.
    digests = [b"p", b"q", b"r"]
    attempts = [
        (seq, rng.choice([0, rng.randrange(30)]), b"p", *rng.choices(digests, k=2))
        for seq in range(300)
    ]
    current_digests, expected = {}, []
    for seq, user, initial, old, new in attempts:
        if old == current_digests.get(user, initial):
            current_digests[user] = new
            expected.append((seq,))
    digest_fields = (
        "hashed_password binary, password_digest binary, new_password_digest binary"
    )
    df = spark.createDataFrame(attempts, f"seq bigint, user_id bigint, {digest_fields}")
    assert_same_rows(successful_changes(df), expected)


def test_point_in_time_lookup_uses_only_rates_entered_before_transfer(spark):
    rng = random.Random(11)

    def random_date():
        return datetime(2024, 1, 1) + timedelta(days=rng.randrange(40))

    seqs = rng.sample(range(1, 301), 300)
    stored_rates = [
        ("EUR", "BGN", datetime(2024, 1, d), Decimal(d) / 100) for d in (10, 20)
    ]
    updates = [
        (rng.choice(["EUR", "USD"]), "BGN", random_date(), Decimal(seq), seq)
        for seq in seqs[:64]
    ]
    lookups = [
        (rng.choice(["EUR", "USD", "CHF"]), "BGN", random_date(), seq)
        for seq in seqs[64:]
    ]
    expected = []
    for currency, _, ts, seq in lookups:
        visible = [(*row, 0) for row in stored_rates] + [
            row for row in updates if row[4] < seq
        ]
        effective = [
            (at, n, rate) for c, _, at, rate, n in visible if c == currency and at <= ts
        ]
        expected.append((seq, max(effective)[2] if effective else None))

    pair_fields = "currency_from string, currency_to string"
    rate_schema = f"{pair_fields}, effective_date timestamp_ntz, rate decimal(10,4)"
    actual = get_point_in_time_rates(
        spark.createDataFrame(lookups, f"{pair_fields}, ts timestamp_ntz, seq bigint"),
        spark.createDataFrame(stored_rates, rate_schema),
        spark.createDataFrame(updates, f"{rate_schema}, seq bigint"),
    )
    assert_same_rows(actual, expected)
