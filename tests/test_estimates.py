"""Tests for sketches and models, validated against exact results and held-out data."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tellerline.models.inactivity import predict_account_inactivity
from tellerline.models.salaries import salary_benchmark
from tellerline.models.segments import client_segments
from tellerline.models.unusual import unusual_transfer_scores
from tellerline.plans.clients import reports as client_reports
from tellerline.plans.ledger import reports
from tellerline.plans.transfers import settlement
from tellerline.plans.workforce import staffing
from tellerline.policy import DEFAULT_RUN_TIME
from tellerline.sources.books import read_table, read_tables
from tellerline.sources.tables import (
    ACCOUNTS,
    EMPLOYEES,
    LEDGER,
    RATES,
    TRANSFER_REQUESTS,
)
from tests.building import frame, read_rows
from tests.comparing import connect_duckdb, records, collect_sorted


def test_quantiles_have_a_small_rank_error(spark, bank):
    ledger_sql = "SELECT DISTINCT * FROM bank_transactions"
    sql = (
        f"SELECT currency_from, list(amount) FROM ({ledger_sql}) GROUP BY currency_from"
    )
    amounts = dict(connect_duckdb(bank).sql(sql).fetchall())
    actual = collect_sorted(reports.transfer_amount_quantiles(spark, bank))
    assert [row[:2] for row in actual] == sorted(
        (c, len(a)) for c, a in amounts.items()
    )
    for currency, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in amounts[currency]
            assert (
                sum(a < estimate for a in amounts[currency])
                <= (quantile + 0.002) * count
            )
            assert (
                sum(a <= estimate for a in amounts[currency])
                >= (quantile - 0.002) * count
            )


def test_active_account_estimates_are_within_five_percent(spark, bank):
    def to_month_index(day):
        return day.year * 12 + day.month

    dated_rows = [row for row in read_rows(bank, LEDGER) if row["transaction_date"]]

    def count_distinct_accounts(month, window_months, *sides):
        window = range(month - window_months + 1, month + 1)
        window_rows = (
            row
            for row in dated_rows
            if to_month_index(row["transaction_date"]) in window
        )
        return len({row[f"{side}_account_id"] for row in window_rows for side in sides})

    result_df = reports.monthly_active_accounts(spark, bank)
    actual = {
        to_month_index(start): estimates
        for start, *estimates in collect_sorted(result_df)
    }
    assert set(actual) == {
        to_month_index(row["transaction_date"]) for row in dated_rows
    }
    for month, estimates in actual.items():
        expected = [
            count_distinct_accounts(month, 1, "from"),
            *(count_distinct_accounts(month, n, "from", "to") for n in (1, 3)),
        ]
        assert estimates == pytest.approx(expected, rel=0.05, abs=2)


def check_salary_fit(result_df, employees):
    salaried_pdf = pd.DataFrame(
        [row for row in employees if row["salary"] > 0]
    ).sort_values("employee_id")
    design_matrix = pd.get_dummies(
        salaried_pdf[["position", "department_id"]].astype(str)
    ).astype(float)
    design_matrix["years"] = (
        DEFAULT_RUN_TIME - salaried_pdf["start_date"]
    ) / timedelta(days=365)
    salaries = salaried_pdf["salary"].astype(float).to_numpy()
    expected = np.exp(
        design_matrix.to_numpy() @ np.linalg.lstsq(design_matrix, np.log(salaries))[0]
    )
    ids, _, predictions, ratios = zip(*collect_sorted(result_df))
    assert list(ids) == list(salaried_pdf["employee_id"])
    np.testing.assert_allclose(predictions, expected, rtol=0.0005)
    np.testing.assert_allclose(ratios, salaries / expected, rtol=0.0005)


def test_salary_benchmark_matches_least_squares_fit(spark, bank):
    check_salary_fit(staffing.salary_benchmark(spark, bank), read_rows(bank, EMPLOYEES))


def make_random_employees(count, departments):
    rng = random.Random(4)
    return [
        {
            "employee_id": n,
            "position": rng.choice(["Teller", "Analyst", ""]),
            "department_id": rng.randrange(departments),
            "salary": Decimal(rng.randint(1_000, 9_000)),
            "start_date": datetime(rng.randint(2005, 2023), 1, 1),
        }
        for n in range(count)
    ]


@pytest.mark.parametrize("count", [1, 3])
def test_salary_benchmark_with_fewer_rows_than_coefficients(spark, count):
    employees = make_random_employees(count, departments=3)
    result_df = salary_benchmark(frame(spark, EMPLOYEES, employees), DEFAULT_RUN_TIME)
    check_salary_fit(result_df, employees)


def test_salary_residuals_have_zero_group_mean_with_thousands_of_departments(spark):
    employees = make_random_employees(9_000, departments=6_000)
    result_df = salary_benchmark(frame(spark, EMPLOYEES, employees), DEFAULT_RUN_TIME)
    residuals_pdf = pd.DataFrame(employees).assign(
        error=np.log([row[3] for row in collect_sorted(result_df)])
    )
    for factor in ("position", "department_id"):
        assert residuals_pdf.groupby(factor)["error"].mean().abs().max() < 1e-4


def test_client_segments_are_compact_and_converged(spark, sample_bank):
    actual_pdf = pd.DataFrame(
        records(client_reports.client_segments(spark, sample_bank))
    )
    actual_pdf = actual_pdf.sort_values("client_id", ignore_index=True)
    expected = connect_duckdb(sample_bank).sql("""
        WITH ledger AS (SELECT DISTINCT * FROM bank_transactions)
        SELECT client_id, count(*), avg((currency <> 'BGN')::INT),
               sum((SELECT count(*) FROM ledger WHERE from_account_id = account_id)),
               sum((SELECT count(*) FROM ledger WHERE to_account_id = account_id))
        FROM accounts GROUP BY client_id ORDER BY client_id
        """)
    np.testing.assert_allclose(actual_pdf.drop(columns="segment"), expected.fetchall())

    features = np.log1p(actual_pdf[["account_count", "sent", "received"]]).assign(
        s=actual_pdf["foreign_share"]
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(actual_pdf["segment"]).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[actual_pdf.index, actual_pdf["segment"]]
    assert list(centroids.index) == list(range(6))
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.4 * (features.to_numpy() ** 2).sum()


@pytest.mark.parametrize("profiles", [1, 6, 7])
def test_segment_count_matches_distinct_profiles_up_to_limit(spark, profiles):
    owners = [
        client for client in range(2 * profiles) for _ in range(1 + client % profiles)
    ]
    accounts = [
        {"account_id": n, "client_id": c, "currency": "BGN"}
        for n, c in enumerate(owners)
    ]
    result_df = client_segments(
        frame(spark, ACCOUNTS, accounts), frame(spark, LEDGER, [])
    )
    assignments = set(collect_sorted(result_df, "account_count", "segment"))
    assert len(assignments) == profiles
    assert {segment for _, segment in assignments} == set(range(min(profiles, 6)))


def area_under_curve(scores, is_positive):
    ranks = pd.Series(scores).rank().to_numpy()
    num_positives = is_positive.sum()
    return (ranks[is_positive].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~is_positive).sum()
    )


def test_inactivity_model_beats_both_baselines_on_held_out_month(spark, sample_bank):
    expected = connect_duckdb(sample_bank).sql("""
        SELECT from_account_id AS id,
               -epoch(max(transaction_date) FILTER (transaction_date < '2024-01-01')) AS idle,
               NOT bool_or(strftime(transaction_date, '%Y-%m') = '2024-01') AS inactive
        FROM bank_transactions GROUP BY id HAVING idle IS NOT NULL ORDER BY id
        """)
    ids, idle_scores, labels = map(np.array, zip(*expected.fetchall()))
    actual = collect_sorted(reports.predict_account_inactivity(spark, sample_bank))
    actual_ids, probabilities, actual_labels = map(np.array, zip(*actual))
    assert (actual_ids == ids).all() and (actual_labels == labels).all()
    assert area_under_curve(probabilities, labels) >= area_under_curve(
        idle_scores, labels
    )
    assert ((probabilities - labels) ** 2).mean() <= 0.9 * labels.var()

    history_df = read_table(spark, sample_bank, LEDGER).where(
        "year(transaction_date) < 2024"
    )
    without_holdout = collect_sorted(
        predict_account_inactivity(history_df, datetime(2024, 1, 1))
    )
    assert [row[:2] for row in without_holdout] == [row[:2] for row in actual]


def test_each_anomaly_type_increases_only_its_score_component(spark):
    noon = datetime(2024, 1, 1, 12)
    ledger = [
        {
            "transaction_id": 100 * payer + n,
            "from_account_id": payer,
            "to_account_id": 9,
            "amount": Decimal(base_amount + n),
            "currency_from": "BGN",
            "transaction_date": noon + timedelta(days=n),
        }
        for payer, base_amount in ((1, 100), (2, 50_000))
        for n in range(40)
    ]
    base_request = {
        "from_account_id": 1,
        "to_account_id": 9,
        "amount": Decimal(120),
        "ts": noon,
    }
    overrides = [
        {},
        {"amount": Decimal(50_000)},
        {"to_account_id": 8},
        {"ts": noon.replace(hour=3)},
        {"from_account_id": 2, "amount": Decimal(50_000)},
    ]
    requests = [
        {**base_request, **override, "seq": seq}
        for seq, override in enumerate(overrides)
    ]
    accounts = [{"account_id": payer, "currency": "BGN"} for payer in (1, 2)]
    tables = {
        LEDGER: ledger,
        TRANSFER_REQUESTS: requests,
        ACCOUNTS: accounts,
        RATES: [],
    }
    scored_df = unusual_transfer_scores(
        *(frame(spark, table, rows) for table, rows in tables.items())
    )
    baseline, large_amount, new_payee, off_hours, large_but_typical = records(
        scored_df.orderBy("seq")
    )

    assert baseline["score"] < 0.5 and large_but_typical["score"] < 0.5
    for row, component in (
        (large_amount, "amount_score"),
        (new_payee, "payee_score"),
        (off_hours, "hour_score"),
    ):
        assert row[component] > 2
        assert row["score"] - row[component] == pytest.approx(
            baseline["score"] - baseline[component]
        )


def test_injected_anomalies_score_higher_than_unmodified_requests(spark, sample_bank):
    # Inject synthetic anomalies into 10% of requests: a larger amount, to a new payee, at night.
    rng = random.Random(6)
    requests = {}
    anomalous_seqs = set()
    for request in read_rows(sample_bank, TRANSFER_REQUESTS):
        if request["seq"] not in requests and 0 < (request["amount"] or 0) < 10**9:
            requests[request["seq"]] = request
    for seq in rng.sample(sorted(requests), len(requests) // 10):
        night_ts = requests[seq]["ts"].replace(hour=3)
        requests[seq].update(
            amount=requests[seq]["amount"] * 30, to_account_id=-1, ts=night_ts
        )
        anomalous_seqs.add(seq)

    ledger_df, accounts_df, rates_df = read_tables(
        spark, sample_bank, LEDGER, ACCOUNTS, RATES
    )
    requests_df = frame(spark, TRANSFER_REQUESTS, requests.values())
    scored_df = unusual_transfer_scores(ledger_df, requests_df, accounts_df, rates_df)
    seqs, scores = zip(*collect_sorted(scored_df, "seq", "score"))
    assert area_under_curve(scores, np.isin(seqs, list(anomalous_seqs))) > 0.85


def test_every_request_gets_a_finite_score(spark, bank):
    scores = collect_sorted(
        settlement.unusual_transfer_scores(spark, bank), "seq", "score"
    )
    request_seqs = {request["seq"] for request in read_rows(bank, TRANSFER_REQUESTS)}
    assert [seq for seq, _ in scores] == sorted(request_seqs)
    assert all(0 <= score < float("inf") for _, score in scores)
