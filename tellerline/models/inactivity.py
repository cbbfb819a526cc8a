"""Predict which accounts will have no outgoing transfers in a given month."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline.functions.dates import timestamp_literal, month_start
from tellerline.models.fitting import fit_until_converged
from tellerline.operators.ledger import deduplicate_transactions
from tellerline.scale.scratch import pin

_WINDOW_DAYS = (30, 90, 180)


def predict_account_inactivity(ledger: DataFrame, month: datetime) -> DataFrame:
    """Predict the ``probability`` of inactivity in ``month`` for accounts that sent before it.

    Trains a logistic regression on the previous month, with features as of that month's start.
    Transfers during ``month`` affect only ``inactive``, the ground-truth label for evaluation.
    """
    previous_start, start, end = (
        month_start(month, months_back) for months_back in (1, 0, -1)
    )
    transactions = ledger.filter(F.col("transaction_date") < timestamp_literal(end))
    account_features = (
        deduplicate_transactions(transactions, "from_account_id", "transaction_date")
        .groupBy(F.col("from_account_id").alias("account_id"))
        .agg(
            _build_features(previous_start).alias("past_features"),
            _is_inactive(previous_start, start).alias("was_inactive"),
            _build_features(start).alias("features"),
            _is_inactive(start, end).alias("inactive"),
        )
        .filter(F.isnotnull("features"))
    )
    is_training_row = F.isnotnull("past_features")
    accounts = pin(
        account_features,
        examples=F.count_if(is_training_row),
        silent=F.count_if(is_training_row & F.col("was_inactive")),
    )
    if accounts["silent"] in (0, accounts["examples"]):
        # The training data has at most one class, so fall back to the smoothed inactivity rate.
        base_rate = (accounts["silent"] + 1) / (accounts["examples"] + 2)
        return accounts.frame.select(
            "account_id", F.lit(base_rate).alias("probability"), "inactive"
        )

    training_data = accounts.frame.filter(is_training_row).select(
        array_to_vector(F.col("past_features")).alias("features"),
        F.col("was_inactive").cast("double").alias("label"),
    )
    model = fit_until_converged(
        LogisticRegression(regParam=1e-3, tol=1e-5), training_data
    )
    terms = (
        F.col("features")[i] * float(w)
        for i, w in enumerate(model.coefficients.toArray())
    )
    log_odds = sum(terms, F.lit(model.intercept))
    # Round off floating-point noise caused by the summation order across tasks.
    probability = F.round(1 / (1 + F.exp(-log_odds)), 6)
    return accounts.frame.select(
        "account_id", probability.alias("probability"), "inactive"
    )


def _in_period(start: datetime, end: datetime) -> Column:
    date = F.col("transaction_date")
    return (date >= timestamp_literal(start)) & (date < timestamp_literal(end))


def _is_inactive(start: datetime, end: datetime) -> Column:
    return F.count_if(_in_period(start, end)) == 0


def _build_features(cutoff: datetime) -> Column:
    """Build recency, tenure and frequency features as of ``cutoff``; null if no prior transfers."""
    prior_date = F.when(
        F.col("transaction_date") < timestamp_literal(cutoff), F.col("transaction_date")
    )
    idle_days, age_days = (
        (timestamp_literal(cutoff) - date).cast("bigint") / 86_400
        for date in (F.max(prior_date), F.min(prior_date))
    )
    recent_counts = [
        F.count_if(_in_period(cutoff - timedelta(days), cutoff))
        for days in _WINDOW_DAYS
    ]
    # Expected number of transfers since the last one, at the account's historical rate.
    expected_transfers = idle_days * F.count(prior_date) / (age_days + 30)
    features = (
        idle_days,
        age_days,
        expected_transfers,
        F.count(prior_date),
        *recent_counts,
    )
    return F.when(F.count(prior_date) > 0, F.array(*map(F.log1p, features)))
