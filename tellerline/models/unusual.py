"""Anomaly scoring for pending transfers, based on the source account's payment history."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline import policy
from tellerline.functions.money import converted, coalesce_zero, identity_rate
from tellerline.operators.ledger import ACCOUNT_ID_COLUMNS, deduplicate_transactions
from tellerline.operators.rates import with_rate
from tellerline.scale.joins import lookup
from tellerline.scale.scratch import pin
from tellerline.sources.tables import TRANSFER_REQUESTS

# Weight of the bank-wide prior, as a pseudo-count of an account's own transfers.
_PRIOR_TRANSFERS = 3

# Width of each time-of-day bucket.
_HOURS_PER_BUCKET = 3

# Variance floor, so tiny deviations are not outliers for accounts that always pay the same amount.
_MIN_VARIANCE = 0.05


def unusual_transfer_scores(
    ledger: DataFrame, requests: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Score each request against its source account's past payments. Higher is more anomalous.

    ``score`` is the sum of three components, each a surprisal in nats:

    * ``amount_score``: deviation of the base currency amount from the account's log-normal fit.
    * ``payee_score``: how rarely the account pays this payee (or, if ``new_payee``, any new payee).
    * ``hour_score``: how rarely the account pays at this time of day, relative to its peak.

    Accounts with little ``history`` are smoothed towards the bank-wide prior. Requests without a
    positive amount are not payments and have a null amount score.
    """
    payments = ledger.filter("amount > 0").withColumnRenamed("transaction_date", "ts")
    payments = _with_transfer_features(
        deduplicate_transactions(
            payments, *ACCOUNT_ID_COLUMNS, "amount", "currency_from", "ts"
        ),
        rates,
    )
    baseline = pin(
        payments.select(*ACCOUNT_ID_COLUMNS, "size", "part"),
        mean=F.coalesce(F.avg("size"), F.lit(0.0)),
        variance=F.coalesce(F.var_pop("size"), F.lit(1.0)),
        parts=F.to_json(_hour_bucket_counts()),
    )
    payee_counts = baseline.frame.groupBy(*ACCOUNT_ID_COLUMNS).agg(
        F.count("*").alias("times_paid")
    )
    currencies = accounts.selectExpr(
        "account_id AS from_account_id", "currency AS currency_from"
    )
    payer_profiles = _build_payer_profiles(baseline.frame, payee_counts).join(
        currencies, "from_account_id", "full"
    )

    pending = requests.select(*TRANSFER_REQUESTS.columns).distinct()
    pending = lookup(
        lookup(pending, payer_profiles, "from_account_id"),
        payee_counts,
        ACCOUNT_ID_COLUMNS,
    )
    scored = _with_transfer_features(pending, rates).select(
        "seq",
        *ACCOUNT_ID_COLUMNS,
        converted("amount", "rate").alias("amount_bgn"),
        coalesce_zero("history").alias("history"),
        F.isnull("times_paid").alias("new_payee"),
        _amount_score(baseline["mean"], baseline["variance"]).alias("amount_score"),
        _payee_score().alias("payee_score"),
        _hour_score(json.loads(baseline["parts"])).alias("hour_score"),
    )
    total_score = (
        coalesce_zero("amount_score") + F.col("payee_score") + F.col("hour_score")
    )
    return scored.withColumn("score", total_score)


def _with_transfer_features(transfers: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``part`` (the time-of-day bucket) and ``size`` (the log of the base currency amount).

    A missing rate falls back to the identity rate, unless it is missing only because ``ts`` is null.
    """
    with_target_currency = transfers.withColumn(
        "currency_to", F.lit(policy.BASE_CURRENCY)
    )
    rate = F.coalesce("rate", F.when(F.isnotnull("ts"), identity_rate()))
    return with_rate(with_target_currency, rates, "ts", "rate").withColumns(
        {
            "size": F.ln(F.col("amount") * rate),
            "part": F.expr(f"int(hour(ts) div {_HOURS_PER_BUCKET})"),
        }
    )


def _hour_bucket_counts() -> Column:
    return F.array(
        *(
            F.count_if(F.col("part") == bucket)
            for bucket in range(24 // _HOURS_PER_BUCKET)
        )
    )


def _build_payer_profiles(payments: DataFrame, payee_counts: DataFrame) -> DataFrame:
    """Aggregate amount, payee and time-of-day statistics for each source account."""
    distinct_payee_counts = payee_counts.groupBy("from_account_id").agg(
        F.count("*").alias("payees")
    )
    return (
        payments.groupBy("from_account_id")
        .agg(
            F.count("*").alias("history"),
            F.count("size").alias("sized"),
            F.sum("size").alias("sizes"),
            F.sum(F.pow("size", 2)).alias("squares"),
            _hour_bucket_counts().alias("parts"),
        )
        .join(distinct_payee_counts, "from_account_id")
    )


def _amount_score(prior_mean: float, prior_variance: float) -> Column:
    weight = coalesce_zero("sized") + _PRIOR_TRANSFERS
    mean = (coalesce_zero("sizes") + _PRIOR_TRANSFERS * prior_mean) / weight
    mean_square = (
        coalesce_zero("squares") + _PRIOR_TRANSFERS * (prior_variance + prior_mean**2)
    ) / weight
    variance = F.greatest(mean_square - F.pow(mean, 2), F.lit(_MIN_VARIANCE))
    return F.pow(F.col("size") - mean, 2) / (2 * variance)


def _payee_score() -> Column:
    # Witten-Bell smoothing: estimate the probability of an unseen payee from the distinct payee count.
    new_payee_weight = coalesce_zero("payees") + 1
    return F.ln(
        (coalesce_zero("history") + new_payee_weight)
        / F.coalesce("times_paid", new_payee_weight)
    )


def _hour_score(prior_counts: list[int]) -> Column:
    prior_total = sum(prior_counts) + len(prior_counts)
    smoothed_counts = F.array(
        *(
            coalesce_zero(F.col("parts")[bucket])
            + _PRIOR_TRANSFERS * (count + 1) / prior_total
            for bucket, count in enumerate(prior_counts)
        )
    )
    return F.ln(F.array_max(smoothed_counts) / F.get(smoothed_counts, "part"))
