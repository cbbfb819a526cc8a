"""Hourly client status reviews, triggered by the event time of the change feed."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.functions.dates import TIMESTAMP, start_of_day
from tellerline.functions.money import TOTAL
from tellerline.functions.outcomes import accepted
from tellerline.operators import reviews
from tellerline.operators.edits import update_from_latest
from tellerline.policy import DEFAULT_RUN_TIME
from tellerline.scale.joins import union_all
from tellerline.scale.scratch import pin
from tellerline.sources.books import Books, Step
from tellerline.sources.parquet import create_empty_table
from tellerline.sources.schema import Field, Table
from tellerline.sources.tables import (
    ACCOUNTS,
    CHANGE_OUTCOMES,
    CHANGE_REQUESTS,
    CLIENTS,
    RATES,
)
from tellerline.streaming.accounts import edit_accounts, update_accounts_in_use
from tellerline.streaming.rates import merge_quotes
from tellerline.streaming.runner import run_stream

VIP_TRANSITIONS = Table(
    "vip_transitions",
    (
        Field("review_time", TIMESTAMP),
        Field("client_id", "bigint"),
        Field("old_status", "string"),
        Field("status", "string"),
        Field("total_bgn", TOTAL),
    ),
    key_length=2,
    starts_empty=True,
)

_NEXT_REVIEW_KEY = "seconds until the next review"
_SECOND = timedelta(seconds=1)


def stream_vip_transitions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    first_review: datetime = start_of_day(DEFAULT_RUN_TIME - timedelta(days=14)),
    run_time: datetime = DEFAULT_RUN_TIME,
    feeds_end: bool = True,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Apply account changes and quotes, review statuses hourly, and return all transitions.

    A request's event time is the running maximum of the feed's timestamps. A review uses requests
    with earlier event times and the quotes effective at the review time, so it is due once the feed
    reaches that time. Reviews run up to ``run_time``. With ``feeds_end``, those that the feed has
    not reached run after all files are read, unless the stream was polling.
    """
    store = Books(spark, source, target)
    name = "stream_vip_transitions"

    def get_due_reviews(as_of: datetime | None) -> reviews.ReviewSchedule | None:
        start = max(
            first_review,
            datetime.min + store.mark(_NEXT_REVIEW_KEY, default=0) * _SECOND,
        )
        if as_of is None or min(as_of, run_time) < start:
            return None
        return reviews.ReviewSchedule(
            start, (min(as_of, run_time) - start) // reviews.REVIEW_INTERVAL + 1
        )

    def process_batch(step: Step, batch: DataFrame) -> None:
        requests = store.unanswered(CHANGE_REQUESTS, batch)
        edits = edit_accounts(step, requests).outcomes
        quotes = merge_quotes(step, requests).outcomes
        outcomes = (df.select(*CHANGE_OUTCOMES.columns) for df in (edits, quotes))
        step.append(CHANGE_OUTCOMES, union_all(outcomes))
        if schedule := get_due_reviews(batch.agg(F.max("ts")).first()[0]):
            _run_reviews(step, schedule, batch, edits, quotes.filter(accepted()))

    update_accounts_in_use(store)
    changes = store.stream(CHANGE_REQUESTS, files_per_batch)
    changes = changes.select("seq", "ts", "kind", *ACCOUNTS.columns, *RATES.columns)
    run_stream(store, name, changes, process_batch, poll_seconds)
    if (
        feeds_end
        and poll_seconds is None
        and (remaining_reviews := get_due_reviews(run_time))
    ):
        requests = create_empty_table(spark, CHANGE_REQUESTS)
        edits = create_empty_table(spark, CHANGE_OUTCOMES).withColumn(
            "account_id", F.col("seq")
        )
        quotes = create_empty_table(spark, RATES).withColumn("seq", F.lit(0))
        store.run(
            name,
            lambda step: _run_reviews(step, remaining_reviews, requests, edits, quotes),
        )
    return store.read(VIP_TRANSITIONS)


def _run_reviews(
    step: Step,
    schedule: reviews.ReviewSchedule,
    requests: DataFrame,
    edits: DataFrame,
    quotes: DataFrame,
) -> None:
    """Run the due reviews over a batch's account ``edits`` and ``quotes`` and stage the results."""
    clients, accounts, rates = step.books.read_all(CLIENTS, ACCOUNTS, RATES)
    review_index = schedule.first_to_see(requests)
    deltas = reviews.compute_holding_deltas(accounts, requests, edits, review_index)
    effective_index = schedule.number_before(F.col("effective_date"))
    rate_series = reviews.build_rate_series(
        rates, quotes, F.greatest(review_index, effective_index), schedule.count
    )
    transitions = pin(
        reviews.vip_transitions(clients, deltas, rate_series, schedule)
    ).frame
    updates = transitions.withColumnRenamed("review_time", "seq")
    step.patch(
        CLIENTS,
        update_from_latest(clients, updates, CLIENTS.key, ["status"]).filter("edited"),
    )
    step.append(VIP_TRANSITIONS, transitions)
    step.mark(
        _NEXT_REVIEW_KEY,
        (schedule.first + schedule.count * reviews.REVIEW_INTERVAL - datetime.min)
        // _SECOND,
    )
