"""Streaming aggregation of hourly transfer volume from the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.functions.dates import TIMESTAMP, hour_start
from tellerline.functions.money import MONEY, TOTAL
from tellerline.operators.rates import CURRENCY_PAIR_COLUMNS
from tellerline.sources.books import Books, Step
from tellerline.sources.schema import Field, Table
from tellerline.sources.tables import LEDGER
from tellerline.streaming.runner import deduplicate_stream, run_stream

HOURLY_VOLUME = Table(
    "hourly_transfer_volume",
    (
        Field("hour_start", TIMESTAMP),
        Field("currency_from", "string"),
        Field("currency_to", "string"),
        Field("transfers", "bigint"),
        Field("total_amount", TOTAL),
        Field("max_amount", MONEY),
    ),
    key_length=3,
    starts_empty=True,
)


def stream_transfer_volume(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Aggregate transfer counts and amounts by hour and currency pair, and return all hours.

    Late rows always count toward their event-time hour, so there is no watermark.
    """
    store = Books(spark, source, target)
    transfers = (
        store.stream(LEDGER, files_per_batch)
        .filter(F.isnotnull("transaction_date"))
        .withColumn("hour_start", hour_start("transaction_date"))
        .select("transaction_id", "hour_start", *CURRENCY_PAIR_COLUMNS, "amount")
    )
    totals = (
        deduplicate_stream(transfers, "transaction_id")
        .groupBy(*HOURLY_VOLUME.key_columns)
        .agg(
            F.count("*").alias("transfers"),
            F.sum("amount").cast(TOTAL).alias("total_amount"),
            F.max("amount").alias("max_amount"),
        )
    )

    def process_batch(step: Step, updated_totals: DataFrame) -> None:
        step.patch(HOURLY_VOLUME, updated_totals)

    run_stream(
        store,
        "stream_transfer_volume",
        totals,
        process_batch,
        poll_seconds,
        output_mode="update",
    )
    return store.read(HOURLY_VOLUME)
