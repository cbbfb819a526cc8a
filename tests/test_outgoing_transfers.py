"""Fetching outgoing transfers takes more tasks, not larger ones, as the ledger grows."""

from pyspark.sql import functions as F

from tellerline.operators.ledger import outgoing_transfers
from tellerline.scale.limits import TASK_ROWS_SETTING
from tellerline.session import overridden
from tellerline.sources.tables import LEDGER
from tests.building import frame
from tests.comparing import assert_same_rows, collect_sorted


def test_partitions_stay_small_with_skewed_sender_and_duplicates(spark):
    rows = [
        {
            **dict.fromkeys(LEDGER.columns),
            "transaction_id": n,
            "from_account_id": n % 2 * n,
        }
        for n in range(6_000)
    ]
    ledger = frame(spark, LEDGER, [*rows, *rows[:50], {"transaction_id": -1}])
    account_ids = spark.createDataFrame(
        [(n,) for n in (None, 0, *range(5_000))], "id int"
    )
    with overridden(spark, {TASK_ROWS_SETTING: "200"}):
        outgoing = outgoing_transfers(ledger, account_ids)
        assert_same_rows(
            outgoing, [row for row in rows if row["from_account_id"] < 5_000]
        )
        partition_sizes = (
            outgoing.withColumn("task", F.spark_partition_id()).groupBy("task").count()
        )
        assert max(collect_sorted(partition_sizes, "count"))[0] < 300
