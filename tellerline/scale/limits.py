"""Row limits for tasks and broadcasts. They affect query plans, never results."""

import math

from pyspark.sql import SparkSession

TASK_ROWS_SETTING = "spark.tellerline.taskRows"
BROADCAST_ROWS_SETTING = "spark.tellerline.broadcastRows"

# Below the minimum, splitting costs more than it saves; above the maximum, a task may spill.
_MIN_TASK_ROWS = 50_000
_MAX_TASK_ROWS = 1_000_000
_DEFAULT_BROADCAST_ROWS = 1_000_000

# Blocks are hash-partitioned, so each partition needs several to balance the load.
_BLOCKS_PER_PARTITION = 8


def get_rows_per_task(spark: SparkSession, total_rows: int) -> int:
    """Return the target number of rows for one task to process sequentially."""
    if configured := spark.conf.get(TASK_ROWS_SETTING, None):
        return int(configured)
    num_blocks = _BLOCKS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return min(max(total_rows // num_blocks, _MIN_TASK_ROWS), _MAX_TASK_ROWS)


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows per task, for work that cannot be parallelized."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_MAX_TASK_ROWS)))


def get_partition_count(spark: SparkSession, total_rows: int) -> int:
    """Return the shuffle partition count, increased if needed to meet the per-task row limit."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, math.ceil(total_rows / get_max_rows_per_task(spark)))


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows to broadcast, assuming narrow rows."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS)))
