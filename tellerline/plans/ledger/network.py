"""Graph analysis of the transfers between accounts in the ledger."""

from pyspark.sql import DataFrame, SparkSession

from tellerline import policy
from tellerline.operators import network
from tellerline.sources.books import read_table, read_tables
from tellerline.sources.tables import ACCOUNTS, CLIENTS, LEDGER


def transfer_network_groups(spark: SparkSession, source: str) -> DataFrame:
    """Find the connected components of the transfer graph.

    A small component is an isolated group of accounts that only pay each other.
    """
    return network.transfer_network_groups(read_table(spark, source, LEDGER))


def account_flow_rank(
    spark: SparkSession, source: str, *, tolerance: float = 0.01
) -> DataFrame:
    """Compute each account's PageRank in the transfer graph, normalized to a mean of 1."""
    return network.account_flow_rank(read_table(spark, source, LEDGER), tolerance)


def trace_funds(
    spark: SparkSession, source: str, *, status: str = policy.BLOCKED_STATUS
) -> DataFrame:
    """Find accounts that blocked clients' funds could have reached, and the first transfer to each."""
    return network.trace_funds(
        *read_tables(spark, source, LEDGER, ACCOUNTS, CLIENTS), status
    )
