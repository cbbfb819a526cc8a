"""Graph analytics over the ledger. Account ids are not validated against the accounts table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerline import policy
from tellerline.graphs.components import connected_components
from tellerline.graphs.rank import page_rank
from tellerline.graphs.reach import earliest_arrivals
from tellerline.operators.ledger import ACCOUNT_ID_COLUMNS, deduplicate_transactions


def transfer_network_groups(ledger: DataFrame) -> DataFrame:
    """Return the connected components of accounts, treating transfers as undirected edges."""
    return connected_components(ledger.select(*ACCOUNT_ID_COLUMNS)).withColumnRenamed(
        "node", "account_id"
    )


def account_flow_rank(ledger: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compute PageRank over payments between different accounts, weighted by payment count."""
    payments = deduplicate_transactions(
        ledger.filter("amount > 0 AND from_account_id != to_account_id"),
        *ACCOUNT_ID_COLUMNS
    )
    scores = page_rank(
        payments.groupBy(*ACCOUNT_ID_COLUMNS).count(), tolerance=tolerance
    )
    return scores.withColumnRenamed("node", "account_id")


def trace_funds(
    ledger: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    status: str = policy.BLOCKED_STATUS,
) -> DataFrame:
    """Find each account's earliest transfer that could carry funds from clients with ``status``."""
    source_accounts = accounts.join(
        clients.filter(F.col("status") == status), "client_id", "left_semi"
    )
    payments = ledger.filter("amount > 0").select("transaction_id", *ACCOUNT_ID_COLUMNS)
    arrivals = earliest_arrivals(payments, source_accounts.select("account_id"))
    return arrivals.toDF("account_id", "transaction_id", "from_account_id")
