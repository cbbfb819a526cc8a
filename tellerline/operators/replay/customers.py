"""Replay client, account, user, exchange rate and transfer requests.

Once the successful deletions are known, all other requests can be applied one kind at a time, so
the replay iterates on an estimate of the deletions until it converges. Each deletion row has
``kind``, ``id`` and ``DELETED_AT``, plus ``freed_number`` for accounts created by the same feed.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerline import codes
from tellerline.functions.money import coalesce_zero
from tellerline.functions.outcomes import Rule, accepted, with_outcome
from tellerline.operators import edits, maintenance, rates, transfers, users
from tellerline.operators.edits import FREED_AT, NO_SUCH_ROW, Applied
from tellerline.operators.keys import assign_keys
from tellerline.operators.lifetimes import (
    CREATED_AT,
    DELETED_AT,
    with_exists_flag,
    union_accepted_inserts,
)
from tellerline.operators.maintenance import build_request_batch
from tellerline.operators.replay import nights, payments
from tellerline.operators.replay.timeline import ReplayEffects, find_first_difference
from tellerline.scale.joins import lookup, union_all
from tellerline.scale.ordering import preceding_sum, previous_non_null, scan_by_key
from tellerline.scale.parallel import concurrently
from tellerline.scale.scratch import Pin, pin, temporary_pins
from tellerline.sources.schema import Table
from tellerline.sources.tables import (
    ACCOUNTS,
    ACCOUNTS_IN_USE,
    CHANGE_REQUESTS,
    CLIENTS,
    LEDGER,
    RATES,
    TRANSFER_REQUESTS,
    USER_REQUESTS,
    USERS,
)

_DELETE_KINDS = {ACCOUNTS: "delete_account", CLIENTS: "delete_client"}


@dataclass(frozen=True)
class _BalanceState:
    """Balance overwrite results, the resulting account versions, and the validated transfers."""

    updated: Applied
    corrected: Applied
    versions: DataFrame
    transfers: DataFrame


@dataclass(frozen=True)
class _ReplayState:
    """The result of one iteration. ``clients`` and ``accounts`` include new and deleted rows."""

    clients: DataFrame
    accounts: DataFrame
    opened: Applied
    online: nights.UserReplayState
    money: _BalanceState


class CustomerReplay:
    """Computes the effects of the requests in ``feeds`` on ``stored_tables``.

    If ``schedule`` is not empty, the nightly jobs are interleaved with the requests.
    """

    def __init__(
        self,
        stored_tables: Mapping[Table, DataFrame],
        high_water_marks: Mapping[Table, int],
        feeds: Mapping[Table, DataFrame],
        schedule: nights.Schedule,
    ):
        self._stored = stored_tables
        self._marks = high_water_marks
        self._feeds = feeds
        self._schedule = schedule
        self._changes = feeds[CHANGE_REQUESTS]
        self._side_by_side = partial(concurrently, self._changes.sparkSession)
        self._quoted = rates.upsert_exchange_rates(stored_tables[RATES], self._changes)
        delete_requests = build_request_batch(self._changes, "delete_account").requests
        accounts_in_use = stored_tables[ACCOUNTS_IN_USE]
        self._registered, self._possible_closings = self._side_by_side(
            [
                lambda: maintenance.add_clients(
                    stored_tables[CLIENTS], self._changes, high_water_marks[CLIENTS]
                ),
                lambda: pin(
                    lookup(delete_requests, accounts_in_use, "account_id", "left_anti")
                ).frame,
            ]
        )
        self._all_clients = pin(
            union_accepted_inserts(stored_tables[CLIENTS], self._registered.outcomes)
        ).frame

    def replay(self, effects: ReplayEffects) -> None:
        """Determine which deletions succeed, then record the replay results in ``effects``."""
        no_deletions = self._changes.selectExpr(
            "kind",
            "seq AS id",
            f"seq AS {DELETED_AT}",
            "account_number AS freed_number",
        ).limit(0)
        with temporary_pins() as retain:
            # Ignoring new transfers and users gives a cheap, nearly correct initial estimate.
            clients, _, accounts = self._open_accounts(no_deletions)
            no_transfers = self._feeds[TRANSFER_REQUESTS].limit(0)
            estimate = retain(
                pin(
                    self._deletions(
                        clients, accounts, self._stored[USERS], no_transfers
                    )
                )
            )

        settled = payments.SettledTransfers()
        archivals = None
        while True:
            with temporary_pins() as retain:
                state, next_estimate = self._follow(estimate.frame, settled, archivals)
                previous_estimate, estimate = estimate, retain(pin(next_estimate))
                first_diff_seq = find_first_difference(
                    previous_estimate.frame, estimate.frame
                )
                if first_diff_seq is None:
                    retain.everything()
                    break
                # The iteration is correct up to the first mismatch, so earlier transfers are final.
                finalized = state.money.transfers.filter(
                    F.col("seq").between(settled.until, first_diff_seq - 1)
                )
                settled = payments.SettledTransfers(
                    (*settled.parts, retain(pin(finalized))), first_diff_seq
                )
                archivals = state.online.archivals and retain(state.online.archivals)
            previous_estimate.release()
        self._record(state, effects)

    def _follow(
        self,
        deletions: DataFrame,
        settled: payments.SettledTransfers,
        archivals: Pin | None,
    ) -> tuple[_ReplayState, DataFrame]:
        clients, account_inserts, accounts = self._open_accounts(deletions)
        sign_up_args = (
            self._stored[USERS],
            clients,
            self._feeds[USER_REQUESTS],
            self._marks[USERS],
        )
        user_state, balance_state = self._side_by_side(
            [
                lambda: nights.replay_sign_ups_and_archivals(
                    *sign_up_args, self._schedule, archivals
                ),
                lambda: self._move_money(accounts, settled),
            ]
        )
        next_estimate = self._deletions(
            clients,
            accounts,
            user_state.users,
            balance_state.transfers.filter(accepted()),
        )
        return (
            _ReplayState(clients, accounts, account_inserts, user_state, balance_state),
            next_estimate,
        )

    def _open_accounts(
        self, deletions: DataFrame
    ) -> tuple[DataFrame, Applied, DataFrame]:
        clients = _with_deletions(self._all_clients, CLIENTS, deletions)
        stored_accounts = self._stored[ACCOUNTS]
        insert_batch = build_request_batch(self._changes, "add_account")
        insert_batch = insert_batch._replace(
            requests=_with_freed_at(insert_batch.requests, deletions)
        )
        existing_accounts = _with_deletions(stored_accounts, ACCOUNTS, deletions)
        inserts = edits.append_rows(
            existing_accounts,
            ACCOUNTS,
            insert_batch,
            self._marks[ACCOUNTS],
            {CLIENTS: clients},
        )
        accounts = _with_deletions(
            union_accepted_inserts(stored_accounts, inserts.outcomes),
            ACCOUNTS,
            deletions,
        )
        return clients, inserts, pin(accounts).frame

    def _move_money(
        self, accounts: DataFrame, settled: payments.SettledTransfers
    ) -> _BalanceState:
        updated, corrected = self._side_by_side(
            [
                lambda: maintenance.update_accounts(accounts, self._changes),
                lambda: maintenance.set_balances(accounts, self._changes),
            ]
        )
        overwrites = updated.outcomes.unionByName(
            corrected.outcomes, allowMissingColumns=True
        )
        versions = payments.build_account_versions(
            accounts, overwrites.filter("applied")
        )
        quotes = self._quoted.outcomes.filter(accepted())
        transfer_outcomes = payments.settle_with_account_changes(
            self._feeds[TRANSFER_REQUESTS],
            accounts,
            versions,
            self._stored[RATES],
            quotes,
            settled,
        )
        return _BalanceState(updated, corrected, versions, transfer_outcomes)

    def _deletions(
        self,
        clients: DataFrame,
        accounts: DataFrame,
        all_users: DataFrame,
        posted_transfers: DataFrame,
    ) -> DataFrame:
        accounts = accounts.drop(DELETED_AT)
        deleted_accounts = pin(
            _resolve_account_deletions(
                self._possible_closings, accounts, posted_transfers
            )
        ).frame
        requests = build_request_batch(self._changes, "delete_client").requests
        deleted_clients = _resolve_client_deletions(
            requests, clients.drop(DELETED_AT), accounts, all_users, deleted_accounts
        )
        freed_number_expr = (
            f"IF({CREATED_AT} IS NULL, NULL, account_number) AS freed_number"
        )
        return union_all(
            [
                deleted_accounts.selectExpr(
                    "'delete_account' AS kind",
                    "account_id AS id",
                    DELETED_AT,
                    freed_number_expr,
                ),
                deleted_clients.selectExpr(
                    "'delete_client' AS kind", "client_id AS id", DELETED_AT
                ),
            ],
            fill_missing=True,
        )

    def _record(self, state: _ReplayState, effects: ReplayEffects) -> None:
        balance_state = state.money
        user_requests = self._feeds[USER_REQUESTS]
        client_updates, keyed_transfers, activity = self._side_by_side(
            [
                lambda: maintenance.update_clients(state.clients, self._changes),
                lambda: assign_keys(
                    balance_state.transfers,
                    LEDGER.key,
                    self._marks[LEDGER],
                    where=accepted(),
                ),
                lambda: state.online.activity
                or users.judge_activity(state.online.users, user_requests),
            ]
        )
        user_inserts = state.online.signed_up
        user_updates = users.apply_activity(user_inserts, activity, user_requests)
        balances = payments.compute_closing_balances(
            balance_state.versions, balance_state.transfers
        )
        final_accounts = balance_state.updated.table.drop("balance").join(
            balances, "account_id"
        )

        effects.tables[RATES] = self._quoted.table
        effects.tables[USERS] = user_updates.table
        effects.tables[CLIENTS] = _exclude_deleted_rows(
            client_updates.table, CLIENTS, state.clients
        )
        effects.tables[ACCOUNTS] = transfers.cast_balance_to_storage_type(
            _exclude_deleted_rows(final_accounts, ACCOUNTS, state.accounts)
        )
        effects.appended[LEDGER] = transfers.build_ledger_rows(keyed_transfers.rows)
        effects.high_water[LEDGER] = keyed_transfers.high_water
        effects.record(keyed_transfers.rows, LEDGER.key)
        inserts = {
            CLIENTS: self._registered,
            ACCOUNTS: state.opened,
            USERS: user_inserts,
        }
        for table, result in inserts.items():
            effects.high_water[table] = result.high_water
            effects.record(result.outcomes, table.key)
        for result in (
            self._quoted,
            client_updates,
            balance_state.updated,
            balance_state.corrected,
        ):
            effects.record(result.outcomes)
        effects.record(user_updates.outcomes.filter("kind != 'create_user'"))
        effects.record(_get_delete_outcomes(self._changes, ACCOUNTS, state.accounts))
        effects.record(_get_delete_outcomes(self._changes, CLIENTS, state.clients))
        if self._schedule:
            nights.record_housekeeping(activity, self._schedule, self._marks, effects)
            balance_changes = payments.compute_balance_changes(
                state.accounts, balance_state.versions, balance_state.transfers
            )
            rate_sources = (
                self._stored[RATES],
                self._quoted.outcomes.filter(accepted()),
            )
            nights.record_promotions(
                state.clients, balance_changes, *rate_sources, self._schedule, effects
            )


def _with_deletions(df: DataFrame, table: Table, deletions: DataFrame) -> DataFrame:
    table_deletions = deletions.filter(F.col("kind") == _DELETE_KINDS[table])
    return df.join(
        table_deletions.selectExpr(f"id AS {table.key}", DELETED_AT), table.key, "left"
    )


def _with_freed_at(insert_requests: DataFrame, deletions: DataFrame) -> DataFrame:
    released_numbers = deletions.filter(F.isnotnull("freed_number")).selectExpr(
        "freed_number AS account_number",
        f"{DELETED_AT} AS seq",
        f"{DELETED_AT} AS release",
    )
    if released_numbers.isEmpty():
        return insert_requests
    events = insert_requests.unionByName(released_numbers, allowMissingColumns=True)
    forward_filled = scan_by_key(
        events, ["account_number"], ["seq"], **{FREED_AT: previous_non_null("release")}
    )
    return forward_filled.filter("release IS NULL").drop("release")


def _resolve_account_deletions(
    requests: DataFrame, accounts: DataFrame, posted_transfers: DataFrame
) -> DataFrame:
    """Find each account's first delete request while it exists, unless a transfer used it earlier."""
    matched_requests = with_exists_flag(
        requests, "account_id", accounts, "account_id", "found"
    ).filter("found")
    first_requests = matched_requests.groupBy("account_id").agg(
        F.min("seq").alias(DELETED_AT)
    )
    account_refs = posted_transfers.selectExpr(
        "seq", "explode(array(from_account_id, to_account_id)) AS account_id"
    )
    first_use = account_refs.groupBy("account_id").agg(F.min("seq").alias("first_use"))
    unused = first_requests.join(first_use, "account_id", "left").filter(
        f"first_use IS NULL OR first_use > {DELETED_AT}"
    )
    return unused.join(accounts, "account_id")


def _resolve_client_deletions(
    requests: DataFrame,
    clients: DataFrame,
    accounts: DataFrame,
    all_users: DataFrame,
    deleted_accounts: DataFrame,
) -> DataFrame:
    """Find the first delete request at which each client exists and has no accounts or users."""
    matched_requests = with_exists_flag(
        requests, "client_id", clients, "client_id", "found"
    ).filter("found")
    child_rows = accounts.unionByName(all_users, allowMissingColumns=True)
    deleted_children = deleted_accounts.unionByName(
        all_users, allowMissingColumns=True
    ).filter(F.isnotnull(DELETED_AT))
    events = union_all(
        [
            child_rows.select(
                "client_id",
                coalesce_zero(CREATED_AT).alias("seq"),
                F.lit(1).alias("change"),
            ),
            deleted_children.selectExpr(
                "client_id", f"{DELETED_AT} AS seq", "-1 AS change"
            ),
            matched_requests.selectExpr("client_id", "seq", "0 AS change"),
        ]
    )
    events = pin(
        events.groupBy("client_id", "seq").agg(F.sum("change").alias("change"))
    )
    reference_counts = scan_by_key(
        events.frame, ["client_id"], ["seq"], events.rows, ties=preceding_sum("change")
    )
    eligible_requests = reference_counts.filter("change = 0 AND ties = 0")
    return eligible_requests.groupBy("client_id").agg(F.min("seq").alias(DELETED_AT))


def _exclude_deleted_rows(
    df: DataFrame, table: Table, lifetimes: DataFrame
) -> DataFrame:
    return df.join(
        lifetimes.filter(F.isnotnull(DELETED_AT)).select(table.key),
        table.key,
        "left_anti",
    )


def _get_delete_outcomes(
    changes: DataFrame, table: Table, lifetimes: DataFrame
) -> DataFrame:
    delete_batch = build_request_batch(changes, _DELETE_KINDS[table])
    lifetimes = lifetimes.withColumn("end", F.col(DELETED_AT))
    requests = with_exists_flag(
        delete_batch.requests, table.key, lifetimes, table.key, "found", ["end"]
    )
    return with_outcome(
        requests,
        Rule(~F.col("found"), codes.OK, NO_SUCH_ROW),
        Rule(
            ~F.col("seq").eqNullSafe(F.col("end")),
            delete_batch.code,
            f"{table.key} is still in use",
        ),
    )
