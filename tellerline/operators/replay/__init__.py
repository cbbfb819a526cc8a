"""Replay of all three feeds in one global order, where each request sees all earlier writes.

Most request kinds can be evaluated in bulk, one kind at a time. A few have cyclic dependencies:
a transfer blocks closing an account, closing an account allows its client to be deleted, and a
deleted client cannot open the account that a later transfer needs. These are resolved by
fixed-point iteration. A request depends only on earlier ones, so each iteration extends the prefix
of correct outcomes, and the only fixed point is the result of serial execution. Transfers in the
converged prefix are not settled again.
"""
