"""Jobs that read the ledger of posted transfers."""
