"""Exchange rate jobs."""
