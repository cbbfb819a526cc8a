"""Jobs that validate and post transfer requests."""
