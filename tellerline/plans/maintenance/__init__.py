"""Jobs that insert, update and delete records in bulk."""
