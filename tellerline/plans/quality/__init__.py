"""Jobs that validate and load the raw exports."""
