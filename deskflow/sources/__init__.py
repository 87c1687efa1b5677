"""Reading source tables and payloads, and writing results."""
