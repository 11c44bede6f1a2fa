"""Data quality checks for the flow history, raw exports and packet topics."""
