"""Flow and packet sources: Parquet tables, CSV exports and broker topics."""
