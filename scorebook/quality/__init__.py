"""Data quality checks that validate exports and tables and quarantine invalid rows."""
