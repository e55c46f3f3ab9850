"""Writers for Parquet folders, catalog tables and tables that are updated in place."""
