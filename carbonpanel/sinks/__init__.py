"""Writers for year-partitioned Parquet, CSV files, catalog tables and tables that support upserts."""
