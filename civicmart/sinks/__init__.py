"""Writers: the Parquet table store."""
