"""Writers for outputs Spark does not support: workbooks, zip archives and ragged Parquet files."""
