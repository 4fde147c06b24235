"""Named queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write to a
new workspace in the shared checkpoint directory and return the stored output. Where a query can be
expressed in plain SQL, the corresponding ``*_sql`` module provides a DuckDB reference query that the
tests compare against.
"""

from datetime import date

# Cutoff date that these queries use for open-ended employment.
AS_OF = date(2024, 12, 31)
