"""Reference SQL for the only query in :mod:`sheetmill.plans.ingest` that needs no unzipping."""

from sheetmill.plans.shared_sql import FOLDER

FILE_INVENTORY = rf"""
SELECT
    filepath,
    {FOLDER} AS folder,
    split_part(filepath, '/', -1) AS base_name,
    if('.' IN ltrim(base_name, '.'), regexp_replace(base_name, '\.[^.]*$', ''), base_name) AS stem,
    octet_length(file_bytes) AS size_bytes,
    ends_with(base_name, '.xlsx') AS by_suffix,
    contains(base_name[2:], 'xlsx') AS by_pattern,
    min(filepath) OVER (PARTITION BY file_bytes) AS first_copy
FROM workbook_files
"""
