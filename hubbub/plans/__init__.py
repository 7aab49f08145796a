"""Named reports over a data folder, each a function of ``(spark, data_dir)`` with default settings.

A data folder stores each table as ``<name>.parquet`` and is read-only. Plans that load or merge data
write to copies in the scratch folder, so they act as a dry run of the job they call.

Each ``*_sql`` module reimplements the matching plan module in DuckDB SQL, and the tests compare their results.
"""
