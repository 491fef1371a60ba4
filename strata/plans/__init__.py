"""Named jobs over the platform's tables.

Each public function taking ``(spark, tables_dir)`` reads the raw tables
found in ``tables_dir`` (one Parquet dataset per table), runs one job end to
end, writing its tables under a new folder in the session's checkpoint folder
where the job writes, and returns the job's result as a DataFrame.
"""
