"""Jobs: read the raw tables from a source folder, run operators, publish results.

Every job takes ``(spark, source_dir)`` where ``source_dir`` holds one
``<table>.parquet`` per raw source table, and returns a DataFrame. Jobs that
publish a table write it under the session's table root (``tillroll.table.root``,
else the warehouse folder) and return the table as read back.
"""
