"""End-to-end jobs.  Each public job takes ``(spark, tables_dir)`` where
``tables_dir`` holds the input tables as ``<name>.parquet``, plus keyword
parameters, and returns a DataFrame.

* ``ledger``             the strict ledger from the line feed and its parts
* ``categories``         keyword categories and the category table
* ``dashboard``          headline figures, series, periods and filters
* ``dashboard_refresh``  the whole dashboard for a period in one job
* ``lines``              the single-file app's search, filters and browse
* ``ingest``             uploaded statement files: admission to transactions
* ``search``             the vector index, question filters and search
* ``reports``            CSV and summary exports, reports, search history
* ``upsert``             incremental ledger and index maintenance
* ``sql``                shared pieces of the DuckDB statements the tests use
"""
