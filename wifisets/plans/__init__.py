"""End-to-end jobs.

Each ``*_query(spark, tables_dir)`` function runs one job over a folder of
audit tables (``wifi_audit``, ``wifi_audit_raw``, ``client_sets``,
``ap_watchlist``) and returns its result as a DataFrame. Jobs that write a
collection write it under the shared checkpoint folder and return what they
read back, so the write is part of what the result shows.
"""
