"""Plans: the SQL models, the daily jobs, and runnable jobs over a folder of tables.

Each ``run_*``-style function in these modules takes a session and the folder
holding the catalogue tables (``<folder>/<table>.parquet``) and returns a
DataFrame.
"""
