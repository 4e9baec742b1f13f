"""Jobs: each takes a Spark session and the folder holding the raw tables.

Every job reads whole tables (``<folder>/<table>.parquet``) and returns a
DataFrame; jobs that also save tables or files put them in a new folder
inside the session's shared checkpoint folder.
"""
