"""Jobs: each public function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is the folder holding the landed tables (``usage_records``,
``usage_exports``, ``app_sessions``). Layer tables are written below the
shared storage root named by ``spark.checkpoint.dir``.
"""
