"""Query plans over the landed tables.

Each public function taking ``(spark, data_dir)`` reads the tables under
``data_dir`` and returns the query's DataFrame. The building blocks taking
DataFrames are shared with the streaming jobs.
"""
