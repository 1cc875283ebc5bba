"""Jobs: each reads the raw tables from a folder and runs one analysis end to end.

Every job takes ``(spark, base_dir)`` and returns a DataFrame; jobs that keep
tables write them below the cluster's shared folder (``spark.checkpoint.dir``).
"""
