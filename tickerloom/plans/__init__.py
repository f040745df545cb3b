"""Batch jobs.

Each job takes a Spark session and the input folder, and returns a DataFrame. Jobs with an ``output_dir`` write their
tables there, overwriting those of an earlier run, and return the written data. The others are lazy. The ``sql`` folder
holds DuckDB reference queries for most jobs, and the tests compare the two results.
"""
