"""Spark jobs for the passenger data.

Every job is a function that takes a SparkSession and a data directory and returns a DataFrame.
Jobs that also write tables, models or reports accept an `output_dir`, which defaults to a new
directory under `spark.checkpoint.dir`. If a job can be expressed in plain SQL, `<job>.sql` next
to its module holds the equivalent DuckDB query, and the tests compare the two results.
"""
