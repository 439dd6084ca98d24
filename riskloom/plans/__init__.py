"""Predefined Spark jobs.

Each job takes a SparkSession and the source table directory, and returns a DataFrame. Jobs that
write output also take an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. For jobs expressible in plain SQL, `sql/` has the equivalent DuckDB query.
"""
