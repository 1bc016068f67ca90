"""Batch jobs.

`stages` runs the pipeline stages between persisted tables. In the other modules, every public function is a job that
takes a SparkSession and a data directory and returns a DataFrame. Jobs that write tables also accept table names,
defaulting to a new location in the shared checkpoint directory.

Unless a job documents otherwise, texts are matched exactly and the latest call or change takes precedence.
The `sql` directory holds independent DuckDB SQL implementations of many jobs, which the tests use as a reference.
"""
