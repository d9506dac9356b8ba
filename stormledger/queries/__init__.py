"""Predefined queries that take a SparkSession and an input directory and return a DataFrame.

Each query runs a job end to end from the raw tables, writing any outputs to a new workspace under
the checkpoint directory. To retain the outputs, run the jobs in `plans` and `streaming` with your
own workspace. The `*_sql` modules define equivalent DuckDB SQL queries, and the tests compare
the results of both implementations.
"""
