"""Batch jobs. Each takes a SparkSession and a study folder and returns its result as a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new folder under
``spark.checkpoint.dir``. Each ``*_sql`` module defines equivalent DuckDB SQL for the corresponding jobs.
"""
