"""Prebuilt jobs that run on a folder of Parquet tables.

Each job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write tables
also take ``output_dir``, which defaults to a scratch folder that lasts until the application ends.

Each ``<QUERY>_SQL`` constant is an equivalent single-node reference query in DuckDB SQL. The tests
compare each job's output against it.
"""
