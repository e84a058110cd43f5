"""Whole jobs: read inputs, run operators, write results.

Functions named after a job and taking ``(spark, tables_dir)`` run that job over
the Parquet tables of a data folder and return the result DataFrame; the
``*_job`` functions take file paths and options, as a scheduled job would.
"""
