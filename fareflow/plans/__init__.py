"""Composed jobs: staging, marts, reports, audits, ingest and the daily run.

Each job has a DataFrame form (tables in, DataFrame out) and a ``*_job(spark, data_dir)``
form that reads the project's tables from a data folder.
"""
