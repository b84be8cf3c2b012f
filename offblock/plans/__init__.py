"""Batch jobs.

Each module defines DataFrame transformations, each paired with a job entry point that takes
``(spark, data_dir)``, reads the input tables from that directory and returns the result. Jobs that write
output take ``out``; if it is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
