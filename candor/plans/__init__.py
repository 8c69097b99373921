"""Batch jobs. Each takes a SparkSession and a data folder, and returns its result as a DataFrame.

Jobs that write files also take an ``output`` folder, which defaults to a new folder
under ``spark.checkpoint.dir``.
"""
