"""Batch jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that write output also take an ``output_dir`` and return the data read back from it.
"""
