"""Built-in queries. Each takes a SparkSession and a directory of the standard tables, and returns a DataFrame.

Queries that publish files write to a new directory under ``spark.checkpoint.dir``. To set the output path or
other parameters, call the underlying job or operator directly.
"""
