"""Built-in jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write tables also take ``target``, the output namespace. It defaults to a new namespace
in the shared scratch directory.
"""
