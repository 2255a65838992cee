"""Batch jobs. Each takes ``(spark, data_dir)``, reads the input tables there and returns a DataFrame.

Jobs that write output also take ``out_dir``. When rerun with the same directory, they resume from its stored state.
If it is omitted, they do a dry run in a scratch directory.
"""
