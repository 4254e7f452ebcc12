"""Batch jobs. Each is a function that takes a Spark session and an input directory and returns a result.

Jobs that depend on study parameters take ``config``. Jobs that write output take ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``.
"""
