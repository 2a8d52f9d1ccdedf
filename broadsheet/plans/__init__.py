"""Predefined jobs that run on a folder of tables. Each takes ``(spark, folder)`` and returns a DataFrame.

Jobs that write output also take ``out``, the output folder, which defaults to a new folder under
``spark.checkpoint.dir``. Where a job's result can be expressed in plain SQL, the equivalent query is kept alongside it.
"""
