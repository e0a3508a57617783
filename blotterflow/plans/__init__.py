"""Predefined jobs that run on a directory of input tables.

Every job is a function ``(spark, data_dir) -> DataFrame``.

Jobs that write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Rerunning a streaming job with the same ``output_dir`` resumes it.

Jobs that use saved models load them from the input tables, or from a ``model_dir`` written by a
training job. Jobs that update a model commit the new version to that directory.
"""
