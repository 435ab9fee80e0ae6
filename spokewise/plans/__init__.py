"""Spark jobs, with one package per domain.

Each module has up to three layers:

- transforms, which take and return DataFrames;
- entry points (``start_*`` for streams), which take sources, locations and a checkpoint directory;
- functions of ``(spark, data_dir)``, which run a job with its default settings on a directory of
  stored datasets, write its outputs to a new :class:`~spokewise.plans.workspace.Workspace`, and
  return the result.
"""
