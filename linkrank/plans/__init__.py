"""Complete jobs over named tables.

Every public job is a function of ``(spark, data_dir)`` that reads the
tables it needs from ``data_dir`` (``<data_dir>/<table>.parquet``) and
returns a DataFrame.  Jobs that must leave files behind (rank states,
reports, merged adjacency) write them into a new run folder under the
session's checkpoint folder; :func:`linkrank.plans.pipeline.rank_lines`,
:func:`~linkrank.plans.pipeline.rank_part_files` and
:func:`~linkrank.plans.pipeline.resume_from_state` take an explicit output
folder instead.
"""
