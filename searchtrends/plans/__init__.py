"""Whole jobs and named queries.

Every query is a function ``(spark, base_dir) -> DataFrame`` that reads the
input tables of ``base_dir`` (``<name>.parquet``) and returns its result
lazily where it can.  Jobs that write (archives, quarantines, models, stream
sinks) put their files in a fresh folder under the session's checkpoint folder
and return what they wrote, read back.
"""
