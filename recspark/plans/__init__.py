"""Whole jobs over a folder of input tables.

Every job takes ``(spark, base)``, where ``base`` is a folder holding the
input tables as ``<name>.parquet``, and returns a lazy DataFrame.  Jobs
that keep state (tables, checkpoints) write below the session's shared
checkpoint folder.
"""
