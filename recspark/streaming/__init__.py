"""Structured Streaming versions of the ingest, counting and offer jobs.

Each job reads arriving files from a landing folder, keeps its progress in a
checkpoint folder, and writes result tables that a restart neither loses
nor doubles.  ``start_*`` functions return the running query; ``read_*``
functions return the current content of the result table.
"""
