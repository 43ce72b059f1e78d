"""End-to-end jobs.  Each is a function of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` holds the Parquet tables ``trip_data``, ``trip_fare``,
``fare_lines``, ``term_lines`` and ``freq_parts``.  Jobs that write outputs
(text results, saved partial tables, named tables) put them in a folder per
job and input below ``spark.checkpoint.dir`` (see :mod:`farebox.session`).
"""
