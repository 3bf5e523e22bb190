"""Job entry points: functions of ``(spark, data_dir)`` that read the input tables and return a flat DataFrame.

Jobs that write files use a new directory under ``spark.checkpoint.dir``; to choose the output directory, call the
function in ``plans`` or ``streaming`` instead. Where a result can be expressed in SQL, ``sql/NAME.sql`` provides a
DuckDB reference implementation that the tests compare the query against.
"""
