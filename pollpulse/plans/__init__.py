"""Runnable analyses. Each public job takes ``(spark, tables_dir)`` and returns a DataFrame;
the DataFrame-level logic lives beside it so it can be reused on any input."""
