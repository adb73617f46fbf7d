"""pollpulse: approval-poll and social-post analytics on Apache Spark.

The package is organised by role:

* ``sources``   -- readers for the parquet tables, CSV exports and word-list files, and sinks;
* ``functions`` -- column expressions (periods, tokens, number formatting);
* ``operators`` -- DataFrame-to-DataFrame building blocks (latest-row selection,
  lexicon scoring, grouped means, top-k, regression);
* ``plans``     -- runnable analyses, each a function of ``(spark, tables_dir)``;
* ``streaming`` -- Structured Streaming versions of the incremental analyses.
"""

__version__ = "0.1.0"
