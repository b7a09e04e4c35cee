"""lexiflow: record enrichment, word statistics and a Naive Bayes spam
classifier for tables and text streams, written as Spark DataFrame jobs.

Subpackages:

* ``sources``   -- declared-schema readers for the person, message and stream tables.
* ``functions`` -- column expressions (word splitting, prefixing).
* ``operators`` -- DataFrame -> DataFrame building blocks (joins, projections,
  frequencies, distributed ranking and running totals).
* ``classify``  -- text encoding, hash splits, Naive Bayes, tuning, PR areas, model folders.
* ``plans``     -- end-to-end jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming sources, idempotent sinks and stream jobs.
"""

__version__ = "0.1.0"
